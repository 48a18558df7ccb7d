"""DuckDB SQL equivalents of the queries in `queries.marts`."""

from fraudloom.queries.common_sql import LOCATED, OWNERS, total

CARD_OWNERS = f"WITH {OWNERS} SELECT * FROM owners"

TRANSACTIONS_ENRICHED = f"""
WITH {LOCATED}, {OWNERS}
SELECT trans_id, trans_date::DATE AS trans_day, card_num, amt, oper_result, terminal_type, city AS terminal_city,
       account_num, client_id, (passport_valid_to < trans_day) IS TRUE AS passport_expired,
       (account_valid_to < trans_day) IS TRUE AS contract_expired,
       (SELECT count(*) FROM fact_blacklist WHERE passport_num = o.passport_num AND entry_dt <= t.trans_date)
       AS blacklist_entries
FROM located t LEFT JOIN owners o USING (card_num)"""

TURNOVER_CUBE = f"""
WITH {LOCATED}
SELECT grouping(trans_day, city, oper_type)::INTEGER AS total_level, trans_day, city, oper_type,
       count(*) AS trans_count, count(*) FILTER (oper_result = 'REJECT') AS reject_count,
       {total(where="oper_result = 'SUCCESS'")} AS success_amt, count(DISTINCT card_num) AS card_count
FROM (SELECT *, trans_date::DATE AS trans_day FROM located)
GROUP BY CUBE (trans_day, city, oper_type) HAVING count(*) > 0"""
