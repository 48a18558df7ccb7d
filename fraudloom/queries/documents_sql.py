"""DuckDB SQL equivalents of `queries.documents`."""

from fraudloom.queries.common_sql import OWNERS, total

BLACKLIST_NEAR_MATCHES = r"""
SELECT client_id, b.passport_num AS listed_passport, entry_dt, c.passport_num AS client_passport,
       c.passport_num IN (SELECT passport_num FROM fact_blacklist) AS also_listed_exactly
FROM bank_clients c
JOIN fact_blacklist b ON regexp_replace(c.passport_num, '\D', '', 'g') = regexp_replace(b.passport_num, '\D', '', 'g')
WHERE c.passport_num <> b.passport_num AND regexp_matches(c.passport_num, '\d')"""

BACKDATED_BLACKLIST_EXPOSURE = f"""
WITH {OWNERS}
SELECT passport_num, entry_dt, (b.load_dt::DATE - entry_dt)::INTEGER AS delay_days,
       count(*) AS trans_count, count(DISTINCT card_num) AS card_count, {total()} AS amt_total
FROM fact_blacklist b JOIN owners USING (passport_num) JOIN fact_transactions USING (card_num)
WHERE oper_result = 'SUCCESS' AND trans_date >= entry_dt AND trans_date < b.load_dt
GROUP BY 1, 2, 3"""

EXPIRING_DOCUMENTS = f"""
WITH {OWNERS},
held AS (
    SELECT card_num, unnest(['passport', 'contract']) AS document_type, client_id, phone,
           unnest([passport_valid_to, account_valid_to]) AS valid_to
    FROM owners
)
SELECT held.*, (valid_to - DATE '2024-02-26')::INTEGER AS days_left, count(*) AS recent_transactions
FROM held JOIN fact_transactions USING (card_num)
WHERE valid_to BETWEEN DATE '2024-02-26' AND DATE '2024-03-27'
  AND trans_date::DATE BETWEEN DATE '2024-01-27' AND DATE '2024-02-25'
GROUP BY ALL"""

SHARED_PASSPORTS = f"""
WITH {OWNERS}
SELECT passport_num, count(*) AS client_count, min(client_id) AS first_client_id,
       count(DISTINCT [last_name, first_name, patronymic]) AS name_count,
       (SELECT count(*) FROM owners WHERE passport_num = c.passport_num) AS card_count,
       (SELECT min(entry_dt) FROM fact_blacklist WHERE passport_num = c.passport_num) AS blacklisted_from
FROM bank_clients c WHERE passport_num IS NOT NULL GROUP BY passport_num HAVING count(*) > 1"""
