"""DuckDB SQL equivalents of the queries in `queries.master`."""

from fraudloom.queries.common_sql import OWNERS, STORED_HITS, judged, stored


def _refresh_table_sql(
    entity: str, key: str, too_long_predicate: str, orphan_predicate: str = "false"
) -> str:
    return f"""
sent_{entity} AS (SELECT * EXCLUDE (row_id), count(*) AS copies FROM export_{entity} GROUP BY ALL),
same_{entity} AS (SELECT * EXCLUDE (copies) FROM sent_{entity} INTERSECT SELECT * FROM bank_{entity}),
judged_{entity} AS (
    SELECT *, CASE WHEN {key} IS NULL THEN 'null_key'
                   WHEN count(*) OVER (PARTITION BY {key}) > 1 THEN 'conflict'
                   WHEN {too_long_predicate} THEN 'too_long'
                   WHEN {orphan_predicate} THEN 'no_parent'
                   WHEN {key} IN (SELECT {key} FROM same_{entity}) THEN 'unchanged'
                   WHEN {key} IN (SELECT {key} FROM bank_{entity}) THEN 'updated'
                   ELSE 'inserted' END AS outcome
    FROM sent_{entity}
),
fresh_{entity} AS (SELECT * FROM judged_{entity} WHERE outcome IN ('unchanged', 'updated', 'inserted')),
outcomes_{entity} AS (
    SELECT 'bank_{entity}' AS table_name, {key} AS key_text, outcome, sum(copies)::BIGINT AS export_rows
    FROM judged_{entity} GROUP BY ALL
    UNION ALL SELECT 'bank_{entity}', {key}, 'deleted', 0 FROM bank_{entity} ANTI JOIN sent_{entity} USING ({key})
)"""


_CLIENTS = _refresh_table_sql(
    "clients", "client_id", "length(client_id) > 20 OR length(passport_num) > 20"
)
_ACCOUNTS = _refresh_table_sql(
    "accounts",
    "account_num",
    "length(account_num) > 30 OR length(client) > 20",
    "client IS NOT NULL AND client NOT IN (SELECT client_id FROM fresh_clients)",
)
_CARDS = _refresh_table_sql(
    "cards",
    "card_num",
    "length(card_num) > 30 OR length(account_num) > 30",
    "account_num IS NOT NULL AND account_num NOT IN (SELECT account_num FROM fresh_accounts)",
)

REFRESH_MASTER_DATA = f"""
WITH {_CLIENTS}, {_ACCOUNTS}, {_CARDS}
SELECT * FROM outcomes_clients UNION ALL SELECT * FROM outcomes_accounts UNION ALL SELECT * FROM outcomes_cards"""

MASTER_DATA_IMPACT = f"""
WITH {_CLIENTS}, {_ACCOUNTS}, {_CARDS}, {STORED_HITS},
{OWNERS.replace("owners", "fresh_owners").replace("bank_", "fresh_")},
{stored("later")}, {judged("later").replace("JOIN owners", "JOIN fresh_owners")}
SELECT trans_id, rule_name,
       CASE WHEN b.copies IS NULL THEN 'new' WHEN a.copies IS NULL THEN 'gone' ELSE 'reassigned' END AS change_type,
       card_num, trans_date, o.client_id AS old_client_id, o.passport_num AS old_passport,
       n.client_id AS new_client_id, n.passport_num AS new_passport
FROM stored_hits b FULL JOIN later_hits a USING (trans_id, rule_name, card_num, trans_date)
LEFT JOIN owners o USING (card_num) LEFT JOIN fresh_owners n USING (card_num)
WHERE a.client_id IS DISTINCT FROM b.client_id OR a.passport_num IS DISTINCT FROM b.passport_num"""
