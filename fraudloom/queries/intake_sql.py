"""DuckDB SQL equivalents of the queries in `queries.intake`, except those that parse raw files."""

from fraudloom.queries.common_sql import (
    AFTER_LOAD,
    FEED_LINES,
    MANIFEST,
    TRANSACTION_COLUMNS,
    total,
)
from fraudloom.schemas import PRIMARY_KEYS

_FEED_KINDS = "['transactions', 'terminals', 'passport_blacklist']"
_RAW_TERMINALS = "(SELECT * FROM feed_terminals JOIN accepted_files USING (file_id) WHERE kind = 'terminals')"

FEED_MANIFEST = f"""
WITH {MANIFEST}
SELECT d.file_id, d.file_name, d.kind, d.file_dt,
       CASE WHEN load_order IS NOT NULL THEN 'accepted' WHEN d.kind IS NULL THEN 'ignored' ELSE 'bad_date' END
       AS status, load_order
FROM dated_files d LEFT JOIN accepted_files USING (file_id)"""

STAGE_TRANSACTIONS = (
    f"WITH {FEED_LINES} SELECT file_id, {TRANSACTION_COLUMNS} FROM staged_transactions"
)

LOAD_FILES_ONCE = f"""
WITH {MANIFEST}
SELECT file_id, delivered_at::DATE AS run_day,
       row_number() OVER (PARTITION BY delivered_at::DATE ORDER BY load_order) AS run_position,
       file_name || '.backup' AS archive_name,
       row_number() OVER (PARTITION BY file_name ORDER BY delivery_order) AS delivery_no,
       delivery_order = max(delivery_order) OVER (PARTITION BY file_name) AS in_archive
FROM accepted_files"""

LOAD_MARKERS = f"""
WITH {MANIFEST},
lookups AS (SELECT DISTINCT delivered_at::DATE AS run_day, unnest({_FEED_KINDS}) AS entity_name FROM accepted_files),
markers AS (
    SELECT *, (SELECT file_dt::TIMESTAMP FROM accepted_files WHERE kind = entity_name AND delivered_at::DATE <= run_day
               ORDER BY delivered_at::DATE DESC, load_order DESC LIMIT 1) AS last_processed_dt
    FROM lookups
)
SELECT *, (last_processed_dt < lag(last_processed_dt) OVER (PARTITION BY entity_name ORDER BY run_day)) IS TRUE
          AS moved_back
FROM markers"""

CHECK_FEED_KEYS = f"""
WITH {FEED_LINES},
row_keys AS (
    SELECT file_id, trans_id AS key_text, NULL::DATE AS key_date, kind FROM transaction_lines
    UNION ALL SELECT file_id, nullif(terminal_id, ''), NULL, kind FROM {_RAW_TERMINALS}
    UNION ALL SELECT file_id, passport_num, entry_dt, kind FROM blacklist_lines
)
SELECT *, CASE WHEN key_text IS NULL OR (kind = 'passport_blacklist' AND key_date IS NULL) THEN 'null_key'
               ELSE 'duplicate' END AS problem, count(*) AS row_count
FROM row_keys GROUP BY ALL HAVING problem = 'null_key' OR row_count > 1"""

CHECK_FOREIGN_KEYS = """
SELECT 'bank_accounts' AS child_table, account_num AS child_key, client AS missing_key FROM bank_accounts
WHERE client IS NOT NULL AND client NOT IN (SELECT client_id FROM bank_clients)
UNION ALL
SELECT 'bank_cards', card_num, account_num FROM bank_cards
WHERE account_num IS NOT NULL AND account_num NOT IN (SELECT account_num FROM bank_accounts)"""

_LENGTH_LIMITS = {
    "transaction_lines": {
        "transaction_id": 20,
        "card_num": 30,
        "oper_type": 20,
        "oper_result": 20,
        "terminal": 10,
    },
    _RAW_TERMINALS: {
        "terminal_id": 10,
        "terminal_type": 20,
        "terminal_city": 100,
        "terminal_address": 255,
    },
    "blacklist_lines": {"passport": 20},
}
_LENGTH_VIOLATIONS = " UNION ALL ".join(
    f"SELECT file_id, '{column}', {column}, 'too_long' FROM {source} WHERE length({column}) > {max_length}"
    for source, limits in _LENGTH_LIMITS.items()
    for column, max_length in limits.items()
)

CHECK_COLUMN_DOMAINS = f"""
WITH {FEED_LINES}
SELECT file_id, 'amount' AS column_name, amount AS raw_value, if(is_number, 'overflow', 'unreadable') AS problem
FROM transaction_lines WHERE amount <> '' AND amt IS NULL
UNION ALL SELECT file_id, 'transaction_date', transaction_date, 'unreadable'
FROM transaction_lines WHERE transaction_date <> '' AND trans_date IS NULL
UNION ALL SELECT file_id, 'entry_date', entry_date, 'unreadable'
FROM blacklist_lines WHERE entry_date <> '' AND entry_dt IS NULL
UNION ALL {_LENGTH_VIOLATIONS}"""

LOAD_RECONCILIATION = f"""
WITH {FEED_LINES},
first_files AS (SELECT trans_id, min(load_order) AS first_order FROM staged_transactions GROUP BY trans_id),
classes AS (
    SELECT l.file_id, l.amt,
           CASE WHEN is_valid IS NOT TRUE THEN 'invalid'
                WHEN s.trans_id IS NULL THEN 'conflicting'
                WHEN row_number() OVER (PARTITION BY l.file_id, l.trans_id, is_valid) > 1 THEN 'repeated'
                WHEN first_order < l.load_order OR l.trans_id IN (SELECT trans_id FROM fact_transactions) THEN 'known'
                ELSE 'inserted' END AS class
    FROM transaction_lines l
    LEFT JOIN staged_transactions s ON s.file_id = l.file_id AND s.trans_id = l.trans_id
    LEFT JOIN first_files f ON f.trans_id = l.trans_id
)
SELECT file_id, count(class) AS line_count,
       count(*) FILTER (class = 'invalid') AS invalid_lines,
       count(*) FILTER (class = 'conflicting') AS conflicting_lines,
       count(*) FILTER (class = 'repeated') AS repeated_lines,
       count(*) FILTER (class = 'known') AS known_lines,
       count(*) FILTER (class = 'inserted') AS inserted_lines,
       {total(where="class = 'inserted'")} AS inserted_amt
FROM accepted_files LEFT JOIN classes USING (file_id) WHERE kind = 'transactions' GROUP BY file_id"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN s.{name} IS DISTINCT FROM k.{name} THEN '{name}' END"
    for name in TRANSACTION_COLUMNS.split(", ")[1:]
)

IGNORED_CORRECTIONS = f"""
WITH {AFTER_LOAD}
SELECT file_id, trans_id, concat_ws(',', {_CHANGED_COLUMNS}) AS changed_columns, k.amt AS kept_amt, s.amt AS sent_amt
FROM staged_transactions s JOIN loaded_transactions k USING (trans_id) WHERE changed_columns <> ''"""

FEED_CALENDAR = f"""
WITH {MANIFEST},
business_days AS (
    SELECT unnest(generate_series(min(file_dt), max(file_dt), INTERVAL 1 DAY))::DATE AS file_dt FROM accepted_files
),
sized_files AS (
    SELECT *, CASE kind WHEN 'transactions' THEN (SELECT count(*) FROM feed_transactions WHERE file_id = f.file_id)
                        WHEN 'terminals' THEN (SELECT count(*) FROM feed_terminals WHERE file_id = f.file_id)
                        ELSE (SELECT count(*) FROM feed_blacklist WHERE file_id = f.file_id) END AS lines
    FROM accepted_files f
)
SELECT kind, file_dt, count(file_id) AS deliveries, min(delivered_at) AS first_delivered_at,
       coalesce(sum(lines), 0)::BIGINT AS row_count,
       CASE WHEN deliveries = 0 THEN 'missing' WHEN first_delivered_at >= file_dt + 2 THEN 'late'
            ELSE 'on_time' END AS status
FROM (SELECT unnest({_FEED_KINDS}) AS kind, file_dt FROM business_days) LEFT JOIN sized_files USING (kind, file_dt)
GROUP BY kind, file_dt"""

LATE_ARRIVALS = f"""
WITH lagged AS (
    SELECT amt, trans_date::DATE AS trans_day, (load_dt::DATE - trans_day)::INTEGER AS lag_days,
           cume_dist() OVER (PARTITION BY trans_day ORDER BY lag_days) AS share
    FROM fact_transactions WHERE trans_date IS NOT NULL
)
SELECT trans_day, lag_days, count(*) AS trans_count, {total()} AS amt_total, max(share) AS loaded_share
FROM lagged GROUP BY trans_day, lag_days"""

CHECK_PRIMARY_KEY = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, count(*) AS row_count, count(*) FILTER (incomplete) AS null_key_rows,
       count(*) FILTER (copies > 1 AND NOT incomplete) AS duplicate_rows
FROM (SELECT {" || ".join(keys)} IS NULL AS incomplete, count(*) OVER (PARTITION BY {", ".join(keys)}) AS copies
      FROM {table})""" for table, keys in PRIMARY_KEYS.items())

_DRIFT_FEATURES = """
unnest(['oper_type', 'oper_result', 'hour', 'amount_digits']) AS aspect,
unnest([concat(oper_type), concat(oper_result), concat(hour(trans_date)), concat(length(abs(amt)::TEXT) - 3)]) AS value
"""

FEED_DRIFT = f"""
WITH {FEED_LINES},
usual AS (
    SELECT aspect, value, count(*) / sum(count(*)) OVER (PARTITION BY aspect) AS usual_share
    FROM (SELECT {_DRIFT_FEATURES} FROM fact_transactions) GROUP BY aspect, value
),
sent AS (
    SELECT file_id, aspect, value, count(*) AS rows_with_value,
           count(*) / sum(count(*)) OVER (PARTITION BY file_id, aspect) AS share
    FROM (SELECT file_id, {_DRIFT_FEATURES} FROM staged_transactions) GROUP BY file_id, aspect, value
)
SELECT file_id, aspect, sum(rows_with_value)::BIGINT AS trans_count, sum(excess) AS distance,
       last(value ORDER BY excess, value) AS top_value
FROM (SELECT *, greatest(share - coalesce(usual_share, 0), 0) AS excess FROM sent LEFT JOIN usual USING (aspect, value))
GROUP BY file_id, aspect"""
