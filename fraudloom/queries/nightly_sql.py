"""DuckDB SQL equivalents of the queries in `queries.nightly`."""

from fraudloom.queries.common_sql import (
    AFTER_LOAD,
    FEED_LINES,
    OWNERS,
    RUN_TIME,
    TERMINAL_VALUES,
    TRANSACTION_COLUMNS,
    cumulative_report_sql,
    judged,
    loaded,
    report,
    stored,
)
from fraudloom.queries.intake_sql import CHECK_COLUMN_DOMAINS

LOAD_TRANSACTIONS = f"WITH {AFTER_LOAD} SELECT * FROM loaded_transactions"
LOAD_TERMINALS = f"WITH {AFTER_LOAD} SELECT * FROM loaded_terminals"
LOAD_BLACKLIST = f"WITH {AFTER_LOAD} SELECT * FROM loaded_blacklist"


def _report_if_files_sql(
    prefix: str, file_filter: str = "true", run_time: str = RUN_TIME
) -> str:
    return f"{report(prefix, run_time)} WHERE EXISTS (SELECT * FROM accepted_files WHERE {file_filter})"


def _last_file_row_count_sql(source: str, kind: str) -> str:
    max_load_order_sql = (
        f"SELECT max(load_order) FROM accepted_files WHERE kind = '{kind}'"
    )
    return f"SELECT 'stg_{kind}', count(*) FROM {source} WHERE load_order = ({max_load_order_sql})"


DAILY_RUN = (
    f"WITH {AFTER_LOAD}, {OWNERS}, {judged('loaded')} {_report_if_files_sql('loaded')}"
)

DAILY_RUN_RESTART = f"""
WITH {AFTER_LOAD}, {OWNERS}, {judged("loaded")}
SELECT 'fact_transactions' AS table_name, count(*) AS row_count, count(*) FILTER (load_dt = {RUN_TIME}) AS run_rows
FROM loaded_transactions
UNION ALL SELECT 'dim_terminals', count(*), count(*) FILTER (update_dt = {RUN_TIME}) FROM loaded_terminals
UNION ALL SELECT 'fact_blacklist', count(*), count(*) FILTER (load_dt = {RUN_TIME}) FROM loaded_blacklist
UNION ALL SELECT 'rep_fraud', count(*), count(*) FROM ({_report_if_files_sql("loaded")})
UNION ALL SELECT 'meta_load', count(DISTINCT kind), count(DISTINCT kind) FROM accepted_files"""

_FIRST_NIGHT = "TIMESTAMP '2024-03-05'"
_SECOND_NIGHT = "TIMESTAMP '2024-03-06'"
_NIGHTS = [
    ("night1", "stored", f"delivered_at < {_FIRST_NIGHT}", _FIRST_NIGHT),
    (
        "night2",
        "night1",
        f"delivered_at >= {_FIRST_NIGHT} AND delivered_at < {_SECOND_NIGHT}",
        _SECOND_NIGHT,
    ),
    ("night3", "night2", f"delivered_at >= {_SECOND_NIGHT}", RUN_TIME),
]

DAILY_RUNS_CUMULATIVE = f"""
WITH {FEED_LINES}, {OWNERS}, {stored("stored")},
{",".join(f"{loaded(*night)}, {judged(night[0])}" for night in _NIGHTS)}
{cumulative_report_sql(*(_report_if_files_sql(prefix, file_filter, run_time) for prefix, _, file_filter, run_time in _NIGHTS))}"""

FIRST_RUN_EMPTY_WAREHOUSE = f"""
WITH {FEED_LINES}, {OWNERS}, {stored("no", "false", "false")}, {loaded("loaded", "no")}, {judged("loaded")}
SELECT 'fact_transactions' AS table_name, count(*) AS row_count FROM loaded_transactions
UNION ALL SELECT 'dim_terminals', count(*) FROM loaded_terminals
UNION ALL SELECT 'fact_blacklist', count(*) FROM loaded_blacklist
UNION ALL SELECT 'rep_fraud', count(*) FROM loaded_events
UNION ALL SELECT 'meta_load', count(DISTINCT kind) FROM accepted_files
UNION ALL {_last_file_row_count_sql("(SELECT * FROM transaction_lines WHERE is_valid)", "transactions")}
UNION ALL {_last_file_row_count_sql("valid_terminal_lines", "terminals")}
UNION ALL {_last_file_row_count_sql("valid_blacklist_lines", "passport_blacklist")}"""

LOAD_UNTIL_BAD_FILE = f"""
WITH {FEED_LINES},
unstored_lines AS (
    SELECT load_order, ['transaction', trans_id] AS row_key FROM transaction_lines
    ANTI JOIN fact_transactions USING (trans_id) WHERE is_valid
    UNION ALL SELECT load_order, ['terminal', terminal_id] FROM valid_terminal_lines
    ANTI JOIN dim_terminals USING (terminal_id)
    UNION ALL SELECT load_order, ['entry', passport_num, entry_dt::TEXT] FROM valid_blacklist_lines
    ANTI JOIN fact_blacklist USING (passport_num, entry_dt)
),
new_keys AS (
    SELECT load_order, count(*) AS copies FROM unstored_lines GROUP BY load_order, row_key
    QUALIFY load_order = min(load_order) OVER (PARTITION BY row_key)
),
bad_files AS (
    SELECT load_order FROM new_keys WHERE copies > 1
    UNION SELECT load_order FROM transaction_lines WHERE is_valid IS NOT TRUE
    UNION (SELECT load_order FROM blacklist_lines EXCEPT ALL SELECT load_order FROM valid_blacklist_lines)
    UNION (SELECT load_order FROM feed_terminals JOIN accepted_files USING (file_id) WHERE kind = 'terminals'
           EXCEPT ALL SELECT load_order FROM valid_terminal_lines)
    UNION SELECT load_order FROM valid_terminal_lines ANTI JOIN staged_terminals USING (file_id, terminal_id)
),
outcomes AS (
    SELECT *, CASE sign(load_order - (SELECT min(load_order) FROM bad_files))
                   WHEN 0 THEN 'failed' WHEN 1 THEN 'pending' ELSE 'loaded' END AS status
    FROM accepted_files
)
SELECT file_id, file_name, status,
       (SELECT count(*) FROM new_keys k WHERE k.load_order = o.load_order AND status = 'loaded') AS rows_inserted
FROM outcomes o"""

QUARANTINE_SUMMARY = f"""
WITH {FEED_LINES},
reasons AS (
    SELECT file_id, column_name || ':' || problem AS reason FROM ({CHECK_COLUMN_DOMAINS})
    UNION ALL SELECT file_id, 'bad_date' FROM dated_files WHERE kind IS NOT NULL AND file_dt IS NULL
    UNION ALL SELECT file_id, 'transaction_id:missing' FROM transaction_lines WHERE trans_id IS NULL
    UNION ALL SELECT file_id, 'passport:missing' FROM blacklist_lines WHERE passport_num IS NULL
    UNION ALL SELECT file_id, 'entry_date:missing' FROM blacklist_lines WHERE concat(entry_date) = ''
    UNION ALL SELECT file_id, 'terminal_id:missing' FROM feed_terminals JOIN accepted_files USING (file_id)
              WHERE kind = 'terminals' AND concat(terminal_id) = ''
    UNION ALL SELECT file_id, 'conflicting_rows' FROM transaction_lines
              ANTI JOIN staged_transactions USING (file_id, trans_id) WHERE is_valid
    UNION ALL SELECT file_id, 'conflicting_rows' FROM valid_terminal_lines
              ANTI JOIN staged_terminals USING (file_id, terminal_id)
)
SELECT file_id, file_name, reason, count(*) AS record_count FROM reasons JOIN feed_files USING (file_id) GROUP BY ALL"""

_TABLE_SUFFIX_BY_KIND = {
    "transactions": "transactions",
    "terminals": "terminals",
    "passport_blacklist": "blacklist",
}


def _freshness_sql(night_index: int, kind: str) -> str:
    prefix, _, _, run_time = _NIGHTS[night_index]
    last_processed_sql = f"SELECT arg_max(file_dt, (night, load_order)) FROM by_night WHERE kind = '{kind}' AND night <= {night_index}"
    return f"""
SELECT {run_time} AS run_dt, '{kind}' AS entity_name, day::TIMESTAMP AS last_processed_dt,
       (({run_time})::DATE - day)::INTEGER AS days_behind, (SELECT count(*) FROM {prefix}_{_TABLE_SUFFIX_BY_KIND[kind]}) AS stored_rows
FROM ({last_processed_sql}) AS marker(day)"""


FEED_FRESHNESS = f"""
WITH {FEED_LINES}, {stored("stored")}, {",".join(loaded(*night) for night in _NIGHTS)},
by_night AS (
    SELECT *, (delivered_at >= {_FIRST_NIGHT})::INTEGER + (delivered_at >= {_SECOND_NIGHT})::INTEGER AS night
    FROM accepted_files
)
{" UNION ALL ".join(_freshness_sql(night_index, kind) for night_index in range(len(_NIGHTS)) for kind in _TABLE_SUFFIX_BY_KIND)}"""


def _profile_table_sql(
    table: str, columns: str, source: str, last_file_kind: str | None = None
) -> str:
    """Build SQL that returns the row, null and distinct counts for each column.

    `columns` is a comma-separated list; use `source_name>name` for a column named differently in `source`.
    If `last_file_kind` is set, only the last accepted file of that kind is profiled.
    """
    if last_file_kind:
        source += f" WHERE load_order = (SELECT max(load_order) FROM accepted_files WHERE kind = '{last_file_kind}')"
    column_mappings = (column.split(">") for column in columns.split(", "))
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{mapping[-1]}' AS column_name, count(*) AS row_count,
                   count(*) - count({mapping[0]}) AS null_count, count(DISTINCT {mapping[0]}) AS distinct_count
            FROM {source}"""
        for mapping in column_mappings
    )


_STAGING_COLUMNS = "trans_id>transaction_id, trans_date>transaction_date, amt>amount, card_num, oper_type, oper_result, terminal"
_PUBLISHED_TABLES = [
    ("dwh_fact_transactions", f"{TRANSACTION_COLUMNS}, load_dt", "loaded_transactions"),
    (
        "dwh_dim_terminals",
        f"terminal_id, {TERMINAL_VALUES}, create_dt, update_dt",
        "loaded_terminals",
    ),
    (
        "dwh_fact_passport_blacklist",
        "passport_num, entry_dt, load_dt",
        "loaded_blacklist",
    ),
    ("rep_fraud", "event_dt, passport, fio, phone, event_type, report_dt", "report"),
    ("meta_load", "kind>entity_name, file_dt>last_processed_dt", "markers"),
    ("stg_transactions", _STAGING_COLUMNS, "valid_transaction_lines", "transactions"),
    (
        "stg_terminals",
        f"terminal_id, {TERMINAL_VALUES}",
        "valid_terminal_lines",
        "terminals",
    ),
    (
        "stg_passport_blacklist",
        "passport_num, entry_dt",
        "valid_blacklist_lines",
        "passport_blacklist",
    ),
]

PUBLISH_WAREHOUSE = f"""
WITH {AFTER_LOAD}, {OWNERS}, {judged("loaded")},
report AS ({_report_if_files_sql("loaded")}),
markers AS (SELECT kind, max(file_dt) AS file_dt FROM accepted_files GROUP BY kind),
valid_transaction_lines AS (SELECT * FROM transaction_lines WHERE is_valid)
{" UNION ALL ".join(_profile_table_sql(*table) for table in _PUBLISHED_TABLES)}"""


def _rebuild_diff_sql(table: str, suffix: str, join_keys: str, columns: str) -> str:
    first_key = join_keys.split(", ")[0]
    diff_exprs = (
        f"CASE WHEN l.{c} IS DISTINCT FROM r.{c} THEN '{c}' END"
        for c in columns.split(", ")
    )
    return f"""
SELECT '{table}' AS table_name, l.{first_key} AS key_text, {"l.entry_dt" if "entry_dt" in join_keys else "NULL::DATE"} AS key_date,
       CASE WHEN r.{first_key} IS NULL THEN 'missing' ELSE 'changed' END AS difference,
       CASE WHEN r.{first_key} IS NOT NULL THEN concat_ws(',', {", ".join(diff_exprs)}) END AS changed_columns
FROM loaded_{suffix} l LEFT JOIN rebuilt_{suffix} r USING ({join_keys}) WHERE changed_columns IS DISTINCT FROM ''"""


_ARCHIVED_FILES_FILTER = "file_id IN (SELECT arg_max(file_id, delivery_order) FROM accepted_files GROUP BY file_name)"

REBUILD_FROM_ARCHIVE = f"""
WITH {AFTER_LOAD}, {loaded("rebuilt", "stored", _ARCHIVED_FILES_FILTER)}
{_rebuild_diff_sql("fact_transactions", "transactions", "trans_id", TRANSACTION_COLUMNS)}
UNION ALL {_rebuild_diff_sql("dim_terminals", "terminals", "terminal_id", TERMINAL_VALUES)}
UNION ALL {_rebuild_diff_sql("fact_blacklist", "blacklist", "passport_num, entry_dt", "entry_dt")}"""


def _normalize_dates_sql(table: str, column: str) -> str:
    iso_date_expr = (
        rf"regexp_replace({column}, '^(\d\d)\.(\d\d)\.(\d\d\d\d)', '\3-\2-\1')"
    )
    return f"iso_{table} AS (SELECT * REPLACE ({iso_date_expr} AS {column}) FROM feed_{table})"


LOAD_MIXED_TIME_FORMATS = f"""
WITH {_normalize_dates_sql("transactions", "transaction_date")}, {_normalize_dates_sql("blacklist", "entry_date")},
{FEED_LINES.replace("feed_transactions", "iso_transactions").replace("feed_blacklist", "iso_blacklist")}
SELECT 'transactions' AS kind, trans_id AS key_text, trans_date AS event_dt, file_id
FROM staged_transactions ANTI JOIN fact_transactions USING (trans_id)
QUALIFY load_order = min(load_order) OVER (PARTITION BY trans_id)
UNION ALL
SELECT 'passport_blacklist', passport_num, entry_dt::TIMESTAMP, arg_min(file_id, load_order)
FROM valid_blacklist_lines ANTI JOIN fact_blacklist USING (passport_num, entry_dt) GROUP BY passport_num, entry_dt"""
