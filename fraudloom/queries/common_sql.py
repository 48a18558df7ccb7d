"""Common table expressions (CTEs) shared by this package's DuckDB queries."""

from fraudloom.fraud.settings import EVENT_TYPES
from fraudloom.queries import RUN_DT

RUN_TIME = f"TIMESTAMP '{RUN_DT}'"
TRANSACTION_COLUMNS = (
    "trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal"
)
TERMINAL_VALUES = "terminal_type, terminal_city, terminal_address"


def total(amount: str = "amt", where: str = "true") -> str:
    """Build an exact decimal sum expression that defaults to 0 when there are no values to sum."""
    return f"coalesce(sum({amount}) FILTER ({where}), 0)::DECIMAL(38, 2)"


MANIFEST = r"""
named_files AS (
    SELECT *, CASE WHEN regexp_full_match(file_name, 'transactions_\d{8}\.txt')
                     OR regexp_full_match(file_name, '(terminals|passport_blacklist)_\d{8}\.xlsx')
                   THEN regexp_extract(file_name, '(.*)_', 1) END AS kind
    FROM feed_files
),
dated_files AS (
    SELECT *, CASE WHEN kind IS NOT NULL AND file_name NOT LIKE '%0000.%'
                   THEN try_strptime(regexp_extract(file_name, '\d{8}'), '%d%m%Y')::DATE END AS file_dt
    FROM named_files
),
accepted_files AS (
    SELECT *, row_number() OVER (ORDER BY file_dt, kind, delivered_at, file_id) AS load_order,
              row_number() OVER (ORDER BY delivered_at, file_id) AS delivery_order
    FROM dated_files WHERE file_dt IS NOT NULL
)"""

_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

TRANSACTION_LINES = rf"""
transaction_texts AS (
    SELECT *, nullif(translate(amount, ', ', '.'), '') AS number,
              coalesce(regexp_full_match(number, '[+-]?\d+(\.\d+)?'), false) AS is_number
    FROM feed_transactions JOIN accepted_files USING (file_id) WHERE kind = 'transactions'
),
typed_transactions AS (
    SELECT * REPLACE (nullif(card_num, '') AS card_num, nullif(oper_type, '') AS oper_type,
                      nullif(oper_result, '') AS oper_result, nullif(terminal, '') AS terminal),
           nullif(transaction_id, '') AS trans_id,
           CASE WHEN regexp_full_match(transaction_date, '\d{{4}}-\d\d-\d\d {_TIME_PATTERN}')
                 AND transaction_date NOT LIKE '0000%' THEN try_cast(transaction_date AS TIMESTAMP) END AS trans_date,
           CASE WHEN is_number THEN try_cast(round(try_cast(regexp_extract(number, '[^.]*(\.\d{{1,3}})?')
                                                            AS DECIMAL(37, 3)), 2) AS DECIMAL(18, 2)) END AS amt
    FROM transaction_texts
),
transaction_lines AS (
    SELECT *, trans_id IS NOT NULL
              AND (trans_date IS NOT NULL OR coalesce(transaction_date, '') = '')
              AND (amt IS NOT NULL OR coalesce(amount, '') = '')
              AND greatest(length(trans_id) - 20, length(card_num) - 30, length(oper_type) - 20,
                           length(oper_result) - 20, length(terminal) - 10) <= 0 AS is_valid
    FROM typed_transactions
),
staged_transactions AS (
    SELECT * FROM (SELECT DISTINCT file_id, load_order, delivery_order, delivered_at, {TRANSACTION_COLUMNS}
                   FROM transaction_lines WHERE is_valid)
    QUALIFY count(*) OVER (PARTITION BY file_id, trans_id) = 1
)"""

TERMINAL_LINES = """
valid_terminal_lines AS (
    SELECT file_id, file_dt, load_order, delivery_order, delivered_at, terminal_id,
           nullif(terminal_type, '') AS terminal_type, nullif(terminal_city, '') AS terminal_city,
           nullif(terminal_address, '') AS terminal_address
    FROM feed_terminals l JOIN accepted_files USING (file_id)
    WHERE kind = 'terminals' AND terminal_id <> ''
      AND greatest(length(terminal_id) - 10, length(l.terminal_type) - 20, length(l.terminal_city) - 100,
                   length(l.terminal_address) - 255) <= 0
),
staged_terminals AS (
    SELECT * FROM (SELECT DISTINCT * FROM valid_terminal_lines)
    QUALIFY count(*) OVER (PARTITION BY file_id, terminal_id) = 1
)"""

BLACKLIST_LINES = rf"""
blacklist_lines AS (
    SELECT *, nullif(passport, '') AS passport_num,
           CASE WHEN regexp_full_match(entry_date, '\d{{1,5}}(\.\d+)?')
                THEN DATE '1899-12-30' + try_cast(split_part(entry_date, '.', 1) AS INTEGER)
                WHEN regexp_full_match(entry_date, '\d{{4}}-\d\d-\d\d( {_TIME_PATTERN})?') AND entry_date NOT LIKE '0000%'
                THEN try_cast(left(entry_date, 10) AS DATE) END AS entry_dt
    FROM feed_blacklist JOIN accepted_files USING (file_id) WHERE kind = 'passport_blacklist'
),
valid_blacklist_lines AS (
    SELECT * FROM blacklist_lines WHERE length(passport_num) <= 20 AND entry_dt IS NOT NULL
)"""

FEED_LINES = f"{MANIFEST}, {TRANSACTION_LINES}, {TERMINAL_LINES}, {BLACKLIST_LINES}"

OWNERS = """
owners AS (
    SELECT card_num, account_num, valid_to AS account_valid_to, client_id,
           format('{} {} {}', last_name, first_name, patronymic) AS fio, passport_num, passport_valid_to, phone
    FROM bank_clients JOIN bank_accounts ON client = client_id JOIN bank_cards USING (account_num)
)"""

LOCATED = """
located AS (
    SELECT t.*, terminal_id, terminal_type, terminal_city AS city
    FROM fact_transactions t LEFT JOIN dim_terminals ON terminal = terminal_id
)"""


def stored(
    prefix: str, fact_filter: str = "true", terminal_filter: str = "true"
) -> str:
    """Build the `<prefix>_transactions`, `<prefix>_terminals` and `<prefix>_blacklist` CTEs of filtered stored rows."""
    return f"""
{prefix}_transactions AS (SELECT * FROM fact_transactions WHERE {fact_filter}),
{prefix}_terminals AS (SELECT * FROM dim_terminals WHERE {terminal_filter}),
{prefix}_blacklist AS (SELECT * FROM fact_blacklist WHERE {fact_filter})"""


def loaded(
    prefix: str, base_prefix: str, file_filter: str = "true", run_time: str = RUN_TIME
) -> str:
    """Build the three `<prefix>_...` CTEs that merge the files matching `file_filter` into `<base_prefix>_...`."""
    return f"""
{prefix}_transactions AS (
    SELECT * FROM {base_prefix}_transactions
    UNION ALL
    SELECT {TRANSACTION_COLUMNS}, {run_time} FROM staged_transactions
    WHERE ({file_filter}) AND trans_id NOT IN (SELECT trans_id FROM {base_prefix}_transactions)
    QUALIFY load_order = min(load_order) OVER (PARTITION BY trans_id)
),
{prefix}_terminal_steps AS (
    SELECT *, row_number() OVER steps > 1
              AND ({TERMINAL_VALUES}) IS DISTINCT FROM lag(({TERMINAL_VALUES})) OVER steps AS overwrites
    FROM (SELECT *, 0 AS load_order FROM {base_prefix}_terminals
          UNION ALL BY NAME SELECT * FROM staged_terminals WHERE {file_filter})
    WINDOW steps AS (PARTITION BY terminal_id ORDER BY load_order)
),
{prefix}_terminals AS (
    SELECT terminal_id, {TERMINAL_VALUES}, coalesce(max(create_dt) OVER one, {run_time}) AS create_dt,
           CASE WHEN bool_or(overwrites) OVER one THEN {run_time}
                ELSE coalesce(max(update_dt) OVER one, {run_time}) END AS update_dt
    FROM {prefix}_terminal_steps
    WINDOW one AS (PARTITION BY terminal_id)
    QUALIFY load_order = max(load_order) OVER one
),
{prefix}_blacklist AS (
    SELECT * FROM {base_prefix}_blacklist
    UNION ALL
    SELECT *, {run_time} FROM (SELECT passport_num, entry_dt FROM valid_blacklist_lines WHERE {file_filter}
                               EXCEPT SELECT passport_num, entry_dt FROM {base_prefix}_blacklist)
)"""


def judged(prefix: str) -> str:
    """Build CTEs that evaluate the fraud rules over the `<prefix>_...` tables.

    The results are `<prefix>_flags`, `<prefix>_hits` and `<prefix>_events`, for transactions with a known card owner.
    """
    labels = " ".join(
        f"WHEN '{rule}' THEN '{label}'" for rule, label in EVENT_TYPES.items()
    )
    return f"""
{prefix}_timeline AS (
    SELECT t.*, terminal_city AS city,
           list(trans_id) OVER last_four AS ids, list(terminal_city) OVER last_four AS cities,
           list(trans_date) OVER last_four AS times, list(amt) OVER last_four AS amounts,
           list(coalesce(oper_result, '')) OVER last_four AS results
    FROM {prefix}_transactions t LEFT JOIN {prefix}_terminals ON terminal = terminal_id
    WHERE trans_date IS NOT NULL
    WINDOW last_four AS (PARTITION BY card_num ORDER BY trans_date, trans_id ROWS 3 PRECEDING)
),
{prefix}_owned AS (
    SELECT *, (SELECT count(*) FROM {prefix}_blacklist b
               WHERE b.passport_num = o.passport_num AND entry_dt <= t.trans_date) AS entries
    FROM {prefix}_timeline t JOIN owners o USING (card_num)
),
{prefix}_flags AS (
    SELECT *,
           entries > 0 OR (trans_date >= passport_valid_to + 1) IS TRUE AS by_passport,
           (trans_date >= account_valid_to + 1) IS TRUE AS by_contract,
           (cities[-2] <> city AND times[-2] >= trans_date - INTERVAL 60 MINUTES) IS TRUE AS by_city_hop,
           (results = ['REJECT', 'REJECT', 'REJECT', 'SUCCESS'] AND times[1] >= trans_date - INTERVAL 20 MINUTES
            AND list_unique(amounts) = 4 AND amounts = list_reverse_sort(amounts)) IS TRUE AS by_amount_probing
    FROM {prefix}_owned
),
{prefix}_hits AS (
    SELECT *, 'passport' AS rule_name, greatest(entries, 1) AS copies FROM {prefix}_flags WHERE by_passport
    UNION ALL SELECT *, 'contract', 1 FROM {prefix}_flags WHERE by_contract
    UNION ALL SELECT *, 'city_hop', 1 FROM {prefix}_flags WHERE by_city_hop
    UNION ALL SELECT *, 'amount_probing', 1 FROM {prefix}_flags WHERE by_amount_probing
),
{prefix}_events AS (
    SELECT trans_id, rule_name, trans_date AS event_dt, passport_num AS passport, fio, phone,
           CASE rule_name {labels} END AS event_type, unnest(range(copies)) AS copy_no
    FROM {prefix}_hits
)"""


def report(prefix: str, report_time: str = RUN_TIME) -> str:
    """Build a query that selects report rows from `<prefix>_events`."""
    return f"SELECT event_dt, passport, fio, phone, event_type, {report_time} AS report_dt FROM {prefix}_events"


def cumulative_report_sql(*reports: str) -> str:
    """Build a query that unions `reports`, dropping rows whose key already appears in an earlier report."""
    return f"""
SELECT * FROM ({" UNION ALL ".join(reports)})
QUALIFY passport IS NULL OR report_dt = min(report_dt) OVER (PARTITION BY event_dt, passport, event_type)"""


AFTER_LOAD = f"{FEED_LINES}, {stored('stored')}, {loaded('loaded', 'stored')}"
STORED_HITS = f"{OWNERS}, {stored('stored')}, {judged('stored')}"
