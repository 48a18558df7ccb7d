"""DuckDB SQL batch queries that reproduce the final results of `queries.streams`."""

from fraudloom.queries.common_sql import (
    FEED_LINES,
    OWNERS,
    STORED_HITS,
    TERMINAL_VALUES,
    TRANSACTION_COLUMNS,
    total,
)

STREAM_LOAD_TRANSACTIONS = f"""
WITH {FEED_LINES}
SELECT {TRANSACTION_COLUMNS}, file_id FROM staged_transactions ANTI JOIN fact_transactions USING (trans_id)
QUALIFY delivery_order = min(delivery_order) OVER (PARTITION BY trans_id)"""

STREAM_LOAD_TERMINALS = f"""
WITH {FEED_LINES},
applied AS (
    SELECT *, delivery_order > 0 AND (row_number() OVER steps = 1
              OR ({TERMINAL_VALUES}) IS DISTINCT FROM lag(({TERMINAL_VALUES})) OVER steps) AS changes
    FROM (SELECT *, 0 AS delivery_order FROM dim_terminals UNION ALL BY NAME SELECT * FROM staged_terminals)
    WINDOW steps AS (PARTITION BY terminal_id ORDER BY delivery_order)
)
SELECT terminal_id, {TERMINAL_VALUES}, count(*) FILTER (changes) OVER one AS change_count,
       arg_max(file_id, delivery_order) FILTER (changes) OVER one AS last_change_file_id
FROM applied WINDOW one AS (PARTITION BY terminal_id) QUALIFY delivery_order = max(delivery_order) OVER one"""

STREAM_DOCUMENT_ALERTS = f"""
WITH {STORED_HITS}
SELECT trans_id, event_dt, passport, fio, phone, event_type FROM stored_events
WHERE rule_name IN ('passport', 'contract')"""

STREAM_BLACKLIST_MATCHES = f"""
WITH {OWNERS}
SELECT trans_id, entry_dt, passport_num, client_id, greatest(t.load_dt, b.load_dt) AS known_at,
       b.load_dt > t.load_dt AS retroactive
FROM fact_transactions t JOIN owners USING (card_num) JOIN fact_blacklist b USING (passport_num)
WHERE entry_dt <= trans_date"""

STREAM_CITY_HOP = f"""
WITH {STORED_HITS}
SELECT trans_id, card_num, client_id, trans_date AS event_dt, city, ids[-2] AS prev_trans_id, cities[-2] AS prev_city
FROM stored_flags WHERE by_city_hop"""

STREAM_AMOUNT_PROBING = f"""
WITH {STORED_HITS}
SELECT trans_id, card_num, client_id, trans_date AS event_dt, amt, ids[1] AS first_trans_id, amounts[1] AS first_amt
FROM stored_flags WHERE by_amount_probing"""

STREAM_TERMINAL_DECLINES = f"""
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTES, trans_date) - to_minutes(unnest([0, 10])) AS window_start
    FROM fact_transactions WHERE terminal IS NOT NULL AND trans_date IS NOT NULL
)
SELECT terminal, window_start, window_start + INTERVAL 20 MINUTES AS window_end, count(*) AS trans_count,
       count(*) FILTER (oper_result = 'REJECT') AS reject_count, {total(where="oper_result = 'REJECT'")} AS rejected_amt
FROM placed GROUP BY terminal, window_start HAVING reject_count >= 3"""

STREAM_CARD_SESSIONS = f"""
WITH gaps AS (
    SELECT *, trans_date > lag(trans_date) OVER (PARTITION BY card_num ORDER BY trans_date) + INTERVAL 20 MINUTES
              AS after_gap
    FROM fact_transactions WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY card_num ORDER BY trans_date) AS session_no FROM gaps
)
SELECT card_num, min(trans_date) AS started_at, max(trans_date) AS ended_at, count(*) AS trans_count,
       count(*) FILTER (oper_result = 'REJECT') AS reject_count, {total(where="oper_result = 'SUCCESS'")} AS success_amt
FROM numbered GROUP BY card_num, session_no"""
