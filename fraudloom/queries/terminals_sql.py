"""DuckDB SQL equivalents of the queries in `queries.terminals`."""

from fraudloom.queries.common_sql import AFTER_LOAD, FEED_LINES, OWNERS, TERMINAL_VALUES

TERMINAL_CHANGES = f"""
WITH {FEED_LINES}
SELECT file_id, terminal_id, if(row_number() OVER steps = 1, 'insert', 'update') AS change_type,
       lag(terminal_type) OVER steps AS old_type, lag(terminal_city) OVER steps AS old_city,
       lag(terminal_address) OVER steps AS old_address,
       terminal_type AS new_type, terminal_city AS new_city, terminal_address AS new_address
FROM (SELECT *, 0 AS load_order FROM dim_terminals UNION ALL BY NAME SELECT * FROM staged_terminals)
WINDOW steps AS (PARTITION BY terminal_id ORDER BY load_order)
QUALIFY load_order > 0
    AND (change_type = 'insert' OR (old_type, old_city, old_address) IS DISTINCT FROM ({TERMINAL_VALUES}))"""

_VERSIONS = f"""
version_starts AS (
    SELECT * FROM (SELECT *, 0 AS load_order FROM dim_terminals
                   UNION ALL BY NAME SELECT * FROM staged_terminals
                   QUALIFY load_order = max(load_order) OVER (PARTITION BY terminal_id, file_dt))
    WINDOW steps AS (PARTITION BY terminal_id ORDER BY load_order)
    QUALIFY row_number() OVER steps = 1 OR ({TERMINAL_VALUES}) IS DISTINCT FROM lag(({TERMINAL_VALUES})) OVER steps
),
versions AS (
    SELECT terminal_id, row_number() OVER steps AS version_no, {TERMINAL_VALUES},
           file_dt AS valid_from, lead(file_dt) OVER steps AS valid_to
    FROM version_starts WINDOW steps AS (PARTITION BY terminal_id ORDER BY load_order)
)"""

TERMINAL_HISTORY = f"WITH {FEED_LINES}, {_VERSIONS} SELECT * FROM versions"

TERMINALS_DROPPED_FROM_FEED = f"""
WITH {AFTER_LOAD},
lists AS (SELECT * FROM accepted_files WHERE kind = 'terminals'),
listings AS (SELECT * FROM feed_terminals JOIN lists USING (file_id)),
dropped AS (
    SELECT terminal_id, terminal_city,
           coalesce((SELECT max(file_dt) FROM listings WHERE terminal_id = d.terminal_id), update_dt::DATE)
           AS last_listed_dt
    FROM dim_terminals d
    ANTI JOIN (SELECT * FROM listings WHERE load_order = (SELECT max(load_order) FROM lists)) USING (terminal_id)
    WHERE EXISTS (SELECT * FROM lists)
)
SELECT dropped.*, count(trans_id) AS later_transactions, max(trans_date) AS last_trans_date
FROM dropped LEFT JOIN loaded_transactions ON terminal = terminal_id AND trans_date::DATE > last_listed_dt
GROUP BY ALL"""

CITY_HOP_AS_OF = f"""
WITH {AFTER_LOAD}, {OWNERS}, {_VERSIONS}
SELECT trans_id, client_id, trans_date, terminal_city AS city,
       lag(trans_id) OVER card AS prev_trans_id, lag(terminal_city) OVER card AS prev_city
FROM loaded_transactions JOIN owners USING (card_num)
LEFT JOIN versions v ON terminal = terminal_id AND trans_date >= coalesce(valid_from, DATE '-infinity')
                    AND trans_date < coalesce(v.valid_to, DATE 'infinity')
WHERE trans_date IS NOT NULL
WINDOW card AS (PARTITION BY card_num ORDER BY trans_date, trans_id)
QUALIFY city <> prev_city AND lag(trans_date) OVER card >= trans_date - INTERVAL 60 MINUTES"""
