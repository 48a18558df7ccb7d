"""DuckDB SQL equivalents of `queries.cards`."""

from fraudloom.queries.common_sql import LOCATED, OWNERS

_LAG_COLUMNS = ", ".join(
    f"lag({column}, {offset}) OVER card AS prev{offset}_{suffix}"
    for offset in (1, 2, 3)
    for column, suffix in [
        ("trans_date", "dt"),
        ("amt", "amt"),
        ("oper_result", "result"),
    ]
)

CARD_HISTORY_CONTEXT = f"""
WITH {LOCATED}
SELECT trans_id, card_num, row_number() OVER card AS card_position, city, lag(city) OVER card AS prev_city,
       {_LAG_COLUMNS}
FROM located WHERE card_num IS NOT NULL
WINDOW card AS (PARTITION BY card_num ORDER BY trans_date NULLS LAST, trans_id)"""

CITY_HOP_ANY_IN_HOUR = f"""
WITH {LOCATED},
visits AS (SELECT *, date_trunc('hour', trans_date) AS clock_hour FROM located WHERE city IS NOT NULL),
earlier AS (SELECT *, unnest([clock_hour, clock_hour + INTERVAL 1 HOUR]) AS reached_hour FROM visits)
SELECT v.trans_id, v.card_num, v.trans_date, v.city,
       e.trans_id AS other_trans_id, e.trans_date AS other_trans_date, e.city AS other_city
FROM visits v JOIN earlier e ON e.card_num = v.card_num AND e.reached_hour = v.clock_hour
WHERE e.city <> v.city AND e.trans_date >= v.trans_date - INTERVAL 1 HOUR
  AND (e.trans_date, e.trans_id) < (v.trans_date, v.trans_id)
QUALIFY row_number() OVER (PARTITION BY v.trans_id ORDER BY e.trans_date DESC, e.trans_id DESC) = 1"""

CLIENT_CITY_HOP = f"""
WITH {LOCATED}, {OWNERS}
SELECT trans_id, client_id, trans_date, city, lag(trans_id) OVER client AS prev_trans_id,
       lag(city) OVER client AS prev_city, card_num = lag(card_num) OVER client AS same_card
FROM located JOIN owners USING (card_num) WHERE trans_date IS NOT NULL
WINDOW client AS (PARTITION BY client_id ORDER BY trans_date, trans_id)
QUALIFY city <> prev_city AND lag(trans_date) OVER client >= trans_date - INTERVAL 1 HOUR"""

DECLINE_RUNS = """
WITH timeline AS (
    SELECT *, oper_result IS NOT DISTINCT FROM 'REJECT' AS is_reject, row_number() OVER card AS place,
              count(*) FILTER (oper_result IS DISTINCT FROM 'REJECT') OVER card AS others_so_far
    FROM fact_transactions WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
    WINDOW card AS (PARTITION BY card_num ORDER BY trans_date, trans_id)
),
runs AS (
    SELECT arg_min(trans_id, place) AS first_trans_id, card_num, min(trans_date) AS started_at,
           max(trans_date) AS ended_at, count(*) AS reject_count,
           count(DISTINCT amt) = count(*) AND list(amt ORDER BY place) = list(amt ORDER BY amt DESC) AS amounts_fall,
           max(place) AS last_place
    FROM timeline WHERE is_reject GROUP BY card_num, others_so_far HAVING count(*) >= 3
)
SELECT r.* EXCLUDE (last_place), trans_id AS next_trans_id, oper_result AS next_result, amt AS next_amt
FROM runs r LEFT JOIN timeline t ON t.card_num = r.card_num AND place = last_place + 1"""

CARD_VELOCITY = """
SELECT trans_id, card_num,
       count(*) OVER past_hour AS count_1h, coalesce(sum(amt) OVER past_hour, 0)::DECIMAL(38, 2) AS amt_1h,
       count(*) OVER past_day AS count_24h, coalesce(sum(amt) OVER past_day, 0)::DECIMAL(38, 2) AS amt_24h,
       count(*) FILTER (oper_result = 'REJECT') OVER past_minutes AS rejects_20m
FROM fact_transactions WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
WINDOW past_minutes AS (PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL 20 MINUTES PRECEDING),
       past_hour AS (PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL 1 HOUR PRECEDING),
       past_day AS (PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL 24 HOURS PRECEDING)"""

DOUBLE_CHARGES = """
SELECT trans_id, card_num, terminal, amt, trans_date,
       lag(trans_id) OVER charge AS prev_trans_id, lag(trans_date) OVER charge AS prev_trans_date
FROM fact_transactions
WHERE oper_result = 'SUCCESS' AND amt > 0 AND card_num || terminal || oper_type || trans_date IS NOT NULL
WINDOW charge AS (PARTITION BY card_num, terminal, oper_type, amt ORDER BY trans_date, trans_id)
QUALIFY prev_trans_date >= trans_date - INTERVAL 60 SECONDS"""

AMOUNT_OUTLIERS = """
WITH charges AS (SELECT * FROM fact_transactions WHERE oper_result = 'SUCCESS' AND amt > 0),
medians AS (
    SELECT card_num, list(amt ORDER BY amt)[(count(*) + 1) // 2] AS median_amt
    FROM charges GROUP BY card_num HAVING count(*) >= 20
),
spreads AS (
    SELECT card_num, median_amt,
           list_sort(list(abs(amt - median_amt)))[(count(*) + 1) // 2]::DECIMAL(18, 2) AS deviation_amt
    FROM charges JOIN medians USING (card_num) GROUP BY ALL
)
SELECT trans_id, card_num, amt, median_amt, deviation_amt FROM charges JOIN spreads USING (card_num)
WHERE amt > median_amt + 10 * deviation_amt::DECIMAL(24, 2)"""

EXCESS_REFUNDS = """
SELECT trans_id, card_num, terminal, trans_date, amt,
       coalesce(sum(amt) FILTER (oper_type = 'PAYMENT') OVER shop, 0)::DECIMAL(38, 2) AS paid_amt,
       sum(abs(amt)) FILTER (oper_type = 'REFUND') OVER shop AS refunded_amt, refunded_amt - paid_amt AS excess_amt,
       CASE WHEN paid_amt > 0 THEN 'exceeds_payments' ELSE 'no_payment_on_record' END AS reason
FROM fact_transactions WHERE oper_result = 'SUCCESS' AND card_num || terminal || trans_date || amt IS NOT NULL
WINDOW shop AS (PARTITION BY card_num, terminal ORDER BY trans_date, trans_id)
QUALIFY oper_type = 'REFUND' AND refunded_amt > paid_amt"""
