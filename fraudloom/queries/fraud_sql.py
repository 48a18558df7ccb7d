"""DuckDB SQL equivalents of the queries in `queries.fraud`."""

from fraudloom.queries.common_sql import (
    AFTER_LOAD,
    LOCATED,
    OWNERS,
    STORED_HITS,
    cumulative_report_sql,
    judged,
    report,
    stored,
    total,
)

FRAUD_REPORT = f"WITH {STORED_HITS} {report('stored')}"
FRAUD_PASSPORT = f"{FRAUD_REPORT} WHERE rule_name = 'passport'"
FRAUD_CONTRACT = f"{FRAUD_REPORT} WHERE rule_name = 'contract'"
FRAUD_CITY_HOP = f"{FRAUD_REPORT} WHERE rule_name = 'city_hop'"
FRAUD_AMOUNT_PROBING = f"{FRAUD_REPORT} WHERE rule_name = 'amount_probing'"

_REPORT_QUERIES = [
    report("early", "TIMESTAMP '2024-02-12 12:00:00'"),
    report("stored", "TIMESTAMP '2024-02-26 12:00:00'"),
    report("stored", "TIMESTAMP '2024-02-27 12:00:00'"),
]

FRAUD_REPORT_APPEND = f"""
WITH {STORED_HITS}, {stored("early", "load_dt < TIMESTAMP '2024-02-12 12:00:00'")}, {judged("early")}
{cumulative_report_sql(*_REPORT_QUERIES)}"""

FRAUD_DAILY_SUMMARY = f"""
WITH {STORED_HITS},
per_transaction AS (
    SELECT trans_day, rule_name, client_id, amt, oper_result, count(*) AS hits
    FROM (SELECT *, trans_date::DATE AS trans_day FROM stored_hits)
    GROUP BY trans_id, client_id, amt, oper_result, CUBE (trans_day, rule_name)
)
SELECT trans_day, rule_name, sum(hits)::BIGINT AS hit_count, count(*) AS trans_count,
       count(DISTINCT client_id) AS client_count, {total(where="oper_result = 'SUCCESS'")} AS success_amt
FROM per_transaction GROUP BY trans_day, rule_name"""

RULE_OVERLAP = f"""
WITH {STORED_HITS}
SELECT f.by_passport IS TRUE AS by_passport, f.by_contract IS TRUE AS by_contract,
       f.by_city_hop IS TRUE AS by_city_hop, f.by_amount_probing IS TRUE AS by_amount_probing,
       count(*) AS trans_count, count(DISTINCT t.card_num) AS card_count, {total("t.amt")} AS amt_total
FROM fact_transactions t LEFT JOIN stored_flags f USING (trans_id) GROUP BY 1, 2, 3, 4"""

CLIENT_FRAUD_RANKING = f"""
WITH {STORED_HITS},
cases AS (
    SELECT client_id, fio, phone, count(DISTINCT rule_name) AS rule_count, count(*) AS hit_count,
           min(trans_date) AS first_hit_at, max(trans_date) AS last_hit_at
    FROM stored_hits GROUP BY ALL
)
SELECT client_id, (row_number() OVER (ORDER BY rule_count DESC, hit_count DESC, client_id))::INTEGER AS case_rank,
       * EXCLUDE (client_id)
FROM cases QUALIFY case_rank <= 100"""

TERMINAL_HOTSPOTS = f"""
WITH {STORED_HITS},
counted AS (
    SELECT terminal_id, terminal_city, count(*) FILTER (by_city_hop OR by_amount_probing) AS flagged_count,
           count(*) AS trans_count
    FROM fact_transactions t JOIN dim_terminals ON t.terminal = terminal_id LEFT JOIN stored_flags USING (trans_id)
    WHERE terminal_city IS NOT NULL GROUP BY ALL HAVING flagged_count > 0
)
SELECT terminal_id, terminal_city,
       (row_number() OVER (PARTITION BY terminal_city ORDER BY flagged_count DESC, trans_count, terminal_id))::INTEGER
       AS city_rank, flagged_count, trans_count, flagged_count / trans_count AS flagged_share
FROM counted QUALIFY city_rank <= 3"""

RULE_PRECISION = f"""
WITH {STORED_HITS},
outcomes AS (
    SELECT is_fraud, unnest(['passport', 'contract', 'city_hop', 'amount_probing', 'any']) AS rule_name,
           unnest([by_passport, by_contract, by_city_hop, by_amount_probing,
                   by_passport OR by_contract OR by_city_hop OR by_amount_probing]) IS TRUE AS fired
    FROM fact_transactions LEFT JOIN stored_flags USING (trans_id) LEFT JOIN review_labels USING (trans_id)
)
SELECT rule_name, count(*) FILTER (fired) AS flagged_count, count(*) FILTER (fired AND is_fraud) AS true_count,
       count(*) FILTER (fired AND NOT is_fraud) AS false_count,
       count(*) FILTER (is_fraud AND NOT fired) AS missed_count,
       true_count / nullif(true_count + false_count, 0) AS precision_rate,
       true_count / nullif(true_count + missed_count, 0) AS recall_rate
FROM (SELECT unnest(['passport', 'contract', 'city_hop', 'amount_probing', 'any']) AS rule_name)
LEFT JOIN outcomes USING (rule_name) GROUP BY rule_name"""


def _backtest_sql(
    rule_name: str, rejections: int, limit_minutes: int, predicate: str
) -> str:
    lookback_rows = max(rejections, 1)
    return f"""
SELECT '{rule_name}' AS rule_name, {rejections} AS rejections, {limit_minutes} AS limit_minutes,
       count(*) AS hit_count, count(DISTINCT client_id) AS client_count
FROM timeline WHERE {predicate} AND times[{-lookback_rows - 1}] >= trans_date - INTERVAL {limit_minutes} MINUTES"""


def _amount_probing_predicate(rejections: int) -> str:
    conditions = (
        f"results[-{n + 1}] = 'REJECT' AND amounts[-{n + 1}] > amounts[-{n}]"
        for n in range(1, rejections + 1)
    )
    return " AND ".join(["oper_result = 'SUCCESS'", *conditions])


_BACKTEST_QUERIES = [
    _backtest_sql("city_hop", 0, minutes, "cities[-2] <> city")
    for minutes in (15, 30, 60, 120, 240)
] + [
    _backtest_sql(
        "amount_probing", rejections, minutes, _amount_probing_predicate(rejections)
    )
    for rejections in (2, 3, 4)
    for minutes in (10, 20, 40)
]

RULE_THRESHOLD_BACKTEST = f"""
WITH {OWNERS}, {LOCATED},
timeline AS (
    SELECT *, list(city) OVER recent AS cities, list(trans_date) OVER recent AS times,
              list(amt) OVER recent AS amounts, list(oper_result) OVER recent AS results
    FROM located JOIN owners USING (card_num) WHERE trans_date IS NOT NULL
    WINDOW recent AS (PARTITION BY card_num ORDER BY trans_date, trans_id ROWS 4 PRECEDING)
)
{" UNION ALL ".join(_BACKTEST_QUERIES)}"""

RULE_BLIND_SPOTS = f"""
WITH {LOCATED}
SELECT trans_date::DATE AS trans_day,
       CASE WHEN trans_date IS NULL THEN 'no_time' WHEN k.card_num IS NULL THEN 'unknown_card'
            WHEN a.account_num IS NULL THEN 'no_account' WHEN client_id IS NULL THEN 'no_client'
            WHEN terminal_id IS NULL THEN 'unknown_terminal' WHEN city IS NULL THEN 'no_city'
            WHEN amt IS NULL THEN 'no_amount' ELSE 'covered' END AS reason,
       count(*) AS trans_count, {total()} AS amt_total
FROM located t LEFT JOIN bank_cards k ON k.card_num = t.card_num
LEFT JOIN bank_accounts a ON a.account_num = k.account_num LEFT JOIN bank_clients ON client_id = client
GROUP BY 1, 2"""

HITS_CHANGED_BY_LOAD = f"""
WITH {AFTER_LOAD}, {OWNERS}, {judged("stored")}, {judged("loaded")}
SELECT trans_id, rule_name, 'gone' AS change_type, card_num, trans_date
FROM stored_hits ANTI JOIN loaded_hits USING (trans_id, rule_name)
UNION ALL
SELECT trans_id, rule_name, 'new', card_num, trans_date
FROM loaded_hits ANTI JOIN stored_hits USING (trans_id, rule_name) SEMI JOIN fact_transactions USING (trans_id)"""

FRAUD_HIT_CAUSES = f"""
WITH {STORED_HITS},
causes AS (
    SELECT trans_id, 'passport' AS rule_name, 'passport_blacklisted' AS cause, entry_dt::TIMESTAMP AS since,
           NULL AS related_trans_id
    FROM stored_flags JOIN fact_blacklist USING (passport_num)
    UNION ALL SELECT trans_id, 'passport', 'passport_expired', passport_valid_to + 1, NULL FROM stored_flags
    UNION ALL SELECT trans_id, 'contract', 'contract_ended', account_valid_to + 1, NULL FROM stored_flags
    UNION ALL SELECT trans_id, 'city_hop', 'other_city', times[-2], ids[-2] FROM stored_flags
    UNION ALL SELECT trans_id, 'amount_probing', 'falling_rejections', times[1], ids[1] FROM stored_flags
)
SELECT trans_id, rule_name, card_num, client_id, trans_date, cause, since, related_trans_id
FROM stored_hits JOIN causes USING (trans_id, rule_name)
QUALIFY row_number() OVER (PARTITION BY trans_id, rule_name ORDER BY since NULLS LAST, cause) = 1"""

FRAUD_CASES = f"""
WITH {STORED_HITS},
flagged AS (
    SELECT *, trans_date > lag(trans_date) OVER (PARTITION BY client_id ORDER BY trans_date) + INTERVAL 72 HOURS
              AS after_quiet
    FROM stored_flags SEMI JOIN stored_hits USING (trans_id)
),
numbered AS (
    SELECT *, count(*) FILTER (after_quiet) OVER (PARTITION BY client_id ORDER BY trans_date) AS case_no FROM flagged
)
SELECT client_id, min(trans_date) AS started_at, max(trans_date) AS ended_at, count(*) AS trans_count,
       count(*) FILTER (by_passport) AS passport_hits, count(*) FILTER (by_contract) AS contract_hits,
       count(*) FILTER (by_city_hop) AS city_hop_hits, count(*) FILTER (by_amount_probing) AS amount_probing_hits,
       {total(where="oper_result = 'SUCCESS'")} AS success_amt
FROM numbered GROUP BY client_id, case_no"""
