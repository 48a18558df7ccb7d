"""DuckDB SQL equivalents of the queries in `queries.networks` that can be expressed in SQL."""

_CLIENT_LINKS = """
links AS (
    SELECT a.client_id AS one, b.client_id AS other FROM bank_clients a JOIN bank_clients b USING (passport_num)
    WHERE passport_num <> ''
    UNION SELECT a.client_id, b.client_id FROM bank_clients a JOIN bank_clients b USING (phone) WHERE phone <> ''
)"""

_CARD_TERMINAL_PAIRS = """
uses AS (SELECT DISTINCT card_num, terminal FROM fact_transactions WHERE card_num IS NOT NULL AND terminal IS NOT NULL),
frauds AS (SELECT * FROM fact_transactions JOIN review_labels USING (trans_id) WHERE is_fraud)"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE {_CLIENT_LINKS},
reach(client_id, reached) AS (
    SELECT client_id, client_id FROM bank_clients UNION SELECT client_id, other FROM reach JOIN links ON one = reached
)
SELECT client_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY client_id"""

BLACKLIST_LINK_DISTANCE = f"""
WITH RECURSIVE {_CLIENT_LINKS},
nearest(client_id, link_count, source_client_id) USING KEY (client_id) AS (
    SELECT client_id, 0, client_id FROM bank_clients SEMI JOIN fact_blacklist USING (passport_num)
    UNION ALL
    SELECT other, min(link_count) + 1, min(source_client_id) FROM nearest JOIN links ON one = client_id
    WHERE other NOT IN (SELECT client_id FROM recurring.nearest) GROUP BY other
)
SELECT * FROM nearest"""

COMMON_COMPROMISE_POINTS = f"""
WITH {_CARD_TERMINAL_PAIRS},
victims AS (SELECT card_num, min(trans_date) AS fraud_time FROM frauds GROUP BY card_num)
SELECT terminal,
       count(DISTINCT card_num) FILTER (trans_date < fraud_time AND trans_date >= fraud_time - INTERVAL 336 HOURS)
       AS victim_count, count(DISTINCT card_num) AS card_count, victim_count / card_count AS victim_share
FROM fact_transactions LEFT JOIN victims USING (card_num) WHERE terminal IS NOT NULL AND trans_date IS NOT NULL
GROUP BY terminal HAVING victim_count >= 3"""

_PROPAGATION_STEPS = ",".join(f"""
scores{step + 1} AS MATERIALIZED (
    SELECT n.node, n.degree, 0.15 * n.base + 0.85 * sum(s.score / s.degree) AS score
    FROM nodes n JOIN edges e ON e.node = n.node JOIN scores{step} s ON s.node = e.other
    GROUP BY n.node, n.degree, n.base
)""" for step in range(10))

RISK_PROPAGATION = f"""
WITH {_CARD_TERMINAL_PAIRS},
edges AS (
    SELECT ['card', card_num] AS node, ['terminal', terminal] AS other FROM uses
    UNION ALL SELECT ['terminal', terminal], ['card', card_num] FROM uses
),
nodes AS (
    SELECT node, count(*) AS degree,
           if(bool_or(is_source), 1 / sum(bool_or(is_source)::INTEGER) OVER (), 0) AS base
    FROM edges LEFT JOIN (SELECT DISTINCT ['card', card_num] AS node, true AS is_source FROM frauds) USING (node)
    GROUP BY node
),
scores0 AS (SELECT node, degree, base AS score FROM nodes), {_PROPAGATION_STEPS}
SELECT node[1] AS node_type, node[2] AS node_id, score AS risk_score FROM scores10"""

SIMILAR_CARDS = f"""
WITH {_CARD_TERMINAL_PAIRS},
sized AS (SELECT *, count(*) OVER (PARTITION BY card_num) AS size FROM uses QUALIFY size >= 5)
SELECT a.card_num AS card_a, b.card_num AS card_b, count(*) AS shared_terminals,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.terminal = b.terminal AND a.card_num < b.card_num
GROUP BY a.card_num, b.card_num, a.size, b.size HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))"""
