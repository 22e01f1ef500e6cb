"""DuckDB reference queries for ``exposure``."""

from kinwatch.queries.common_sql import (
    DEGREES_CTE,
    GRAPH_CTE,
    IN_TRAIN_SPLIT,
    LABEL_CLASS_EXPR,
    NEIGHBORS_CTE,
    HAS_VALID_PROFILE,
    components,
    pagerank_cte,
)
from kinwatch.queries.preparation_sql import MASK_SPLIT

EDGE_LABEL_MIXING = f"""
WITH classes AS (SELECT node_id, {LABEL_CLASS_EXPR} AS class FROM user_nodes),
counted AS (
    SELECT edge_type, s.class AS src_class, d.class AS dst_class, count(*) AS n_edges
    FROM contact_edges JOIN classes s ON s.node_id = src JOIN classes d ON d.node_id = dst
    GROUP BY ALL
)
SELECT *, n_edges / sum(n_edges) OVER (PARTITION BY edge_type, src_class) AS dst_share FROM counted
"""

MUTUAL_CONTACTS = """
WITH named AS (
    SELECT src, dst, count(*) AS n, min(edge_timestamp) AS first_day,
           coalesce(min(label) = 1, false)::INT AS by_fraud
    FROM contact_edges JOIN user_nodes ON node_id = src GROUP BY 1, 2
)
SELECT ab.src AS node_a, ab.dst AS node_b, ab.n AS n_ab, ba.n AS n_ba,
       CASE WHEN ab.first_day > ba.first_day THEN ab.first_day
            WHEN ab.first_day <= ba.first_day THEN ba.first_day END AS mutual_day,
       ab.by_fraud + ba.by_fraud AS n_fraud
FROM named ab JOIN named ba ON ab.src = ba.dst AND ab.dst = ba.src WHERE ab.src < ab.dst
"""

TRIANGLE_COUNTS = f"""
WITH {GRAPH_CTE}, {NEIGHBORS_CTE},
sizes AS (
    SELECT node_id, count(other) AS n_neighbors FROM nodes LEFT JOIN neighbors USING (node_id)
    GROUP BY 1
),
upward AS MATERIALIZED (
    SELECT n.node_id AS low, other AS high
    FROM neighbors n JOIN sizes a ON a.node_id = n.node_id JOIN sizes b ON b.node_id = other
    WHERE (a.n_neighbors, a.node_id) < (b.n_neighbors, b.node_id)
),
wedges AS MATERIALIZED (
    SELECT low AS a, x.high AS b, y.high AS c FROM upward x JOIN upward y USING (low)
),
corners AS (
    SELECT unnest([a, b, c]) AS node_id, 1 AS corner FROM wedges JOIN upward ON low = b AND high = c
)
SELECT node_id, n_neighbors, count(corner) AS triangles,
       if(n_neighbors < 2, 0, 2 * count(corner) / (n_neighbors * (n_neighbors - 1))) AS clustering
FROM sizes LEFT JOIN corners USING (node_id) GROUP BY 1, 2
"""

NEIGHBOR_FEATURE_MEANS = f"""
WITH {GRAPH_CTE}, {NEIGHBORS_CTE}
SELECT n.node_id, count(*) AS n_neighbors,
       [{", ".join(f"avg(features[{index}]::DOUBLE)" for index in range(1, 18))}] AS mean_features
FROM neighbors n JOIN nodes o ON o.node_id = other WHERE {HAS_VALID_PROFILE} GROUP BY 1
"""

NEIGHBOR_FRAUD_EXPOSURE = f"""
WITH {GRAPH_CTE}, {NEIGHBORS_CTE},
known AS (
    SELECT node_id AS other, label AS verdict
    FROM nodes WHERE label IN (0, 1) AND {IN_TRAIN_SPLIT}
)
SELECT node_id, count(other) AS n_neighbors, count(verdict) AS n_known,
       count(*) FILTER (verdict = 1) AS n_fraud, avg(verdict) AS fraud_share
FROM nodes LEFT JOIN neighbors USING (node_id) LEFT JOIN known USING (other) GROUP BY 1
"""

HELD_OUT_EXPOSURE = f"""
SELECT split,
       CASE WHEN e.n_fraud > 0 THEN 'fraud_neighbor'
            WHEN n_known > 0 THEN 'normal_neighbors' ELSE 'no_known_neighbor' END AS exposure,
       count(*) AS n_nodes, sum(label)::BIGINT AS n_fraud, avg(label) AS fraud_rate
FROM ({NEIGHBOR_FRAUD_EXPOSURE}) e JOIN ({MASK_SPLIT}) USING (node_id)
WHERE split IN ('valid', 'test') AND label IN (0, 1) GROUP BY 1, 2
"""

SHARED_CONTACT_EXPOSURE = f"""
WITH {GRAPH_CTE},
named AS (
    SELECT DISTINCT node_id, dst, coalesce(label = 1 AND {IN_TRAIN_SPLIT}, false)::INT AS fraud
    FROM edges JOIN nodes ON node_id = src WHERE src <> dst
),
others AS (
    SELECT node_id, count(*) OVER contact - 1 AS n, sum(fraud) OVER contact - fraud AS n_fraud
    FROM named WINDOW contact AS (PARTITION BY dst)
)
SELECT node_id, count(n) AS n_contacts, count(*) FILTER (n > 0) AS n_shared,
       coalesce(sum(n), 0)::BIGINT AS n_links, coalesce(sum(n_fraud), 0)::BIGINT AS n_fraud_links
FROM nodes LEFT JOIN others USING (node_id) GROUP BY 1
"""

FRAUD_PAGERANK = f"""
WITH {GRAPH_CTE}, {pagerank_cte(f"coalesce(label = 1 AND {IN_TRAIN_SPLIT}, false)")}
SELECT node_id, weight = 1 AS known_fraud, pagerank AS fraud_rank FROM ranks
"""

HOPS_TO_FRAUD = f"""
WITH RECURSIVE {GRAPH_CTE}, {NEIGHBORS_CTE},
reached(node_id, hops, nearest_fraud) USING KEY (node_id) AS (
    SELECT node_id, 0, node_id FROM nodes WHERE label = 1
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_fraud) FROM reached JOIN neighbors USING (node_id)
    WHERE other NOT IN (SELECT node_id FROM recurring.reached) GROUP BY other
)
SELECT node_id, hops, nearest_fraud FROM nodes LEFT JOIN reached USING (node_id)
"""

FRAUD_GROUPS = f"""
WITH RECURSIVE {GRAPH_CTE}, {DEGREES_CTE}, {components()}
SELECT component, count(*) AS n_nodes, sum(out_degree)::BIGINT AS n_edges,
       count(*) FILTER (label = 1) AS n_fraud, count(*) FILTER (label = 0) AS n_normal,
       n_nodes - n_fraud - n_normal AS n_background, n_fraud / (n_fraud + n_normal) AS fraud_rate,
       first(node_id ORDER BY degree DESC, node_id) AS hub_node_id
FROM nodes JOIN components USING (node_id) JOIN degrees USING (node_id)
GROUP BY component HAVING n_nodes > 1 AND n_fraud > 0
"""
