"""DuckDB reference queries for ``deliveries``, using full recomputation."""

from kinwatch.queries.common_sql import DEGREES_CTE, GRAPH_CTE, MEASURES_CTE, components

_ALL_USERS_CTE = """
nodes AS (
    SELECT DISTINCT node_id
    FROM (SELECT node_id FROM user_nodes UNION ALL SELECT node_id FROM node_updates)
    WHERE node_id IS NOT NULL
)"""

_BOTH_ENDPOINTS_KNOWN = (
    "src IN (SELECT node_id FROM nodes) AND dst IN (SELECT node_id FROM nodes)"
)

_UPDATED_GRAPH_CTE = f"""{_ALL_USERS_CTE},
old_edges AS MATERIALIZED (SELECT src, dst FROM contact_edges WHERE {_BOTH_ENDPOINTS_KNOWN}),
new_edges AS MATERIALIZED (
    SELECT src, dst FROM (SELECT DISTINCT * FROM edge_feed) WHERE {_BOTH_ENDPOINTS_KNOWN}
),
edges AS MATERIALIZED (SELECT * FROM old_edges UNION ALL SELECT * FROM new_edges)"""

UPDATED_NODES = """
WITH winners AS (
    SELECT * FROM node_updates WHERE node_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY node_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT node_id, features, label, update_id,
       if(node_id IN (SELECT node_id FROM user_nodes), 'updated', 'inserted') AS outcome
FROM winners
UNION ALL
SELECT node_id, features, label, NULL, 'kept' FROM user_nodes ANTI JOIN winners USING (node_id)
"""

LATEST_RESULTS = """
SELECT node_id, run_id, label, prediction, score
FROM model_scores WHERE prediction IN (0, 1) AND isfinite(score)
QUALIFY row_number() OVER (
    PARTITION BY node_id ORDER BY run_id DESC, score DESC, prediction DESC, label DESC NULLS LAST
) = 1
"""

REFRESHED_GRAPH_FEATURES = f"""
SELECT node_id, fresh.component, earlier.component AS old_component,
       pagerank, in_degree, out_degree, degree
FROM (WITH RECURSIVE {_UPDATED_GRAPH_CTE}, {MEASURES_CTE} SELECT * FROM measures) fresh
LEFT JOIN (WITH RECURSIVE {GRAPH_CTE}, {components()} SELECT * FROM components) earlier USING (node_id)
"""

FEED_EDGE_STATUS = f"""
WITH {_ALL_USERS_CTE}
SELECT DISTINCT edge_id, src, dst, edge_type, edge_timestamp,
       CASE WHEN src IS NULL OR dst IS NULL THEN 'null_end'
            WHEN {_BOTH_ENDPOINTS_KNOWN} THEN 'stored' ELSE 'unknown_end' END AS status
FROM edge_feed
"""

CURRENT_DEGREES = f"""
WITH {_UPDATED_GRAPH_CTE}, {DEGREES_CTE},
gains AS (
    SELECT node_id, count(*) AS n FROM (SELECT unnest([src, dst]) AS node_id FROM new_edges)
    GROUP BY 1
)
SELECT degrees.*, coalesce(n, 0) AS gained
FROM degrees LEFT JOIN gains USING (node_id) WHERE degree > 0
"""

CURRENT_COMPONENTS = f"""
WITH RECURSIVE {_UPDATED_GRAPH_CTE}, {components("fresh")}, {components("earlier", "old_edges")}
SELECT node_id, fresh.component, fresh.component <> earlier.component AS moved
FROM fresh JOIN earlier USING (node_id)
"""

DAILY_ACTIVITY = """
SELECT make_timestamp(epoch_us(logged_at))::DATE AS logged_day, edge_type,
       count(DISTINCT edge_id) AS n_edges, count(DISTINCT src) AS n_sources,
       min(edge_timestamp) AS oldest_day
FROM edge_feed GROUP BY 1, 2
"""

RUN_CONFUSION = """
WITH runs AS (
    SELECT run_id,
           count(*) FILTER (label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (label = 1 AND prediction = 0) AS fn,
           count(*) FILTER (label = 0 AND prediction = 0) AS tn
    FROM model_scores WHERE label IN (0, 1) AND prediction IN (0, 1) GROUP BY 1
)
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       ((tp + fn) * if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn))
        + (tn + fp) * if(tn = 0, 0, 2 * tn / (2 * tn + fp + fn))) / (tp + fp + fn + tn) AS f1
FROM runs
"""
