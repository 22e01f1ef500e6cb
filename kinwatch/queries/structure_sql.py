"""DuckDB SQL equivalents of the queries in ``structure``."""

from kinwatch.queries.common_sql import (
    DEGREES_CTE,
    DENSITY_CTE,
    GRAPH_CTE,
    HISTOGRAMS_CTE,
    LABEL_CLASS_EXPR,
    LARGEST_COMPONENTS_CTE,
    MEASURES_CTE,
    components,
    pagerank_cte,
)

NODE_DEGREES = f"WITH {GRAPH_CTE}, {DEGREES_CTE} SELECT * FROM degrees"

TYPED_DEGREES = f"""
WITH {GRAPH_CTE},
ends AS (
    SELECT src AS node_id, true AS names, * FROM edges UNION ALL SELECT dst, false, * FROM edges
)
SELECT node_id, edge_type, count(*) FILTER (NOT names) AS in_degree,
       count(*) FILTER (names) AS out_degree,
       min(edge_timestamp) AS first_day, max(edge_timestamp) AS last_day
FROM ends GROUP BY 1, 2
"""

DEGREE_HISTOGRAMS = f"""
WITH {GRAPH_CTE}, {DEGREES_CTE},
samples AS (UNPIVOT degrees ON in_degree, out_degree, degree INTO NAME measure VALUE value),
{HISTOGRAMS_CTE}
SELECT * FROM histograms
"""

CONNECTED_COMPONENTS = (
    f"WITH RECURSIVE {GRAPH_CTE}, {components()} SELECT * FROM components"
)

TOP_COMPONENTS = f"WITH RECURSIVE {GRAPH_CTE}, {components()}, {LARGEST_COMPONENTS_CTE} SELECT * FROM largest"

COMPONENT_SIZE_DISTRIBUTION = f"""
WITH RECURSIVE {GRAPH_CTE}, {components()}
SELECT component_size, count(DISTINCT component) AS n_components,
       count(*) / (SELECT count(*) FROM nodes) AS node_share
FROM components GROUP BY 1
"""

PAGERANK = f"WITH {GRAPH_CTE}, {pagerank_cte()} SELECT node_id, pagerank FROM ranks"

PAGERANK_HISTOGRAM = f"""
WITH {GRAPH_CTE}, {pagerank_cte()},
samples AS (SELECT 'pagerank' AS measure, pagerank AS value FROM ranks),
{HISTOGRAMS_CTE}
SELECT bin, lo, hi, n_nodes FROM histograms
"""

PAGERANK_DENSITY = (
    f"WITH {GRAPH_CTE}, {pagerank_cte()}, {DENSITY_CTE} SELECT * FROM curve"
)

TOP_PAGERANK_NODES = f"""
WITH {GRAPH_CTE}, {DEGREES_CTE}, {pagerank_cte()}
SELECT {LABEL_CLASS_EXPR} AS label_class,
       row_number() OVER (
           PARTITION BY label_class ORDER BY round(pagerank, 6) DESC, node_id
       )::INT AS place,
       node_id, pagerank, in_degree
FROM nodes JOIN ranks USING (node_id) JOIN degrees USING (node_id) QUALIFY place <= 20
"""

GRAPH_FEATURES_BY_LABEL = f"""
WITH RECURSIVE {GRAPH_CTE}, {MEASURES_CTE},
samples AS (
    SELECT {LABEL_CLASS_EXPR} AS label_class,
           unnest(['pagerank', 'in_degree', 'out_degree', 'degree', 'component_size']) AS measure,
           unnest([pagerank, in_degree, out_degree, degree, component_size]) AS value
    FROM nodes JOIN measures USING (node_id)
)
SELECT label_class, measure, count(*) AS n_nodes, avg(value) AS mean_value,
       list(value ORDER BY value)[(count(*) + 1) // 2] AS median_value,
       list(value ORDER BY value)[(99 * count(*) + 99) // 100] AS p99_value,
       max(value) AS max_value
FROM samples GROUP BY 1, 2
"""

BACKGROUND_EFFECT = f"""
SELECT node_id, label, whole.degree, whole.component_size, whole.pagerank,
       part.degree AS sub_degree, part.component_size AS sub_component_size,
       part.pagerank AS sub_pagerank
FROM user_nodes
JOIN (WITH RECURSIVE {GRAPH_CTE}, {MEASURES_CTE} SELECT * FROM measures) whole USING (node_id)
JOIN (
    WITH RECURSIVE {GRAPH_CTE.replace("user_nodes", "user_nodes WHERE label IN (0, 1)")}, {MEASURES_CTE}
    SELECT * FROM measures
) part USING (node_id)
"""

CONTACT_BURSTS = f"""
WITH {GRAPH_CTE},
namings AS (
    SELECT DISTINCT src, dst, edge_timestamp AS day
    FROM edges WHERE edge_timestamp IS NOT NULL AND src <> dst
)
SELECT src AS node_id, n_contacts, burst_size, day AS burst_day
FROM (
    SELECT a.src, a.day, count(DISTINCT b.dst) AS burst_size
    FROM (SELECT DISTINCT src, day FROM namings) a
    JOIN namings b ON a.src = b.src AND b.day::BIGINT - a.day BETWEEN 0 AND 6 GROUP BY 1, 2
) JOIN (SELECT src, count(DISTINCT dst) AS n_contacts FROM namings GROUP BY 1) USING (src)
QUALIFY row_number() OVER (PARTITION BY src ORDER BY burst_size DESC, day) = 1
"""

GRAPH_GROWTH = f"""
WITH {GRAPH_CTE},
days AS (
    SELECT edge_timestamp, count(*) AS n_edges
    FROM edges WHERE edge_timestamp IS NOT NULL GROUP BY 1
),
entries AS (
    SELECT node_id, min(edge_timestamp) AS edge_timestamp
    FROM (SELECT unnest([src, dst]) AS node_id, edge_timestamp FROM edges) GROUP BY 1
),
daily AS (
    SELECT edge_timestamp, n_edges, count(node_id) AS new_nodes,
           count(*) FILTER (label = 1) AS new_frauds
    FROM days LEFT JOIN (entries JOIN nodes USING (node_id)) USING (edge_timestamp) GROUP BY 1, 2
)
SELECT *, (sum(n_edges) OVER so_far)::BIGINT AS total_edges,
       (sum(new_nodes) OVER so_far)::BIGINT AS total_nodes
FROM daily WINDOW so_far AS (ORDER BY edge_timestamp)
"""
