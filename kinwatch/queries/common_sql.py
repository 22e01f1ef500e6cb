"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

from __future__ import annotations

LABEL_CLASS_EXPR = (
    "CASE label WHEN 1 THEN 'fraud' WHEN 0 THEN 'normal' ELSE 'background' END"
)

HAS_VALID_PROFILE = (
    "len(features) = 17 AND len([x FOR x IN features IF isfinite(x)]) = 17"
)

# Defines `nodes` and `edges`, keeping only edges whose endpoints both exist.
GRAPH_CTE = """
nodes AS (SELECT * FROM user_nodes),
edges AS MATERIALIZED (
    SELECT * FROM contact_edges
    WHERE src IN (SELECT node_id FROM nodes) AND dst IN (SELECT node_id FROM nodes)
)"""

# Defines `neighbors`: distinct adjacent pairs in both directions, excluding self-loops.
NEIGHBORS_CTE = """
neighbors AS MATERIALIZED (
    SELECT DISTINCT * FROM (
        SELECT src AS node_id, dst AS other FROM edges UNION ALL SELECT dst, src FROM edges
    ) WHERE node_id <> other
)"""

DEGREES_CTE = """
degrees AS (
    SELECT node_id, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree,
           coalesce(i.n, 0) + coalesce(o.n, 0) AS degree
    FROM nodes
    LEFT JOIN (SELECT dst AS node_id, count(*) AS n FROM edges GROUP BY 1) i USING (node_id)
    LEFT JOIN (SELECT src AS node_id, count(*) AS n FROM edges GROUP BY 1) o USING (node_id)
)"""

IN_TRAIN_SPLIT = "node_id IN (SELECT node_id FROM split_masks WHERE split = 'train')"


def components(name: str = "components", edges: str = "edges") -> str:
    """Build the CTE ``name`` with each node's component and its size, by min-label propagation."""
    return f"""
{name}_arcs AS MATERIALIZED (SELECT src, dst FROM {edges} UNION ALL SELECT dst, src FROM {edges}),
{name}_labels(node_id, component) USING KEY (node_id) AS (
    SELECT node_id, node_id FROM nodes
    UNION ALL
    SELECT a.dst, min(news.component)
    FROM {name}_labels news
    JOIN {name}_arcs a ON a.src = news.node_id
    JOIN recurring.{name}_labels known ON known.node_id = a.dst
    WHERE news.component < known.component
    GROUP BY a.dst
),
{name} AS (SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM {name}_labels)"""


def pagerank_cte(weight_expr: str = "1") -> str:
    """Build the ``ranks`` CTE: ten unrolled PageRank iterations personalized by ``weight_expr``."""
    iterations = "".join(f"""
rank_{step} AS MATERIALIZED (
    SELECT node_id, weight, 0.15 * weight + 0.85 * coalesce(inflow, 0) AS rank
    FROM rank_0 LEFT JOIN (
        SELECT dst AS node_id, sum(rank / n_out) AS inflow
        FROM shares JOIN rank_{step - 1} ON src = node_id GROUP BY dst
    ) USING (node_id)
),""" for step in range(1, 11))
    return f"""
shares AS MATERIALIZED (SELECT src, dst, count(*) OVER (PARTITION BY src) AS n_out FROM edges),
weights AS (SELECT node_id, ({weight_expr})::DOUBLE AS weight FROM nodes),
rank_0 AS MATERIALIZED (SELECT *, weight AS rank FROM weights),
{iterations}
ranks AS (
    SELECT node_id, weight,
           coalesce(rank * sum(weight) OVER () / nullif(sum(rank) OVER (), 0), 0) AS pagerank
    FROM rank_10
)"""


# Defines `measures`: each node's degrees, component, component size and PageRank.
MEASURES_CTE = f"""{DEGREES_CTE}, {components()}, {pagerank_cte()},
measures AS MATERIALIZED (
    SELECT * FROM degrees JOIN components USING (node_id) JOIN ranks USING (node_id)
)"""

# Defines `histograms`: log-scale histograms of the (measure, value) rows in `samples`.
HISTOGRAMS_CTE = """
spans AS (
    SELECT measure, min(log10(nullif(value, 0))) AS a, max(log10(nullif(value, 0))) AS b,
           count(*) FILTER (value = 0) AS zero_count
    FROM samples GROUP BY measure HAVING max(value) > 0
),
filled AS (
    SELECT measure,
           CASE WHEN b - a < 1e-9 THEN 0
                ELSE least(49, floor(round(50 * (log10(value) - a) / (b - a), 9))) END AS bin,
           count(*) AS n
    FROM samples JOIN spans USING (measure) WHERE value > 0 GROUP BY ALL
),
histograms AS (
    SELECT measure, bin::INT AS bin,
           pow(10, a + (b - a) * bin / 50) AS lo, pow(10, a + (b - a) * (bin + 1) / 50) AS hi,
           coalesce(n, 0) AS n_nodes, zero_count
    FROM (SELECT *, unnest(range(50)) AS bin FROM spans) LEFT JOIN filled USING (measure, bin)
)"""

# Defines `curve`: the Gaussian kernel density estimate of log10(PageRank).
DENSITY_CTE = """
logs AS (
    SELECT log10(pagerank) AS v, min(v) OVER () AS a, max(v) OVER () AS b,
           stddev_samp(v) OVER () * pow(count(*) OVER (), -0.2) AS h
    FROM ranks
),
kernels AS (
    SELECT *, a + (b - a) * point / 199 AS g
    FROM (SELECT *, unnest(range(200)) AS point FROM logs WHERE b - a >= 1e-9)
),
means AS (
    SELECT point, g, avg(exp(-0.5 * pow((g - v) / h, 2)) / (h * sqrt(2 * pi()))) AS mean
    FROM kernels GROUP BY ALL
),
curve AS (
    SELECT point::INT AS point, pow(10, g) AS x, if(mean < 1e-12, 0, mean) AS density FROM means
)"""

# Defines `largest`: the 20 largest connected components.
LARGEST_COMPONENTS_CTE = """
largest AS (
    SELECT row_number() OVER (ORDER BY component_size DESC, component)::INT AS place,
           component, component_size AS n_nodes
    FROM components WHERE node_id = component QUALIFY place <= 20
)"""
