"""DuckDB reference queries for the ``modeling`` results that do not need a trained model."""

from kinwatch.queries.common_sql import (
    DENSITY_CTE,
    GRAPH_CTE,
    HISTOGRAMS_CTE,
    LARGEST_COMPONENTS_CTE,
    MEASURES_CTE,
    HAS_VALID_PROFILE,
)

_GRAPH_COLUMNS = "component, pagerank, in_degree, out_degree, degree"

_EXAMPLES_CTE = f"""{GRAPH_CTE}, {MEASURES_CTE},
examples AS MATERIALIZED (
    SELECT node_id, label, features, features::DOUBLE[] || [{_GRAPH_COLUMNS}]::DOUBLE[] AS inputs
    FROM nodes JOIN measures USING (node_id) WHERE label IN (0, 1) AND {HAS_VALID_PROFILE}
)"""

GRAPH_FEATURES = f"""
WITH RECURSIVE {GRAPH_CTE}, {MEASURES_CTE} SELECT node_id, {_GRAPH_COLUMNS} FROM measures
"""

MERGED_FEATURES = f"""
WITH RECURSIVE {GRAPH_CTE}, {MEASURES_CTE}
SELECT node_id, features, label, {_GRAPH_COLUMNS}
FROM nodes JOIN measures USING (node_id) WHERE label IN (0, 1)
"""

REPORT_POINTS = f"""
WITH RECURSIVE {GRAPH_CTE}, {MEASURES_CTE}, {LARGEST_COMPONENTS_CTE}, {DENSITY_CTE},
samples AS (
    SELECT unnest(['pagerank', 'in_degree', 'out_degree', 'degree']) AS measure,
           unnest([pagerank, in_degree, out_degree, degree]) AS value
    FROM measures
),
{HISTOGRAMS_CTE}
SELECT 'components' AS series, place AS point, component, NULL::DOUBLE AS x, n_nodes::DOUBLE AS y
FROM largest
UNION ALL SELECT measure, bin, NULL, lo, n_nodes FROM histograms
UNION ALL SELECT 'pagerank_density', point, NULL, x, density FROM curve
"""

TRAINING_FRAME = f"""
WITH RECURSIVE {_EXAMPLES_CTE}
SELECT node_id, label, {", ".join(f"features[{i + 1}] AS feat_{i}" for i in range(17))},
       inputs AS assembled_features
FROM examples
"""

FEATURE_AUC = f"""
WITH RECURSIVE {_EXAMPLES_CTE},
names AS (
    SELECT unnest(range(22))::INT AS feature_index,
           unnest(['feat_' || i FOR i IN range(17)]
                  || split('{_GRAPH_COLUMNS}', ', ')) AS feature_name
),
entries AS (
    SELECT label, feature_index, if(feature_index = 18, round(input, 6), input) AS value
    FROM (SELECT label, unnest(range(22)) AS feature_index, unnest(inputs) AS input FROM examples)
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature_index ORDER BY value)
              + (count(*) OVER (PARTITION BY feature_index, value) - 1) / 2 AS mean_rank
    FROM entries
)
SELECT feature_index, feature_name,
       (sum(mean_rank * label) - sum(label) * (sum(label) + 1) / 2)
           / nullif(sum(label) * sum(1 - label), 0) AS auc
FROM names LEFT JOIN ranked USING (feature_index) GROUP BY 1, 2
"""

FEATURE_CORRELATIONS = f"""
WITH RECURSIVE {_EXAMPLES_CTE},
pairs AS (SELECT a::INT AS index_a, unnest(range(a + 1, 22))::INT AS index_b FROM range(22) t(a)),
firsts AS (SELECT inputs, unnest(range(22)) AS index_a FROM examples),
products AS (
    SELECT index_a, index_b, inputs[index_a + 1] AS x, inputs[index_b + 1] AS y
    FROM (SELECT *, unnest(range(index_a + 1, 22)) AS index_b FROM firsts)
)
SELECT index_a, index_b,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs LEFT JOIN products USING (index_a, index_b) GROUP BY 1, 2
"""
