"""DuckDB reference queries for ``preparation``."""

from kinwatch.queries.common_sql import GRAPH_CTE, LABEL_CLASS_EXPR

LABELLED_EDGES = """
SELECT e.*, s.label AS src_label, d.label AS dst_label
FROM contact_edges e JOIN user_nodes s ON s.node_id = e.src JOIN user_nodes d ON d.node_id = e.dst
"""

GRAPH_INTEGRITY = f"""
WITH {GRAPH_CTE},
lists AS (SELECT node_id, count(DISTINCT split) AS n_lists FROM split_masks GROUP BY 1),
users AS (
    SELECT *, coalesce(label IN (0, 1), false) AS labelled
    FROM nodes LEFT JOIN lists USING (node_id)
)
SELECT
    (SELECT count(*) FROM nodes) AS n_nodes,
    (SELECT count(*) FROM edges) AS n_edges,
    (SELECT count(*) FROM contact_edges WHERE src IS NULL OR dst IS NULL) AS null_end,
    (SELECT count(*) FROM contact_edges WHERE src IS NOT NULL AND dst IS NOT NULL)
        - (SELECT count(*) FROM edges) AS unknown_end,
    (SELECT count(*) FROM edges WHERE src = dst) AS loops,
    (SELECT count(*) - count(DISTINCT (src, dst)) FROM edges) AS parallel_edges,
    (SELECT count(*) FROM edges WHERE coalesce(edge_type, -1) NOT BETWEEN 0 AND 11) AS bad_type,
    (SELECT count(*) FROM nodes
     WHERE node_id NOT IN (SELECT unnest([src, dst]) FROM edges)) AS isolated,
    (SELECT count(*) FROM nodes WHERE label IS NULL OR label NOT IN (-1, 0, 1)) AS bad_label,
    (SELECT count(*) FROM lists ANTI JOIN nodes USING (node_id)) AS unknown_masked,
    (SELECT count(*) FROM users WHERE n_lists > 1) AS multi_masked,
    (SELECT count(*) FROM users WHERE n_lists > 0 AND NOT labelled) AS masked_unlabelled,
    (SELECT count(*) FROM users WHERE n_lists IS NULL AND labelled) AS labelled_unmasked
"""

FEATURE_WIDTHS = """
SELECT coalesce(len(features), -1)::INT AS width, count(*) AS n_nodes,
       count(*) FILTER (len([x FOR x IN features IF isfinite(x)]) < len(features)) AS n_not_finite,
       min(node_id) AS first_node_id
FROM user_nodes GROUP BY 1
"""

FEATURE_PROFILE = f"""
WITH entries AS (
    SELECT {LABEL_CLASS_EXPR} AS label_class, unnest(range(17))::INT AS feature_index,
           unnest(features) AS entry
    FROM user_nodes WHERE len(features) = 17
)
SELECT label_class, feature_index, count(v) AS n_values, count(*) - count(v) AS n_not_finite,
       count(*) FILTER (v = -1) AS n_blank, avg(v) AS mean_value, stddev_samp(v) AS std_value,
       min(v) AS min_value, max(v) AS max_value
FROM (SELECT *, CASE WHEN isfinite(entry) THEN entry::DOUBLE END AS v FROM entries) GROUP BY 1, 2
"""

DENSE_IDS = """
SELECT node_id AS old_id, row_number() OVER (ORDER BY node_id) - 1 AS new_id, features, label
FROM user_nodes SEMI JOIN split_masks USING (node_id)
"""

INDUCED_SUBGRAPH = f"""
WITH kept AS ({DENSE_IDS})
SELECT s.new_id AS src, d.new_id AS dst, e.src AS old_src, e.dst AS old_dst,
       edge_type, edge_timestamp
FROM contact_edges e JOIN kept s ON s.old_id = e.src JOIN kept d ON d.old_id = e.dst
"""

MASK_SPLIT = """
WITH roles AS (
    SELECT node_id, min(list_position(['train', 'valid', 'test'], split)) AS first_list,
           count(DISTINCT split) AS n_masks
    FROM split_masks WHERE split IN ('train', 'valid', 'test') GROUP BY 1
)
SELECT node_id, label, coalesce(['train', 'valid', 'test'][first_list], 'none') AS split,
       coalesce(n_masks, 0)::INT AS n_masks
FROM user_nodes LEFT JOIN roles USING (node_id)
"""

CLASS_WEIGHTS = """
SELECT label, count(*) AS n_nodes, sum(count(*)) OVER () / (2 * count(*)) AS weight
FROM user_nodes WHERE label IN (0, 1) GROUP BY label
"""
