"""Fraud ring detection: small, dense groups with a high fraud rate inside large components.

Rings whose members list each other produce triangles with at least two known fraud nodes. Rings
that reuse contacts produce fraud nodes with several contacts in common. Edges from both patterns
are grouped into connected components, excluding edges whose endpoints have low neighborhood
overlap, such as those to a high-degree contact. The patterns also pull in members without a fraud
label; these are the investigation leads that the search is meant to find.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinwatch.functions.labels import is_labeled, is_fraud, is_normal
from kinwatch.graph.components import components_from_edges, assign_component_ids
from kinwatch.graph.model import Graph, symmetrize_edges
from kinwatch.graph.neighborhoods import neighbor_counts
from kinwatch.graph.triangles import find_triangles
from kinwatch.operators.joins import lookup_join
from kinwatch.operators.ordering import with_running_totals
from kinwatch.session import run_concurrently
from kinwatch.sources.scratch import Snapshot

# Sub-rings covering less than this fraction of a component are dense cores, not a way to split it.
_MIN_SUBGROUP_COVERAGE = 0.9


@dataclass(frozen=True)
class RingCriteria:
    """Thresholds that a group must meet to count as a ring.

    ``overlaps`` are increasing thresholds on the cosine similarity of an edge's two endpoint
    neighborhoods: a group larger than ``max_members`` is split again at the next threshold. If it
    is a ring itself and cannot be split into rings without losing a member, it is reported whole
    and flagged ``oversized``.
    """

    min_members: int = 3
    max_members: int = 40
    min_frauds: int = 2
    min_density: float = 0.3
    min_component_size: int = 100
    overlaps: tuple[float, ...] = (0.3, 0.5, 0.7, 0.9)


def find_rings(graph: Graph, criteria: RingCriteria = RingCriteria()) -> DataFrame:
    """Return one row per ring member with the ring's metrics; ``place`` 1 is the most suspicious.

    ``score`` is the ring's density times the binomial log-likelihood ratio comparing the fraud rate
    of its labeled members with the base rate of all labeled users. ``is_lead`` flags members that
    are not labeled yet.
    """
    pairs = graph.pairs
    degrees = Snapshot(neighbor_counts(graph)).rows
    labels = graph.nodes.select("node_id", "label")
    base_rate = graph.nodes.filter(is_labeled()).agg(F.avg("label")).first()[0]
    is_ring = (
        (F.col("n_members") >= criteria.min_members)
        & (F.col("n_fraud") >= criteria.min_frauds)
        & (F.col("density") >= criteria.min_density)
        & (F.col("fraud_rate") >= F.lit(base_rate))
    )

    def enrich_members(members: DataFrame) -> Snapshot:
        return Snapshot(members.join(degrees, "node_id").join(labels, "node_id"))

    def filter_rings(components: DataFrame) -> DataFrame:
        enriched = enrich_members(components.selectExpr("node_id", "component AS ring"))
        ring_ids = _summarize_rings(graph, enriched.rows).filter(is_ring).select("ring")
        ring_members = lookup_join(
            enriched.rows, ring_ids, "ring", "semi", max_table_rows=enriched.n_rows
        )
        return ring_members.select("node_id", "ring")

    def find_candidates() -> DataFrame:
        shared_edges = _shared_contact_edges(graph, degrees, min(criteria.overlaps))
        edges = _triangle_edges(graph, degrees).union(shared_edges)
        return _candidate_rings(graph, Snapshot(edges), criteria, filter_rings)

    graph_components, members = run_concurrently(
        graph.spark,
        lambda: components_from_edges(pairs.rows, pairs.n_rows),
        find_candidates,
    )
    enriched = enrich_members(members)
    rings = (
        _summarize_rings(graph, enriched.rows)
        .withColumn("oversized", F.col("n_members") > criteria.max_members)
        .join(graph_components.withColumnRenamed("node_id", "ring"), "ring")
        .withColumn("score", F.col("density") * _log_likelihood_ratio(base_rate))
        .filter(is_ring)
        .filter(F.col("component_size") >= criteria.min_component_size)
    )
    order_by = [F.round("score", 9).desc(), "ring"]
    ranked = with_running_totals(
        rings.withColumn("rings", F.lit(1)), [], order_by, ["rings"]
    )
    return lookup_join(
        enriched.rows, ranked, "ring", max_table_rows=enriched.n_rows
    ).select(
        F.col("running_rings").alias("place"),
        "node_id",
        "label",
        (~is_labeled()).alias("is_lead"),
        *rings.columns,
    )


def _triangle_edges(graph: Graph, degrees: DataFrame) -> DataFrame:
    """Return the edges of triangles with two or more fraud nodes, with their endpoint ``overlap``.

    Each such edge touches a fraud node adjacent to another fraud node, so all its triangles lie
    among those fraud nodes and their neighbors. Only that small subgraph is searched.
    """
    fraud_ids = graph.nodes.filter(is_fraud()).select("node_id")
    edges = symmetrize_edges(graph.pairs.rows)
    seed_ids = (
        graph.attach_both(edges, fraud_ids, "semi")
        .selectExpr("src AS node_id")
        .distinct()
    )
    neighbor_ids = (
        graph.attach(edges, seed_ids, "src", "semi")
        .selectExpr("dst AS node_id")
        .distinct()
    )
    subgraph = Graph(Snapshot(neighbor_ids).rows, graph.pairs.rows)

    triangles = find_triangles(subgraph, degrees.join(subgraph.ids, "node_id", "semi"))
    for vertex in "abc":
        triangles = graph.attach(
            triangles, fraud_ids.withColumn(f"fraud_{vertex}", F.lit(1)), vertex, "left"
        )
    triangle_edges = triangles.fillna(0, ["fraud_a", "fraud_b", "fraud_c"]).selectExpr(
        "stack(3, a, b, a, c, b, c) AS (src, dst)",
        "fraud_a + fraud_b + fraud_c >= 2 AS suspect",
    )
    edge_stats = triangle_edges.groupBy("src", "dst").agg(
        F.count("*").alias("n_common"), F.bool_or("suspect").alias("suspect")
    )
    overlap = "(n_common + 2) / sqrt((src_n_neighbors + 1D) * (dst_n_neighbors + 1D)) AS overlap"
    with_degrees = graph.attach_both(edge_stats.filter("suspect"), degrees)
    return with_degrees.selectExpr("src", "dst", overlap)


def _shared_contact_edges(
    graph: Graph, degrees: DataFrame, min_overlap: float
) -> DataFrame:
    """Return edges from fraud node pairs to their shared contacts, if they share at least two.

    ``overlap`` is the lesser of the pair's neighborhood similarity and the fraction of fraud nodes
    among the contact's neighbors. Each edge that reaches ``min_overlap`` is returned once, with its
    highest overlap.
    """
    fraud_ids = graph.nodes.filter(is_fraud()).select("node_id")
    fraud_edges = Snapshot(
        graph.attach(symmetrize_edges(graph.pairs.rows), fraud_ids, "src", "semi")
    ).rows
    fraud_counts = fraud_edges.groupBy(F.expr("dst AS node_id")).agg(
        F.count("*").alias("n_frauds")
    )
    contacts = fraud_counts.filter("n_frauds > 1").join(degrees, "node_id")
    contacts = contacts.selectExpr(
        "node_id", "n_frauds", "n_frauds / n_neighbors AS fraud_share"
    )

    # Edges to a low-risk contact cannot reach min_overlap, but it still counts as a shared contact.
    is_low_risk = (F.col("fraud_share") < min_overlap).alias("is_harmless")
    entry = F.struct(is_low_risk, "n_frauds", F.col("dst").alias("contact"))
    by_fraud_node = graph.attach(fraud_edges, contacts, "dst").groupBy(
        F.expr("src AS node_id")
    )
    sorted_contacts = by_fraud_node.agg(
        F.sort_array(F.collect_list(entry)).alias("ranked")
    )
    contact_lists = Snapshot(
        sorted_contacts.filter("size(ranked) > 1").join(degrees, "node_id")
    )

    node_attrs = contact_lists.rows.selectExpr(
        "node_id", "n_neighbors", "ranked.contact AS contacts"
    )
    pairs = graph.attach_both(
        _candidate_pairs(contact_lists.rows, min_overlap),
        node_attrs,
        max_facts=contact_lists.n_rows,
    )
    max_similarities = (
        pairs.withColumn("common", F.array_intersect("src_contacts", "dst_contacts"))
        .filter("size(common) > 1")
        .select(
            "src", "dst", "common", _cosine_similarity(F.size("common")).alias("cosine")
        )
        .selectExpr("src", "dst", "cosine", "explode(common) AS contact")
        .selectExpr("explode(array(src, dst)) AS fraud", "contact", "cosine")
        .groupBy("fraud", "contact")
        .agg(F.max("cosine").alias("cosine"))
    )
    scored_edges = graph.attach(max_similarities, contacts, "contact").selectExpr(
        "fraud AS src", "contact AS dst", "least(fraud_share, cosine) AS overlap"
    )
    return scored_edges.filter(F.col("overlap") >= min_overlap)


def _candidate_pairs(contact_lists: DataFrame, min_overlap: float) -> DataFrame:
    """Find fraud node pairs that can reach ``min_overlap`` and share a non-low-risk contact.

    Uses prefix filtering. A node with n neighbors needs at least k = max(2, min_overlap ** 2 * n)
    shared contacts. All ``ranked`` lists use the same sort order, rare contacts first and low-risk
    ones last, so the first shared contact is not among the last k - 1 of either list (Bayardo, Ma
    and Srikant, "Scaling up all pairs similarity search", WWW 2007).
    """
    # The epsilon prevents floating-point error from raising the threshold by one.
    min_shared = F.greatest(
        F.lit(2), F.ceil(min_overlap**2 * F.col("n_neighbors") - 1e-6)
    )
    prefixes = (
        contact_lists.selectExpr("*", "size(ranked) AS n_listed")
        .selectExpr(
            "node_id", "n_neighbors", "n_listed", "posexplode(ranked) AS (place, entry)"
        )
        .filter(
            (F.col("place") <= F.col("n_listed") - min_shared)
            & ~F.col("entry.is_harmless")
        )
        .select("entry.contact", "node_id", "n_neighbors", "n_listed")
    )
    src_prefixes, dst_prefixes = (
        prefixes.toDF(
            "contact", endpoint, f"{endpoint}_n_neighbors", f"{endpoint}_n_listed"
        )
        for endpoint in ("src", "dst")
    )
    can_reach_overlap = (
        _cosine_similarity(F.least("src_n_listed", "dst_n_listed")) >= min_overlap
    )
    pairs = (
        src_prefixes.join(dst_prefixes, "contact")
        .filter("src < dst")
        .filter(can_reach_overlap)
    )
    return pairs.select("src", "dst").distinct()


def _cosine_similarity(n_common: Column) -> Column:
    return n_common / F.expr("sqrt(double(src_n_neighbors) * dst_n_neighbors)")


def _candidate_rings(
    graph: Graph,
    edges: Snapshot,
    criteria: RingCriteria,
    filter_rings: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Assign nodes to a candidate ``ring``: a component of suspicious edges or part of a large one.

    A large component is split if its subgroups are rings and cover all its members. Otherwise it is
    kept whole if it is a ring itself. If it is not, it yields its sub-rings plus any rings found
    among the remaining members.
    """
    is_large = F.col("component_size") > criteria.max_members
    levels, remaining_edges = [], edges.rows
    for threshold in criteria.overlaps:
        strong_edges = remaining_edges.filter(F.col("overlap") >= threshold)
        components = Snapshot(
            components_from_edges(strong_edges, edges.n_rows),
            n_in_large=F.count_if(is_large),
        )
        levels.append((strong_edges, components))
        if not components.measures["n_in_large"]:
            break
        remaining_edges = graph.attach(
            edges.rows, components.rows.filter(is_large), "src", "semi"
        )
    if len(levels) == 1:
        return components.rows.selectExpr("node_id", "component AS ring")

    rings = filter_rings(components.rows)
    for strong_edges, components in reversed(levels[:-1]):
        members = Snapshot(components.rows.join(rings, "node_id", "left"))
        sub_rings = _parts(graph, members, filter_rings).withColumnRenamed(
            "ring", "part"
        )
        whole_rings = filter_rings(components.rows).withColumnRenamed("ring", "whole")
        joined = members.rows.join(sub_rings, "node_id", "left").join(
            whole_rings, "node_id", "left"
        )
        resolved = joined.withColumn("ring", F.coalesce("part", "whole", "ring"))
        is_unassigned = is_large & F.isnull("ring")
        assignments = Snapshot(resolved, n_left=F.count_if(is_unassigned))
        rings = assignments.rows.select("node_id", "ring").dropna()
        if assignments.measures["n_left"]:
            unassigned_edges = graph.attach_both(
                strong_edges,
                assignments.rows.filter(is_unassigned).select("node_id"),
                "semi",
            )
            rings = rings.unionByName(
                filter_rings(components_from_edges(unassigned_edges, edges.n_rows))
            )
    return rings


def _parts(
    graph: Graph, components: Snapshot, filter_rings: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Assign a ``ring`` to every member of each ``component`` that splits completely into rings.

    Nearly all of a component's members must already have a ``ring``. Each remaining member is
    assigned to the ring in its component to which it has the most edges.
    """

    def filter_by_coverage(members: DataFrame, min_coverage: float) -> DataFrame:
        coverage = members.groupBy("component").agg(
            F.expr("count(ring) / count(*) AS share")
        )
        covered_ids = coverage.filter(F.col("share") >= min_coverage).select(
            "component"
        )
        return lookup_join(
            members, covered_ids, "component", "semi", max_table_rows=components.n_rows
        )

    eligible = Snapshot(
        filter_by_coverage(components.rows, _MIN_SUBGROUP_COVERAGE),
        n_placed=F.count("ring"),
    )
    members = eligible.rows.select("node_id", "component", "ring")
    if eligible.measures["n_placed"] < eligible.n_rows:
        edges = graph.attach_both(
            symmetrize_edges(graph.pairs.rows), members, max_facts=eligible.n_rows
        )
        new_assignments = (
            edges.filter(
                "src_component = dst_component AND isnull(src_ring) AND isnotnull(dst_ring)"
            )
            .groupBy("src", "dst_ring")
            .agg(F.count("*").alias("n_ties"))
            .groupBy(F.expr("src AS node_id"))
            .agg(F.expr("min_by(dst_ring, struct(-n_ties, dst_ring)) AS ring"))
        )
        assignments = Snapshot(
            members.select("node_id", "ring").dropna().unionByName(new_assignments)
        )
        rings = Snapshot(
            filter_rings(
                assign_component_ids(assignments.rows, "ring", assignments.n_rows)
            )
        )
        members = filter_by_coverage(
            members.drop("ring").join(rings.rows, "node_id", "left"), 1.0
        )
    return members.select("node_id", "ring")


def _summarize_rings(graph: Graph, enriched_members: DataFrame) -> DataFrame:
    """Compute the size, density and label distribution of each ring."""
    members = enriched_members.select("node_id", "ring")
    internal_edges = graph.attach_both(graph.pairs.rows, members).filter(
        "src_ring = dst_ring"
    )
    edge_counts = internal_edges.groupBy(F.col("src_ring").alias("ring")).agg(
        F.count("*").alias("n_inner_ties")
    )
    member_stats = enriched_members.groupBy("ring").agg(
        F.count("*").alias("n_members"),
        F.count_if(is_fraud()).alias("n_fraud"),
        F.count_if(is_normal()).alias("n_normal"),
        F.sum("n_neighbors").alias("n_ends"),
    )
    return member_stats.join(edge_counts, "ring").selectExpr(
        "ring",
        "n_members",
        "n_fraud",
        "n_normal",
        "try_divide(n_fraud, n_fraud + n_normal) AS fraud_rate",
        "n_inner_ties",
        "n_ends - 2 * n_inner_ties AS n_outer_ties",
        "try_divide(2 * n_inner_ties, n_members * (n_members - 1)) AS density",
    )


def _log_likelihood_ratio(base_rate: float | None) -> Column:
    def log_ratio_term(count_col: str, rate: Column, expected: Column) -> Column:
        return F.zeroifnull(F.col(count_col) * F.log(F.try_divide(rate, expected)))

    rate = F.col("fraud_rate")
    expected = F.lit(base_rate).cast("double")
    return log_ratio_term("n_fraud", rate, expected) + log_ratio_term(
        "n_normal", 1 - rate, 1 - expected
    )
