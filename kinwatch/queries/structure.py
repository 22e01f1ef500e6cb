"""Contact graph structure queries: degrees, components, PageRank and their distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinwatch.graph import (
    communities,
    comparisons,
    components,
    contacts,
    cores,
    degrees,
    strong,
)
from kinwatch.graph import pagerank as ranking
from kinwatch.operators.distributions import log_density, log_histograms
from kinwatch.queries.inputs import read_graph
from kinwatch.sources.scratch import Snapshot


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's in-degree, out-degree and total degree."""
    return degrees.degrees(read_graph(spark, data_dir))


def typed_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return degrees and the first and last active day per user and edge type."""
    return degrees.typed_degrees(read_graph(spark, data_dir))


def degree_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 50-bin log histograms of in-, out- and total degree, counting zeros separately."""
    degrees_df = Snapshot(
        degrees.degrees(read_graph(spark, data_dir)).drop("node_id")
    ).rows
    return log_histograms(degrees_df, degrees_df.columns)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's weakly connected component and its size."""
    return components.connected_components(read_graph(spark, data_dir))


def top_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest connected components, which are candidate fraud rings."""
    return components.largest_components(connected_components(spark, data_dir))


def component_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of components and the share of users for each component size."""
    return components.size_distribution(read_graph(spark, data_dir))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's strongly connected component."""
    scc_df = strong.strong_components(read_graph(spark, data_dir))
    return scc_df.withColumnRenamed("component", "strong_component")


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's core number from the k-core decomposition."""
    return cores.core_numbers(read_graph(spark, data_dir))


def contact_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's community. Community detection also splits the giant component."""
    return communities.communities(read_graph(spark, data_dir))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's PageRank after ten iterations with reset probability 0.15."""
    return ranking.pagerank(read_graph(spark, data_dir))


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's PageRank, converged to within 0.1 percent of its limit."""
    return ranking.converged_pagerank(read_graph(spark, data_dir))


def pagerank_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin log histogram of PageRank."""
    histogram = log_histograms(_materialize_pagerank(spark, data_dir), ["pagerank"])
    return histogram.drop("measure", "zero_count")


def pagerank_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a smoothed density estimate of log PageRank, evaluated at 200 points."""
    return log_density(_materialize_pagerank(spark, data_dir), "pagerank")


def top_pagerank_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users by PageRank in each label class (fraud, normal, background)."""
    return comparisons.top_pagerank_by_class(read_graph(spark, data_dir))


def graph_features_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of PageRank, degrees and component size per label class."""
    return comparisons.measures_by_class(read_graph(spark, data_dir))


def background_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labeled user's graph metrics with and without the background users."""
    return comparisons.compare_with_labeled_subgraph(read_graph(spark, data_dir))


def contact_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-day window in which each user listed the most distinct contacts."""
    return contacts.naming_bursts(read_graph(spark, data_dir))


def graph_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of new edges, nodes and fraud nodes, with the cumulative graph size."""
    return contacts.growth_by_day(read_graph(spark, data_dir))


def _materialize_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(pagerank(spark, data_dir).select("pagerank")).rows
