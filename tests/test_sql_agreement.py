"""Test that every query expressible in SQL matches its DuckDB reference on the same tables."""

import pytest

from kinwatch.queries import (
    deliveries,
    deliveries_sql,
    evaluation,
    evaluation_sql,
    exposure,
    exposure_sql,
    modeling,
    modeling_sql,
    preparation,
    preparation_sql,
    structure,
    structure_sql,
)
from tests.compare import assert_matches_sql

REFERENCE_SQL = {
    preparation.ingest_full_graph: preparation_sql.LABELLED_EDGES,
    preparation.graph_integrity: preparation_sql.GRAPH_INTEGRITY,
    preparation.feature_widths: preparation_sql.FEATURE_WIDTHS,
    preparation.feature_profile: preparation_sql.FEATURE_PROFILE,
    preparation.dense_ids: preparation_sql.DENSE_IDS,
    preparation.induced_subgraph: preparation_sql.INDUCED_SUBGRAPH,
    preparation.mask_split: preparation_sql.MASK_SPLIT,
    preparation.class_weights: preparation_sql.CLASS_WEIGHTS,
    structure.node_degrees: structure_sql.NODE_DEGREES,
    structure.typed_degrees: structure_sql.TYPED_DEGREES,
    structure.degree_histograms: structure_sql.DEGREE_HISTOGRAMS,
    structure.connected_components: structure_sql.CONNECTED_COMPONENTS,
    structure.top_components: structure_sql.TOP_COMPONENTS,
    structure.component_size_distribution: structure_sql.COMPONENT_SIZE_DISTRIBUTION,
    structure.pagerank: structure_sql.PAGERANK,
    structure.pagerank_histogram: structure_sql.PAGERANK_HISTOGRAM,
    structure.pagerank_density: structure_sql.PAGERANK_DENSITY,
    structure.top_pagerank_nodes: structure_sql.TOP_PAGERANK_NODES,
    structure.graph_features_by_label: structure_sql.GRAPH_FEATURES_BY_LABEL,
    structure.background_effect: structure_sql.BACKGROUND_EFFECT,
    structure.contact_bursts: structure_sql.CONTACT_BURSTS,
    structure.graph_growth: structure_sql.GRAPH_GROWTH,
    exposure.edge_label_mixing: exposure_sql.EDGE_LABEL_MIXING,
    exposure.mutual_contacts: exposure_sql.MUTUAL_CONTACTS,
    exposure.triangle_counts: exposure_sql.TRIANGLE_COUNTS,
    exposure.neighbor_feature_means: exposure_sql.NEIGHBOR_FEATURE_MEANS,
    exposure.neighbor_fraud_exposure: exposure_sql.NEIGHBOR_FRAUD_EXPOSURE,
    exposure.shared_contact_exposure: exposure_sql.SHARED_CONTACT_EXPOSURE,
    exposure.held_out_exposure: exposure_sql.HELD_OUT_EXPOSURE,
    exposure.fraud_pagerank: exposure_sql.FRAUD_PAGERANK,
    exposure.hops_to_fraud: exposure_sql.HOPS_TO_FRAUD,
    exposure.fraud_groups: exposure_sql.FRAUD_GROUPS,
    modeling.build_graph_features: modeling_sql.GRAPH_FEATURES,
    modeling.merge_features: modeling_sql.MERGED_FEATURES,
    modeling.graph_report: modeling_sql.REPORT_POINTS,
    modeling.training_frame: modeling_sql.TRAINING_FRAME,
    modeling.feature_auc: modeling_sql.FEATURE_AUC,
    modeling.feature_correlations: modeling_sql.FEATURE_CORRELATIONS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.evaluate_runs: evaluation_sql.RUN_METRICS,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.score_deciles: evaluation_sql.SCORE_DECILES,
    evaluation.best_thresholds: evaluation_sql.BEST_THRESHOLDS,
    evaluation.score_calibration: evaluation_sql.SCORE_CALIBRATION,
    deliveries.upsert_nodes: deliveries_sql.UPDATED_NODES,
    deliveries.upsert_results: deliveries_sql.LATEST_RESULTS,
    deliveries.refresh_graph_features: deliveries_sql.REFRESHED_GRAPH_FEATURES,
    deliveries.stream_edge_ingest: deliveries_sql.FEED_EDGE_STATUS,
    deliveries.stream_degrees: deliveries_sql.CURRENT_DEGREES,
    deliveries.stream_components: deliveries_sql.CURRENT_COMPONENTS,
    deliveries.stream_edge_activity: deliveries_sql.DAILY_ACTIVITY,
    deliveries.stream_run_metrics: deliveries_sql.RUN_CONFUSION,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), REFERENCE_SQL[query], small_dir)


@parametrize_queries
def test_matches_sql_on_edge_cases_without_broadcast_joins(
    shuffling_spark, odd_dir, query
):
    assert_matches_sql(query(shuffling_spark, odd_dir), REFERENCE_SQL[query], odd_dir)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), REFERENCE_SQL[query], empty_dir)
