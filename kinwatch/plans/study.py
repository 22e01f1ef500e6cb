"""Entry points that run the jobs in order."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinwatch.plans.features import build_graph_features, merge_features
from kinwatch.plans.ingest import import_archives, import_tables
from kinwatch.plans.report import read_report, write_report
from kinwatch.plans.training import read_metrics, train_model, with_outcomes
from kinwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ANALYSIS_JOBS = {
    "graph": build_graph_features,
    "merge": merge_features,
    "train": train_model,
    "report": write_report,
}


def run_analysis(warehouse: Warehouse, start_at: str = "graph") -> DataFrame:
    """Run the analysis jobs on the stored graph, beginning with ``start_at``; return the summary.

    Jobs share state only through stored tables and each overwrites its own output, so an
    interrupted run can be restarted from the failed job or any earlier one.
    """
    job_names = list(ANALYSIS_JOBS)
    for job_name in job_names[job_names.index(start_at) :]:
        log.info("Starting the %s job.", job_name)
        ANALYSIS_JOBS[job_name](warehouse)
    return read_analysis_summary(warehouse)


def run_study(
    warehouse: Warehouse,
    nodes: DataFrame,
    contacts: DataFrame,
    masks: DataFrame | None = None,
) -> DataFrame:
    """Import the source tables as configured, run the analysis and return per-user results."""
    import_tables(warehouse, nodes, contacts, masks)
    run_analysis(warehouse)
    return read_user_outcomes(warehouse)


def run_archive_study(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Import the raw archives as configured and run the analysis.

    Returns per-user results with the model's test set ``auc`` from the saved metrics.
    """
    import_archives(warehouse, raw)
    run_analysis(warehouse)
    auc = F.lit(read_metrics(warehouse).first()["auc"]).cast("double")
    return read_user_outcomes(warehouse).withColumn("auc", auc)


def read_analysis_summary(warehouse: Warehouse) -> DataFrame:
    """Return a single row of summary metrics from the outputs of the four analysis jobs."""
    names = warehouse.names
    parts = [
        warehouse.read(names.graph_features).selectExpr(
            "count(*) AS n_nodes",
            "sum(out_degree) AS n_edges",
            "count_if(component = node_id) AS n_components",
            "max(pagerank) AS max_pagerank",
        ),
        warehouse.read(names.merged).selectExpr("count(*) AS n_merged"),
        read_report(warehouse)
        .filter("series = 'components' AND point = 1")
        .selectExpr("bigint(y) AS largest_component"),
        read_metrics(warehouse).select("n_examples", "n_test", "accuracy", "f1", "auc"),
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def read_user_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each stored user's lineage, graph features, split and, for test users, score."""
    names = warehouse.names
    origins = warehouse.read(names.node_origins).drop("stratum")
    users = origins.join(warehouse.read(names.nodes), "node_id").join(
        warehouse.read(names.graph_features), "node_id"
    )
    return with_outcomes(warehouse, users).select(
        *origins.columns, "label", "component", "pagerank", "degree", "split", "score"
    )
