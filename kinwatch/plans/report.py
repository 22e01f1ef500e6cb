"""Report job that exports the data for three figures, for use with any plotting tool."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kinwatch.graph.components import largest_components
from kinwatch.operators.distributions import log_density, log_histograms
from kinwatch.session import run_concurrently
from kinwatch.settings import ReportSettings
from kinwatch.sources import files
from kinwatch.sources.warehouse import Warehouse

DEGREES = ("in_degree", "out_degree", "degree")

_POINT_SCHEMA = "series string, point int, component bigint, x double, y double"


def components_figure(features: DataFrame, settings: ReportSettings) -> DataFrame:
    """Return bar chart data for the sizes of the largest connected components."""
    return largest_components(features, settings.top_components).selectExpr(
        "'components' AS series",
        "place AS point",
        "component",
        "NULL AS x",
        "n_nodes AS y",
    )


def pagerank_figure(features: DataFrame, settings: ReportSettings) -> DataFrame:
    """Return plot data for the PageRank histogram and its density curve."""
    curve = log_density(features, "pagerank", settings.density_points).selectExpr(
        "'pagerank_density' AS series",
        "point",
        "NULL AS component",
        "x",
        "density AS y",
    )
    return _histograms_to_points(
        log_histograms(features, ["pagerank"], settings.bins)
    ).unionByName(curve)


def degrees_figure(features: DataFrame, settings: ReportSettings) -> DataFrame:
    """Return plot data for the in-degree, out-degree and total degree histograms."""
    return _histograms_to_points(log_histograms(features, DEGREES, settings.bins))


FIGURES = {
    "components": components_figure,
    "pagerank": pagerank_figure,
    "degrees": degrees_figure,
}


def write_report(warehouse: Warehouse) -> DataFrame:
    """Overwrite one dataset per figure in the report folder and return all plot data."""
    features = warehouse.read(warehouse.names.graph_features)

    def write_figure(figure: str) -> None:
        points = FIGURES[figure](features, warehouse.settings.report)
        path = f"{warehouse.settings.report_path}/{figure}"
        files.write_parquet(points.to(StructType.fromDDL(_POINT_SCHEMA)), path)

    run_concurrently(
        warehouse.spark, *(partial(write_figure, figure) for figure in FIGURES)
    )
    return read_report(warehouse)


def read_report(warehouse: Warehouse) -> DataFrame:
    paths = [f"{warehouse.settings.report_path}/{figure}" for figure in FIGURES]
    return warehouse.spark.read.schema(_POINT_SCHEMA).parquet(*paths)


def _histograms_to_points(histograms: DataFrame) -> DataFrame:
    return histograms.selectExpr(
        "measure AS series",
        "bin AS point",
        "NULL AS component",
        "lo AS x",
        "n_nodes AS y",
    )
