"""Command-line interface with one subcommand per job and a shared settings file."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kinwatch.operators.metrics import evaluate
from kinwatch.operators.updates import get_known_user_ids
from kinwatch.plans import backtest, ingest, study, training
from kinwatch.plans.deliveries import apply_updates, refresh_graph_features
from kinwatch.plans.upserts import ResultStore
from kinwatch.queries import (
    deliveries,
    evaluation,
    exposure,
    modeling,
    preparation,
    structure,
)
from kinwatch.session import build_session
from kinwatch.settings import Settings
from kinwatch.sources import tables
from kinwatch.sources.archives import read_archive_files
from kinwatch.sources.scratch import scratch_scope
from kinwatch.sources.warehouse import Warehouse
from kinwatch.streaming.edges import ActivityMonitor, ComponentTracker, DegreeTracker
from kinwatch.streaming.retraining import ContactDelivery
from kinwatch.streaming.scores import RunMetricsTracker, UpdateScorer

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (preparation, structure, exposure, modeling, evaluation, deliveries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_STREAM_SOURCES = {
    "edges": tables.EDGE_FEED,
    "degrees": tables.EDGE_FEED,
    "components": tables.EDGE_FEED,
    "activity": tables.EDGE_FEED,
    "metrics": tables.MODEL_SCORES,
    "scores": tables.NODE_UPDATES,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    settings = Settings.from_toml(args.settings) if "settings" in args else None
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kinwatch").setLevel(logging.INFO)
    spark = build_session(f"kinwatch {args.command}", hive=args.hive)
    with scratch_scope():
        args.run(Warehouse(spark, settings) if settings else spark, args)


def _import_tables(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Import a graph from the input tables."""
    ingest.import_tables(warehouse, *_read_graph_tables(warehouse, args.data))


def _import_archives(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Import .npz files directly, or stage the archive table and import all staged archives."""
    ingest.import_archives(warehouse, _stage_raw_archives(warehouse, args))


def _job(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run one analysis job on the tables written by upstream jobs."""
    study.ANALYSIS_JOBS[args.name](warehouse)


def _analysis(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run the graph, merge, training and report jobs in order."""
    study.run_analysis(warehouse, args.start_at).show(vertical=True)


def _study(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Import the input tables or archives, then run the full analysis."""
    if args.files or args.archives:
        study.run_archive_study(warehouse, _stage_raw_archives(warehouse, args))
    else:
        study.run_study(warehouse, *_read_graph_tables(warehouse, args.data))
    study.read_analysis_summary(warehouse).show(vertical=True)


def _train_on_masks(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Fit and save the random forest on the predefined training split; show metrics per split."""
    masks = tables.SPLIT_MASKS.read(warehouse.spark, args.data)
    evaluate(training.train_on_masks(warehouse, masks), ["split"]).show()


def _tune(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Tune the random forest's size on the validation split and save the best model."""
    training.tune_model(
        warehouse, tables.SPLIT_MASKS.read(warehouse.spark, args.data)
    ).show()


def _score(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Score every user with the saved model and write the results table."""
    if args.refit:
        training.train_final_model(warehouse)
    training.score_users(warehouse)


def _explain(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write each feature's contribution to every user's score under the saved model."""
    training.explain_scores(warehouse)


def _backtest(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Train on the graph and labels as of a cutoff day; show metrics on labels assigned later."""
    backtest.run_backtest(
        warehouse, tables.VERDICT_DAYS.read(warehouse.spark, args.data)
    )
    warehouse.read(warehouse.names.backtest_metrics).show()


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge incoming users and contacts into the stored graph and refresh its features."""
    updates = tables.NODE_UPDATES.read(warehouse.spark, args.data)
    feed = tables.EDGE_FEED.read(warehouse.spark, args.data)
    refresh_graph_features(warehouse, updates, feed)


def _upsert(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Upsert user updates into the node table, or model scores into current_results."""
    spark = warehouse.spark
    if args.name == "nodes":
        apply_updates(warehouse, tables.NODE_UPDATES.read(spark, args.data))
    else:
        store = ResultStore(spark, f"{warehouse.settings.root}/current")
        store.merge(tables.MODEL_SCORES.read(spark, args.data))
        warehouse.overwrite("current_results", store.read())


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Stream contacts into the edge table, or keep the table current_NAME up to date."""
    spark = warehouse.spark
    stream_dir = f"{warehouse.settings.root}/streams/{args.name}"

    def read_input(table: tables.InputTable) -> DataFrame:
        return table.read(spark, args.data)

    def read_user_ids() -> DataFrame:
        return get_known_user_ids(
            read_input(tables.USER_NODES), read_input(tables.NODE_UPDATES)
        )

    job = {
        "edges": lambda: ContactDelivery(warehouse),
        "degrees": lambda: DegreeTracker(
            read_user_ids(), read_input(tables.CONTACT_EDGES), stream_dir
        ),
        "components": lambda: ComponentTracker(
            read_user_ids(), read_input(tables.CONTACT_EDGES), stream_dir
        ),
        "activity": lambda: ActivityMonitor(spark, stream_dir),
        "metrics": lambda: RunMetricsTracker(spark, stream_dir),
        "scores": lambda: UpdateScorer(warehouse, stream_dir),
    }[args.name]()

    def publish(batch_id: int = 0) -> None:
        if args.name != "edges" and batch_id % args.publish_every == 0:
            warehouse.overwrite(f"current_{args.name}", job.read())

    source = _STREAM_SOURCES[args.name].stream(spark, args.data, args.files_per_batch)
    if args.every:
        job.start(source, args.every, publish).awaitTermination()
    else:
        job.catch_up(source)
        publish()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query and show its first rows, or write all to a new Parquet directory."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _stage_raw_archives(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    if args.files:
        return read_archive_files(warehouse.spark, args.files)
    return ingest.stage_archives(
        warehouse, tables.GRAPH_ARCHIVES.read(warehouse.spark, args.data)
    )


def _read_graph_tables(warehouse: Warehouse, data_dir: str) -> list[DataFrame]:
    required_tables = [tables.USER_NODES, tables.CONTACT_EDGES]
    if warehouse.settings.sampling.enabled:
        required_tables.append(tables.SPLIT_MASKS)
    return [table.read(warehouse.spark, data_dir) for table in required_tables]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kinwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *, settings: bool = True, data: bool = True
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        sub.add_argument(
            "--hive", action="store_true", help="keep the catalog in a Hive metastore"
        )
        if settings:
            sub.add_argument("--settings", required=True, help="TOML settings file")
        if data:
            sub.add_argument(
                "--data", required=True, help="folder with the input tables"
            )
        return sub

    def add_file_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        sub = add_command(name, handler, data=False)
        source = sub.add_mutually_exclusive_group(required=True)
        source.add_argument("--files", help="an .npz file, or a folder of them")
        source.add_argument("--data", help="folder with the input tables")
        return sub

    add_command("import-tables", _import_tables)
    add_file_command("import-archives", _import_archives)
    add_command("job", _job, data=False).add_argument(
        "name", choices=study.ANALYSIS_JOBS
    )
    sub = add_command("analysis", _analysis, data=False)
    sub.add_argument("--start-at", choices=study.ANALYSIS_JOBS, default="graph")
    sub = add_file_command("study", _study)
    sub.add_argument(
        "--archives", action="store_true", help="use the data folder's archive table"
    )
    add_command("train-on-masks", _train_on_masks)
    add_command("tune", _tune)
    sub = add_command("score", _score, data=False)
    sub.add_argument(
        "--refit", action="store_true", help="first fit the model on all examples"
    )
    add_command("explain", _explain, data=False)
    add_command("backtest", _backtest)
    add_command("refresh", _refresh)
    add_command("upsert", _upsert).add_argument("name", choices=["nodes", "results"])
    sub = add_command("stream", _stream)
    sub.add_argument("name", choices=_STREAM_SOURCES)
    sub.add_argument(
        "--every", help="run for good, with a batch every so often: '5 minutes'"
    )
    sub.add_argument(
        "--publish-every", type=int, default=12, help="batches per catalog update"
    )
    sub.add_argument("--files-per-batch", type=int, default=tables.FILES_PER_BATCH)
    sub = add_command("query", _query, settings=False)
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
    sub.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    sub.add_argument("--output", help="folder to write the result to")
    return parser
