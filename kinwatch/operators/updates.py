"""Deduplication rules for incoming records, independent of arrival order and replays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinwatch.functions.features import is_finite
from kinwatch.functions.labels import is_labeled


def get_latest_states(updates: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each user's latest state by ``changed_at``, breaking ties by highest ``update_id``.

    Nulls sort first in both columns, so any update supersedes a stored row that was never updated.
    Rows with a null ``node_id`` are ignored. ``extra_aggs`` are additional per-user aggregates.
    """
    state = F.struct("features", "label", "update_id", "changed_at")
    latest = F.max_by(state, F.struct("changed_at", "update_id")).alias("winner")
    per_user = (
        updates.filter("node_id IS NOT NULL")
        .groupBy("node_id")
        .agg(latest, *extra_aggs)
    )
    return per_user.select("*", "winner.*").drop("winner")


def newest_scores(scores: DataFrame) -> DataFrame:
    """Return each user's latest valid score by ``run_id``, breaking ties by highest score."""
    valid_scores = scores.filter(is_labeled("prediction") & is_finite("score"))
    latest = F.max(F.struct("run_id", "score", "prediction", "label")).alias("winner")
    per_user = valid_scores.groupBy("node_id").agg(latest).select("node_id", "winner.*")
    return per_user.select("node_id", "run_id", "label", "prediction", "score")


def get_known_user_ids(nodes: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the distinct user ids from the node snapshot and the updates."""
    return nodes.select("node_id").union(updates.select("node_id").dropna()).distinct()
