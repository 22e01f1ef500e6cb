"""Model inputs: a user's profile features followed by five graph features."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

PROFILE_WIDTH = 17
GRAPH_INPUTS = ("component", "pagerank", "in_degree", "out_degree", "degree")


def profile_input_names(width: int = PROFILE_WIDTH) -> list[str]:
    return [f"feat_{index}" for index in range(width)]


def model_input_names(width: int = PROFILE_WIDTH) -> list[str]:
    return [*profile_input_names(width), *GRAPH_INPUTS]


def profile_column_exprs(width: int = PROFILE_WIDTH) -> list[str]:
    """Return SQL expressions that expand the ``features`` array into one column per element."""
    return [
        f"get(features, {index}) AS {name}"
        for index, name in enumerate(profile_input_names(width))
    ]


def is_finite(value: str | Column) -> Column:
    """Return false for null, infinity and NaN, which Spark orders above infinity."""
    return F.isnotnull(value) & (F.abs(value) < math.inf)


def has_valid_profile(width: int = PROFILE_WIDTH) -> Column:
    """Check whether ``features`` contains exactly ``width`` values, all finite."""
    infinity = F.lit(math.inf).cast("float")
    # array_contains returns null if there is no match and an element is null. Unlike forall, it
    # supports whole-stage codegen.
    all_finite = ~F.array_contains("features", -infinity) & (
        F.array_max("features") < infinity
    )
    return F.coalesce((F.array_size("features") == width) & all_finite, F.lit(False))
