"""User label codes and predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BACKGROUND = -1
NORMAL = 0
FRAUD = 1


def is_labeled(column: str = "label") -> Column:
    """Return true for fraud and normal; false for background, unknown codes and null."""
    return F.col(column).isNotNull() & F.col(column).isin(NORMAL, FRAUD)


def is_fraud(column: str = "label") -> Column:
    """Return true for fraud; false for anything else, including null."""
    return F.col(column).eqNullSafe(FRAUD)


def is_normal(column: str = "label") -> Column:
    """Return true for normal; false for anything else, including null."""
    return F.col(column).eqNullSafe(NORMAL)


def label_class(column: str = "label") -> Column:
    """Map a label to 'fraud' or 'normal', or to 'background' for any other code or null."""
    class_name = F.when(is_fraud(column), "fraud").when(is_normal(column), "normal")
    return class_name.otherwise("background")
