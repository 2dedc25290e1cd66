"""Labels derived from delays and loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delay categories: inclusive upper bounds in minutes and their labels; the
# last label takes everything above the last bound, and also a null delay.
DELAY_BOUNDS = (0, 10, 20)
DELAY_LABELS = ("No Delay", "Short Delay", "Medium Delay", "Long Delay")

# Labels of the load test against a file's mean load.
PEAK_LABELS = ("peak", "off-peak")


def bucket(c: Column | str, bounds: Sequence[float] = DELAY_BOUNDS,
           labels: Sequence[str] = DELAY_LABELS, null_label: str | None = None) -> Column:
    """Label a number by inclusive upper bounds.

    ``labels`` has one more entry than ``bounds``; the last one applies above
    the last bound and, unless ``null_label`` is given, to null.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("labels must have exactly one more entry than bounds")
    x = F.col(c) if isinstance(c, str) else c
    expr = F.when(x.isNull(), F.lit(null_label if null_label is not None else labels[-1]))
    for bound, label in zip(bounds, labels):
        expr = expr.when(x <= F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def delay_category(c: Column | str = "Delay") -> Column:
    """'No Delay' up to 0 minutes, 'Short Delay' to 10, 'Medium Delay' to 20, else 'Long Delay'."""
    return bucket(c, DELAY_BOUNDS, DELAY_LABELS)


def above(value: Column, reference: Column) -> Column:
    """Strictly greater, as a non-null boolean (null on either side is false)."""
    return F.coalesce(value > reference, F.lit(False))


def peak_label(value: Column, reference: Column, labels: Sequence[str] = PEAK_LABELS) -> Column:
    """``labels[0]`` when ``value`` is strictly above ``reference``, else ``labels[1]``."""
    return F.when(above(value, reference), F.lit(labels[0])).otherwise(F.lit(labels[1]))
