"""Dense panels: every key on every date of a shared calendar.

The calendar is a set of distinct dates, bounded by the length of the history rather than by the
number of rows, so it travels to the tasks as one sorted array from a scalar subquery and each
key explodes it. No Cartesian join operator is planned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calendar_array(dates: DataFrame, col: str):
    """Scalar subquery holding the sorted distinct values of ``col``."""
    return dates.select(F.sort_array(F.collect_set(col))).scalar()


def densify(keys: DataFrame, dates: DataFrame, col: str) -> DataFrame:
    """Every row of ``keys`` (distinct key tuples) paired with every distinct ``col`` value of
    ``dates``; the output column is named ``col``."""
    return keys.select("*", F.explode(calendar_array(dates, col)).alias(col))


def dense_panel(values: DataFrame, keys: Sequence[str], ts: str, calendar: DataFrame | None = None) -> DataFrame:
    """``values`` left-joined onto the dense key-by-date grid. The calendar defaults to the distinct
    dates of ``values`` itself."""
    cal = calendar if calendar is not None else values.select(ts)
    grid = densify(values.select(*keys).distinct(), cal, ts)
    return grid.join(values, [*keys, ts], "left")
