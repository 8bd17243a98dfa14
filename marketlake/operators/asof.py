"""Point-in-time joins: what was known at a given moment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_known(points: DataFrame, facts: DataFrame, keys: Sequence[str], at: str, value: str,
               before: bool = False) -> DataFrame:
    """``points`` with ``value``, the latest non-NULL value that ``facts`` hold for the same ``keys`` at or
    before the point's time ``at`` (with ``before``: strictly before it), however old; NULL if there is none.

    Points and facts are laid in one time order per key and month and the last value is carried
    along; what a month starts with comes from the months' last values. So no task sorts the whole
    history of a key, and later facts can't change an earlier point. Facts must have one value per key
    and time; keys must not be NULL."""
    rest = [c for c in points.columns if c not in (*keys, at, value)]
    row = F.struct(F.lit(True).alias("_"), *rest)
    p = points.select(*keys, at, F.lit(None).cast(facts.schema[value].dataType).alias(value), row.alias("_row"))
    f = facts.filter(F.col(value).isNotNull()).select(*keys, at, value, F.lit(None).cast(p.schema["_row"].dataType).alias("_row"))
    both = p.unionByName(f).withColumn("_month", F.date_trunc("month", at))

    closing = both.groupBy(*keys, "_month").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(at))).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    opening = closing.select(*keys, "_month", F.last("_last", True).over(earlier).alias("_opening"))

    points_first = F.col("_row").isNull() if before else F.col("_row").isNotNull()
    within = Window.partitionBy(*keys, "_month").orderBy(at, points_first).rowsBetween(Window.unboundedPreceding, 0)
    known = both.withColumn("_own", F.last(value, True).over(within)).filter(F.col("_row").isNotNull())
    return known.join(opening, [*keys, "_month"], "left").select(
        *keys, at, *[F.col(f"_row.{c}").alias(c) for c in rest], F.coalesce("_own", "_opening").alias(value))
