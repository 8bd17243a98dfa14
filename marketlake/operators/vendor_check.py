"""Checks a vendor's weekly and monthly series against the daily bars that are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import clean_symbol
from marketlake.sources.payloads import series_bars

FIELDS = ("open", "high", "low", "close", "volume")


def vendor_periods(payloads: DataFrame) -> DataFrame:
    """Weekly and monthly vendor rows, one per symbol, interval and date: the one requested last, then of the largest payload id."""
    longer = payloads.filter(F.col("kind").isin("series_weekly", "series_monthly"))
    asked = longer.groupBy("payload_id").agg(F.max("requested_at").alias("_at"))
    rows = series_bars(longer).filter("ts is not null").join(asked, "payload_id")
    newest = F.max_by(F.struct(*FIELDS), F.struct("_at", "payload_id")).alias("vendor")
    return rows.groupBy(clean_symbol("symbol").alias("symbol"), "interval", "ts").agg(newest)


def check_series(bars: DataFrame, payloads: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """For each vendor row, how far the daily bars of its week or month are from it, as a share of the vendor's value.

    ``bars`` has one row per symbol and time. Bars after the vendor row's date don't count, since its newest
    period may be unfinished. ``status`` is ``missing`` if nothing can be compared, ``match`` if no value is
    further off than ``tolerance``, else ``differs``."""
    start = lambda interval, day: F.when(interval == "weekly", F.date_trunc("week", day)).otherwise(F.date_trunc("month", day)).cast("date")
    vendor = vendor_periods(payloads).withColumn("_start", start(F.col("interval"), F.col("ts")))
    daily = bars.select(F.col("symbol").alias("_symbol"), F.col("ts").alias("_time"), *FIELDS, F.explode(F.array(F.lit("weekly"), F.lit("monthly"))).alias("_interval"))
    same_period = ((F.col("symbol") == F.col("_symbol")) & (F.col("interval") == F.col("_interval"))
                   & (F.col("_start") == start(F.col("_interval"), F.col("_time"))) & (F.to_date("_time") <= F.col("ts")))
    both = vendor.join(daily, same_period, "left")
    known = lambda c: F.when(F.col(c).isNotNull(), F.col("_time"))
    stored = both.groupBy("symbol", "interval", "ts", "vendor").agg(
        F.count("_time").alias("n_bars"), F.min_by("open", known("open")).alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max_by("close", known("close")).alias("close"), F.sum("volume").alias("volume"))
    diffs = [f"{c}_diff" for c in FIELDS]
    out = stored.select("symbol", "interval", "ts", "n_bars", *[(F.try_divide(F.col(c).cast("double"), F.col(f"vendor.{c}").cast("double")) - 1).alias(d)
                                                                for c, d in zip(FIELDS, diffs)])
    furthest = F.greatest(*[F.abs(d) for d in diffs])
    return out.withColumn("status", F.when(furthest.isNull(), "missing").when(furthest <= tolerance, "match").otherwise("differs"))
