"""Monthly research tables: one row per instrument and month with what was known when the month ended."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.asof import last_known

#: Macro columns of the panel: (series, name) in the side-series table.
MACRO = {"yield_10y": ("yield", "10y"), "yield_2y": ("yield", "2y"), "usd_rate": ("policy_rate", "USD"),
         "fed_tone": ("sentiment", "fed_tone"), "vol_index": ("risk_proxy", "vol_index")}


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Monthly OHLCV per symbol from its first to its last bar, empty months included, with ``ret``, the return
    on the latest earlier month that has a close. ``month`` is the month's first day.

    Expects one bar per (symbol, ts). Prices are NULL where a month has none, its volume is then 0."""
    b = bars.filter(F.col("symbol").isNotNull() & F.col("ts").isNotNull()).withColumn("month", F.trunc(F.to_date("ts"), "month"))
    known = lambda c: F.when(F.col(c).isNotNull(), F.col("ts"))
    months = b.groupBy("symbol", "month").agg(
        F.min_by("open", known("open")).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", known("close")).alias("close"), F.sum("volume").alias("volume"))
    span = months.groupBy("symbol").agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    every = span.select("symbol", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    earlier = F.last("close", True).over(Window.partitionBy("symbol").orderBy("month").rowsBetween(Window.unboundedPreceding, -1))
    return every.join(months, ["symbol", "month"], "left").select(
        "symbol", "month", "open", "high", "low", "close", F.coalesce("volume", F.lit(0)).cast("bigint").alias("volume"),
        (F.try_divide("close", earlier) - 1).alias("ret"))


def macro_by_month(macro: DataFrame, months: DataFrame) -> DataFrame:
    """Each of ``months`` (column ``month``) with the ``MACRO`` values known before the next month started.

    Values of weekends and holidays count, however old; of several at one time the largest does."""
    pairs = F.array(*[F.struct(F.lit(s).alias("series"), F.lit(n).alias("name")) for s, n in MACRO.values()])
    wanted = reduce(or_, [(F.col("series") == s) & (F.col("name") == n) for s, n in MACRO.values()])
    facts = macro.filter(wanted & F.col("value").isNotNull()).groupBy("series", "name", "ts").agg(F.max("value").alias("value"))
    points = months.select("month", F.add_months("month", 1).cast("timestamp").alias("ts"), F.explode(pairs).alias("_p")).select("month", "ts", "_p.*")
    known = last_known(points, facts, ["series", "name"], "ts", "value", before=True)
    return known.groupBy("month").agg(*[F.max(F.when((F.col("series") == s) & (F.col("name") == n), F.col("value"))).alias(c)
                                        for c, (s, n) in MACRO.items()])


def research_panel(bars: DataFrame, macro: DataFrame) -> DataFrame:
    """Monthly bars with the state of the economy as it was known at each month's end, so that a model
    trained on the panel never sees the future."""
    m = monthly_bars(bars)
    state = macro_by_month(macro, m.select("month").distinct())
    return m.join(state, "month", "left").select(
        "symbol", "month", "open", "high", "low", "close", "volume", "ret",
        (F.col("yield_10y") - F.col("yield_2y")).alias("term_spread"), "usd_rate", "fed_tone", "vol_index")
