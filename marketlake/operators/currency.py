"""Prices in one currency, at the exchange rates known at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import clean_symbol
from marketlake.operators.asof import last_known
from marketlake.operators.bars import BAR_PRICES
from marketlake.operators.fx import parse_ticks


def usd_rates(ticks: DataFrame) -> DataFrame:
    """``currency``, ``ts`` and ``quote`` (``usd_rate``, the dollars for one unit, and ``rate_ts``) from all ticks that
    quote a currency against the dollar, in either direction. Of several at one time the largest tick id counts."""
    pair = F.upper(F.regexp_replace("pair", "/", ""))
    t = parse_ticks(ticks).select("tick_id", "ts", pair.alias("pair"), F.coalesce("mid", (F.col("bid") + F.col("ask")) / 2).alias("mid"))
    t = t.filter((F.col("mid") > 0) & F.col("pair").rlike("^([A-Z]{3}USD|USD[A-Z]{3})$"))
    direct = F.substring("pair", 4, 3) == "USD"
    rate = F.struct(F.when(direct, F.col("mid")).otherwise(1 / F.col("mid")).alias("usd_rate"), F.col("ts").alias("rate_ts"))
    currency = F.when(direct, F.substring("pair", 1, 3)).otherwise(F.substring("pair", 4, 3))
    return t.groupBy(currency.alias("currency"), "ts").agg(F.max_by(rate, "tick_id").alias("quote"))


def bars_in_usd(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Bars with their prices in dollars at the latest rate quoted at or before the bar's time, however old.

    ``rate_ts`` is that quote's time, NULL for dollar bars. Prices are NULL without a currency or an earlier
    quote; volume stays. Rates are looked up once for each currency and time, not for each bar."""
    b = bars.withColumn("currency", clean_symbol("currency"))
    points = b.filter("currency <> 'USD' and ts is not null").select("currency", "ts").distinct()
    known = last_known(points, usd_rates(ticks), ["currency"], "ts", "quote")
    rate = F.when(F.col("currency") == "USD", 1.0).otherwise(F.col("quote.usd_rate"))
    return b.join(known, ["currency", "ts"], "left").withColumn("usd_rate", rate).select(
        "symbol", "ts", "currency", "usd_rate", F.col("quote.rate_ts").alias("rate_ts"),
        *[(F.col(c) * F.col("usd_rate")).alias(c) for c in BAR_PRICES], "volume")
