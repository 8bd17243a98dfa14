"""FX quote operators: time parsing, mid prices, allow-lists, resampling, the daily price panel and
the per-pair features built on it (momentum, realised volatility, carry, regime probability)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import parse_quote_time
from marketlake.operators.bars import interpolate, running
from marketlake.operators.panel import dense_panel

TRADING_DAYS = 252


def parse_ticks(ticks: DataFrame, raw: str = "quote_time", out: str = "ts") -> DataFrame:
    """Vendor quote times to UTC ``ts``; rows whose time does not parse are dropped."""
    return ticks.withColumn(out, parse_quote_time(raw)).filter(F.col(out).isNotNull())


def with_mid(df: DataFrame) -> DataFrame:
    """Add ``mid = (bid + ask) / 2`` only when the table has no mid column; existing mids, NULL or
    not, are left alone."""
    if "mid" in df.columns:
        return df
    return df.withColumn("mid", (F.col("bid") + F.col("ask")) / 2)


def pair_filter(df: DataFrame, allowed: Sequence[str] = (), col: str = "pair") -> DataFrame:
    """Keep rows whose pair is in the allow-list, matched exactly; an empty list keeps all."""
    allowed = list(allowed)
    return df.filter(F.col(col).isin(allowed)) if allowed else df


def resample_last(df: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str], unit: str,
                  tiebreak: str = "tick_id", count_distinct: str | None = None) -> DataFrame:
    """Last non-NULL value of each column per (key, bin) by (time, tiebreak); bins without rows are
    absent. ``unit`` is a ``date_trunc`` unit such as ``hour`` or ``day``.

    Each column is a ``max_by`` aggregate, so partial aggregation runs map-side before the
    shuffle and a hot pair's ticks never gather in one task unreduced."""
    binned = df.withColumn("_bin", F.date_trunc(unit, ts))
    aggs = [F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(ts, tiebreak))).alias(c) for c in cols]
    if count_distinct:
        aggs.append(F.count_distinct(count_distinct).alias("n_ticks"))
    return (binned.groupBy(*keys, "_bin").agg(*aggs)
            .withColumnRenamed("_bin", ts).select(*keys, ts, *cols, *(["n_ticks"] if count_distinct else [])))


def clean_fx(ticks: DataFrame, allowed_pairs: Sequence[str] = (), freq: str = "hour") -> DataFrame:
    """Parsed, allow-listed ticks resampled to the last bid, ask and mid per pair and bin, with
    interior gaps of each column filled linearly in elapsed time."""
    t = pair_filter(with_mid(parse_ticks(ticks)), allowed_pairs)
    binned = resample_last(t, ["pair"], "ts", ["bid", "ask", "mid"], freq)
    return interpolate(binned, ["pair"], "ts", ["bid", "ask", "mid"], method="time")


def normalize_pair(c: str = "pair"):
    """Upper case with separators removed: ``eur/usd`` becomes ``EURUSD``."""
    return F.upper(F.regexp_replace(F.col(c), "/", ""))


def daily_prices(ticks: DataFrame) -> DataFrame:
    """Last non-NULL price per six-letter pair and UTC day, price being mid or else the average of
    bid and ask. Days with ticks but no price keep a NULL price."""
    t = (parse_ticks(ticks).withColumn("pair", normalize_pair())
         .filter(F.col("pair").rlike("^[A-Z]{6}$"))
         .withColumn("price", F.coalesce(F.col("mid"), (F.col("bid") + F.col("ask")) / 2))
         .withColumn("day", F.to_date("ts")))
    daily = t.groupBy("pair", "day").agg(
        F.max_by("price", F.when(F.col("price").isNotNull(), F.struct("ts", "tick_id"))).alias("price"))
    return daily.withColumn("ts", F.col("day").cast("timestamp")).drop("day")


def daily_log_returns(ticks: DataFrame) -> DataFrame:
    """The daily panel: every pair on the union of all pairs' days, price carried forward, and
    ``log_ret = ln(p / previous day's p)``."""
    panel = dense_panel(daily_prices(ticks), ["pair"], "ts")
    w = Window.partitionBy("pair").orderBy("ts")
    p = F.last("price", ignorenulls=True).over(running(["pair"], "ts"))
    panel = panel.withColumn("price", p)
    ratio = F.try_divide(F.col("price"), F.lag("price").over(w))
    return panel.withColumn("log_ret", F.when(ratio > 0, F.log(ratio)))


def _full(L: int, col: str, fn):
    fr = Window.partitionBy("pair").orderBy("ts").rowsBetween(-(L - 1), 0)
    return F.when(F.count(col).over(fr) == L, fn(col).over(fr))


def momentum(returns: DataFrame, lookbacks: Sequence[int] = (5, 21, 63)) -> DataFrame:
    """``mom_L`` = sum of the last L daily log returns, NULL unless all L are present."""
    return returns.select("pair", "ts", *[_full(L, "log_ret", F.sum).alias(f"mom_{L}") for L in lookbacks])


def realized_vol(returns: DataFrame, lookbacks: Sequence[int] = (21, 63)) -> DataFrame:
    """``vol_L`` = sample std of the last L log returns times sqrt(252); full frames only."""
    ann = TRADING_DAYS ** 0.5
    return returns.select("pair", "ts", *[(_full(L, "log_ret", F.stddev_samp) * ann).alias(f"vol_{L}")
                                          for L in lookbacks])


def sigmoid_regime(returns: DataFrame, short: int = 21, long: int = 63, min_obs: int = 100,
                   key: str = "pair") -> DataFrame:
    """Smooth regime probability: ``m`` = mean of the last ``short`` returns, z = (m - mean of the last
    ``long`` m) / (sample std of those + 1e-9), prob = logistic(z). Keys with fewer than ``min_obs``
    returns get NULL throughout."""
    w = Window.partitionBy(key).orderBy("ts")
    fs, fl = w.rowsBetween(-(short - 1), 0), w.rowsBetween(-(long - 1), 0)
    m = F.when(F.count("log_ret").over(fs) == short, F.avg("log_ret").over(fs))
    df = returns.withColumn("_m", m)
    z = (F.col("_m") - F.avg("_m").over(fl)) / (F.stddev_samp("_m").over(fl) + F.lit(1e-9))
    z = F.when(F.count("_m").over(fl) == long, z)
    n = F.count("log_ret").over(Window.partitionBy(key))
    prob = F.when(n >= min_obs, F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))
    return df.select(key, "ts", prob.alias("prob"))


def policy_rates(macro: DataFrame) -> DataFrame:
    """Policy-rate changes per currency: last non-NULL value per (currency, ts) in file order."""
    from marketlake.operators.macro import dedupe_series
    r = dedupe_series(macro.filter(F.col("series") == "policy_rate"))
    return r.select(F.col("name").alias("currency"), "ts", F.col("value").alias("rate"))


def rate_in_force_by_day(rates: DataFrame, until) -> DataFrame:
    """One row per currency and calendar day from its first change up to ``until`` (a date column
    expression), carrying the latest change with UTC date on or before that day.

    The result is bounded by currencies times days of history, so it is a small dimension for
    equi-joins on (currency, day) rather than a range join."""
    d = rates.filter(F.col("rate").isNotNull()).withColumn("day", F.to_date("ts"))
    d = d.groupBy("currency", "day").agg(F.max_by("rate", "ts").alias("rate"))
    w = Window.partitionBy("currency").orderBy("day")
    nxt = F.lead("day").over(w)
    d = d.withColumn("_end", F.coalesce(F.date_sub(nxt, 1), F.greatest(F.col("day"), until)))
    return d.select("currency", F.explode(F.sequence("day", "_end")).alias("day"), "rate")


def fx_carry(ticks: DataFrame, macro: DataFrame) -> DataFrame:
    """Daily carry per pair: base-currency policy rate minus quote-currency rate, each the latest
    change on or before the day. NULL unless the pair has six letters and both rates exist."""
    days = (parse_ticks(ticks).withColumn("pair", normalize_pair())
            .select("pair", F.to_date("ts").alias("day")).distinct())
    max_day = days.select(F.max("day")).scalar()
    by_day = rate_in_force_by_day(policy_rates(macro), max_day)
    six = F.col("pair").rlike("^[A-Z]{6}$")
    d = days.withColumn("base", F.when(six, F.substring("pair", 1, 3))).withColumn(
        "quote", F.when(six, F.substring("pair", 4, 3)))
    b = by_day.select(F.col("currency").alias("base"), "day", F.col("rate").alias("rb"))
    q = by_day.select(F.col("currency").alias("quote"), "day", F.col("rate").alias("rq"))
    out = d.join(b, ["base", "day"], "left").join(q, ["quote", "day"], "left")
    return out.select("pair", F.col("day").cast("timestamp").alias("ts"), (F.col("rb") - F.col("rq")).alias("carry"))


def rate_change_zscore(macro: DataFrame, window: int = 21) -> DataFrame:
    """Per currency and change date: ``d`` = change from the previous rate, ``z`` = its z-score against
    the last ``window`` changes with sample std; NULL unless all are present, or if std is 0."""
    r = policy_rates(macro)
    w = Window.partitionBy("currency").orderBy("ts")
    r = r.withColumn("d", F.col("rate") - F.lag("rate").over(w))
    fr = w.rowsBetween(-(window - 1), 0)
    sd = F.stddev_samp("d").over(fr)
    z = F.when((F.count("d").over(fr) == window) & (sd > 0), (F.col("d") - F.avg("d").over(fr)) / sd)
    return r.select("currency", "ts", "d", z.alias("z"))
