"""Cross-asset dependence: the filled price panel and its returns, sectors, full-sample and rolling
correlation, correlation distance, normal scores, copula and tail correlation.

Statistics of all pairs of a sector or of the whole universe are matrix products of blocks (``blocks.py``). Those
of currency pairs line up two series by a self equi-join on the date with ``a < b``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import clean_symbol, probit, safe_corr, safe_corr_over
from marketlake.operators.bars import backward_fill, forward_fill, simple_return
from marketlake.operators.blocks import (
    DATED_BLOCK, correlations, dated_pairs, joint_correlations, joint_moments, matrix, meeting_blocks, pair_blocks, series, two_sides)
from marketlake.operators.panel import densify
from marketlake.session import materialize

TAIL_Z = 1.6448536


def filled_closes(bars: DataFrame, value: str = "close") -> DataFrame:
    """Every symbol on every date of the shared calendar (distinct ts over all symbols) with
    ``close_filled``: its close, else the latest earlier close, else the earliest later close."""
    grid = densify(bars.select("symbol").distinct(), bars.select("ts"), "ts")
    j = grid.join(bars.select("symbol", "ts", value), ["symbol", "ts"], "left")
    j = forward_fill(j, ["symbol"], ["ts"], value, "_ff")
    j = backward_fill(j, ["symbol"], ["ts"], value, "_bf")
    return j.select("symbol", "ts", F.coalesce("_ff", "_bf").alias("close_filled"))


def panel_returns(bars: DataFrame) -> DataFrame:
    """Simple returns of the filled closes on the shared calendar: NULL on the first date and after a
    zero close."""
    p = filled_closes(bars)
    return simple_return(p, ["symbol"], "ts", "close_filled", pad=False).select("symbol", "ts", "ret")


def complete_dates(bars: DataFrame, value: str = "close", every: bool = True) -> DataFrame:
    """Dates on which every symbol that ever has a value has one, with that symbol count; without
    ``every``, the dates on which any symbol has one."""
    have = bars.filter(F.col(value).isNotNull())
    n = have.select(F.count_distinct("symbol")).scalar()
    per = have.groupBy("ts").agg(F.count_distinct("symbol").alias("n_symbols"))
    return per.filter(F.col("n_symbols") == n) if every else per


def on_complete_dates(returns: DataFrame, key: str = "symbol", value: str = "ret") -> DataFrame:
    """Rows on dates where every key of the table has a non-NULL value."""
    n = returns.select(F.count_distinct(key)).scalar()
    full = (returns.filter(F.col(value).isNotNull()).groupBy("ts")
            .agg(F.count("*").alias("_n")).filter(F.col("_n") == n).select("ts"))
    return returns.join(full, "ts", "left_semi")


def sectors(sector_map: DataFrame) -> DataFrame:
    """symbol -> sector: trimmed upper-case symbol, trimmed lower-case sector, the first map row per
    symbol in file order, symbols with a NULL sector left out."""
    s = sector_map.withColumn("symbol", clean_symbol("symbol"))
    first = s.groupBy("symbol").agg(F.min_by("sector", "file_pos").alias("sector"))
    return first.filter(F.col("sector").isNotNull()).withColumn("sector", F.lower(F.trim("sector")))


def basket_return(returns: DataFrame, sector_of: DataFrame, value: str = "ret") -> DataFrame:
    """Equal-weight mean return per (sector, ts) over symbols with a return, and their count."""
    j = returns.join(sector_of, "symbol").filter(F.col(value).isNotNull())
    return j.groupBy("sector", "ts").agg(F.avg(value).alias("basket_ret"), F.count(value).alias("n"))


def pairs(values: DataFrame, group: Sequence[str], key: str = "symbol", value: str = "ret",
          on: Sequence[str] = ("ts",)) -> DataFrame:
    """Every unordered pair a < b of keys within a group, lined up on ``on``."""
    left = values.select(*group, *on, F.col(key).alias("a"), F.col(value).alias("x"))
    right = values.select(*group, *on, F.col(key).alias("b"), F.col(value).alias("y"))
    return left.join(right, [*group, *on]).filter(F.col("a") < F.col("b"))


def sector_series(returns: DataFrame, sector_of: DataFrame) -> DataFrame:
    """One row per symbol of a sector with its dates (``day``) and returns (``ret``). Every symbol needs a row on
    every date."""
    wide = series(returns.withColumn("day", F.col("ts")), "symbol", ["day", "ret"])
    return materialize(wide.join(sector_of.select("symbol", "sector"), "symbol"))


def corr_matrix(returns: DataFrame, sector_of: DataFrame) -> DataFrame:
    """Full-sample Pearson correlation and sample covariance per sector and pair over dates where both
    returns exist."""
    def products(one: pa.Table, two: pa.Table) -> dict[str, np.ndarray]:
        n, xx, yy, xy = joint_moments(matrix(one.column("ret")), matrix(two.column("ret")))
        size = np.sqrt(xx * yy)
        blank = lambda: np.full_like(xy, np.nan)
        return {"n": n, "corr": np.divide(xy, size, out=blank(), where=size > 0), "cov": np.divide(xy, n - 1, out=blank(), where=n > 1)}

    found = pair_blocks(sector_series(returns, sector_of).drop("day"), "symbol", products, ["n", "corr", "cov"], group="sector")
    return found.withColumn("n", F.col("n").cast("bigint"))


def corr_distance(corr) -> F.Column:
    """``sqrt(2 * (1 - corr))`` with corr clipped to [-1, 1]; NULL stays NULL."""
    c = F.when(corr > 1, 1.0).when(corr < -1, -1.0).otherwise(corr)
    return F.sqrt(F.lit(2.0) * (F.lit(1.0) - c))


def corr_to_benchmark(returns: DataFrame, window: int = 60, min_periods: int = 30) -> DataFrame:
    """Rolling correlation of each symbol's return with the benchmark's (the alphabetically first
    symbol, itself included) over the last ``window`` dates, NULL below ``min_periods`` pairs."""
    bench_sym = returns.select(F.min("symbol")).scalar()
    bench = returns.filter(F.col("symbol") == bench_sym).select("ts", F.col("ret").alias("_b"))
    j = returns.join(bench, "ts", "left")
    fr = Window.partitionBy("symbol").orderBy("ts").rowsBetween(-(window - 1), 0)
    c = F.when(F.regr_count("ret", "_b").over(fr) >= min_periods, safe_corr_over("ret", "_b", fr))
    return j.select("symbol", "ts", c.alias(f"corr_bench_{window}"))


def rolling_correlations(x: np.ndarray, y: np.ndarray, window: int, least: int, start: int) -> Iterator[tuple[int, np.ndarray]]:
    """From column ``start`` on, each column's place and the correlations of the rows of ``x`` with those of ``y``
    over it and the ``window - 1`` columns before it."""
    for t in range(start, x.shape[1]):
        here = slice(max(0, t - window + 1), t + 1)
        yield t, joint_correlations(x[:, here], y[:, here], least)


def rolling_corr_matrix(returns: DataFrame, sector_of: DataFrame, window: int = 60, min_periods: int = 30) -> DataFrame:
    """Per sector, pair and date: correlation over the last ``window`` dates of pairwise non-NULL returns (NULL below
    ``min_periods``), from the sector's ``window``-th date on. Dates without any return in the sector don't count."""
    wide = sector_series(returns, sector_of)
    live = (wide.select("sector", F.posexplode("ret").alias("_i", "_r")).filter("_r is not null")
            .groupBy("sector").agg(F.sort_array(F.collect_set("_i")).alias("_live")))
    of_live = lambda c: F.transform("_live", lambda i: F.get(c, i)).alias(c)
    wide = wide.join(F.broadcast(live), "sector").select("sector", "symbol", of_live("day"), of_live("ret"))

    def steps(one: pa.Table, two: pa.Table) -> Iterator[tuple[int, list[np.ndarray]]]:
        for t, corr in rolling_correlations(matrix(one.column("ret")), matrix(two.column("ret")), window, min_periods, window - 1):
            yield t, [corr]

    return dated_pairs(wide, "symbol", steps, ["corr"], DATED_BLOCK, "sector")


def avg_pairwise_corr(returns: DataFrame, sector_of: DataFrame, window: int = 60, min_periods: int = 30) -> DataFrame:
    """Mean of the non-NULL rolling pair correlations per sector and calendar date; a date qualifies
    from the sector's ``min_periods``-th row on (counting the first row with its NULL return)."""
    wide = sector_series(returns, sector_of)

    def sums(rows: pa.Table) -> pa.Table:
        one, two, same = two_sides(rows)
        x, y = matrix(one.column("ret")), matrix(two.column("ret"))
        found = []
        for _, corr in rolling_correlations(x, y, window, 2, min_periods - 1) if len(x) and len(y) else ():
            corr = corr[np.triu_indices(len(x), 1)] if same else corr
            found.append((np.nansum(corr), np.count_nonzero(~np.isnan(corr))))
        days = rows.column("day")[0].values[min_periods - 1:][:len(found)]
        total, n = np.array(found, float).reshape(-1, 2).T
        return pa.table({"sector": pa.repeat(rows.column("sector")[0], len(found)), "ts": days, "total": total, "n": n})

    found = (meeting_blocks(wide, "symbol", DATED_BLOCK, "sector").groupBy("sector", "_left", "_right")
             .applyInArrow(sums, "sector string, ts timestamp, total double, n double"))
    avg = found.groupBy("sector", "ts").agg(F.try_divide(F.sum("total"), F.sum("n")).alias("avg_corr"))
    dates = wide.groupBy("sector").agg(F.first("day").alias("day")).select("sector", F.explode("day").alias("ts"))
    return dates.join(avg, ["sector", "ts"], "left")


def gaussian_scores(values: DataFrame, key: str = "symbol", value: str = "ret", offset: float = 0.5) -> DataFrame:
    """Normal scores per key: average rank r of n values, ``u = (r - offset) / n`` clipped to
    [1e-6, 1 - 1e-6], ``score = probit(u)``."""
    w = Window.partitionBy(key).orderBy(value)
    ties = F.count("*").over(Window.partitionBy(key, value))
    n = F.count("*").over(Window.partitionBy(key))
    s = values.filter(F.col(value).isNotNull()).withColumn("_r", F.rank().over(w) + (ties - 1) / 2.0)
    u = (F.col("_r") - F.lit(offset)) / n
    u = F.least(F.greatest(u, F.lit(1e-6)), F.lit(1 - 1e-6))
    return s.withColumn("u", u).withColumn("score", probit(F.col("u"))).drop("_r")


def score_corr(scores: DataFrame, key: str = "symbol") -> DataFrame:
    """Pearson correlation of scores for every pair of keys a < b. Every key needs a score on every date."""
    products = lambda one, two: {"corr": correlations(matrix(one.column("score")), matrix(two.column("score")))}
    return pair_blocks(materialize(series(scores, key, ["score"])), key, products, ["corr"])


def tail_indicator_corr(scores: DataFrame, q: float = 0.05) -> DataFrame:
    """Correlation between symbols of the indicators ``score < q-quantile`` and
    ``score > (1-q)-quantile`` of each symbol's own scores (linear interpolation). Every symbol needs a
    score on every date."""
    def products(one: pa.Table, two: pa.Table) -> dict[str, np.ndarray]:
        x, y = matrix(one.column("score")), matrix(two.column("score"))
        lower = [(m < np.quantile(m, q, axis=1, keepdims=True)).astype(float) for m in (x, y)]
        upper = [(m > np.quantile(m, 1 - q, axis=1, keepdims=True)).astype(float) for m in (x, y)]
        return {"lower_corr": correlations(*lower), "upper_corr": correlations(*upper)}

    return pair_blocks(materialize(series(scores, "symbol", ["score"])), "symbol", products, ["lower_corr", "upper_corr"])


def joint_tail_corr(scores: DataFrame, key: str = "pair", threshold: float = TAIL_Z) -> DataFrame:
    """Per pair of keys, correlation of scores on dates when both are below ``-threshold`` (lower) or
    both above ``threshold`` (upper); stamped with the last date."""
    last = scores.select(F.max("ts")).scalar()
    p = pairs(scores, [], key, "score")
    lo = (F.col("x") < -threshold) & (F.col("y") < -threshold)
    hi = (F.col("x") > threshold) & (F.col("y") > threshold)
    agg = p.groupBy("a", "b").agg(
        safe_corr(F.when(lo, F.col("x")), F.when(lo, F.col("y"))).alias("lower_corr"),
        safe_corr(F.when(hi, F.col("x")), F.when(hi, F.col("y"))).alias("upper_corr"))
    return agg.select("a", "b", last.alias("ts"), "lower_corr", "upper_corr")


def sector_members(returns: DataFrame, sector_of: DataFrame) -> DataFrame:
    return returns.select("symbol").distinct().join(sector_of, "symbol")

