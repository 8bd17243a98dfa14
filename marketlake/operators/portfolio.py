"""Long-only portfolios of least variance.

The covariance matrix of a large group is never built. A portfolio needs few of its symbols, so each step
solves the problem for a small working set and then asks every symbol, one dot product each,
whether adding it would lower the variance. Those that would the most join the next working set.
When none is left, the portfolio is optimal for the whole group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import materialize

TRADING_DAYS = 252
_SOLVED = "sector string, weights map<string,double>, daily array<double>, variance double"


def least_variance(cov: np.ndarray) -> np.ndarray:
    """Weights w >= 0 with sum 1 that minimise w'Cw.

    They are proportional to the x >= 0 that minimises x'Cx / 2 - sum(x), which an active-set search
    finds: symbols enter while they lower the value, and leave where their share would turn negative."""
    n = len(cov)
    scale = np.trace(cov) / n
    c = cov / scale + 1e-10 * np.eye(n)
    x, inside = np.zeros(n), np.zeros(n, bool)
    for _ in range(20 * n):
        gain = np.where(inside, -np.inf, 1 - c @ x)
        if gain.max() <= 1e-9:
            break
        inside[gain.argmax()] = True
        while True:
            on = np.flatnonzero(inside)
            goal = np.linalg.solve(c[np.ix_(on, on)], np.ones(len(on)))
            if (goal > 0).all():
                x[on] = goal
                break
            down = goal <= 0
            step = (x[on][down] / (x[on][down] - goal[down])).min()
            x[on] += step * (goal - x[on])
            gone = on[down & (x[on] <= 1e-12)]
            x[gone], inside[gone] = 0, False
    return x / x.sum()


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("symbol")
    v = np.vstack([np.asarray(x, float) for x in pdf["v"]])
    cov = v @ v.T + np.diag(pdf["own"].to_numpy(float))
    w = least_variance(cov)
    return pd.DataFrame({"sector": [pdf["sector"].iloc[0]], "weights": [dict(zip(pdf["symbol"], w.tolist()))],
                         "daily": [(w @ v).tolist()], "variance": [float(w @ cov @ w)]})


def risk_vectors(returns: DataFrame, sigma: DataFrame, sector_of: DataFrame) -> DataFrame:
    """One row per ``sector`` and ``symbol``: ``v``, an array over the dates on which all symbols of the sector
    have a return, such that dot products of two symbols are sigma_a sigma_b corr_ab, and ``own``,
    the variance that the symbol has beyond v'v because its returns are constant there."""
    members = sector_of.join(sigma.filter(F.col("sigma") > 0), "symbol")
    r = members.join(returns.filter(F.col("ret").isNotNull()), "symbol")
    size = members.groupBy("sector").agg(F.count("*").alias("_n"))
    full = r.groupBy("sector", "ts").agg(F.count("*").alias("_have")).join(size, "sector").filter("_have = _n").select("sector", "ts")
    series = r.join(full, ["sector", "ts"], "left_semi").groupBy("sector", "symbol").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ts", "ret"))), lambda x: x["ret"]).alias("r"), F.avg("ret").alias("_m"))
    away = members.join(series, ["sector", "symbol"], "left").withColumn(
        "d", F.coalesce(F.transform("r", lambda x: x - F.col("_m")), F.array().cast("array<double>")))
    away = away.withColumn("_s", F.sqrt(F.aggregate("d", F.lit(0.0), lambda s, x: s + x * x)))
    # Differences from the mean that are mere rounding count as none.
    moves = F.col("_s") > 1e-12 * (F.abs(F.coalesce("_m", F.lit(0.0))) + 1e-300)
    return away.select("sector", "symbol", F.when(moves, F.transform("d", lambda x: x * F.col("sigma") / F.col("_s"))).otherwise(
        F.transform("d", lambda x: F.lit(0.0))).alias("v"), F.when(moves, 0.0).otherwise(F.col("sigma") * F.col("sigma")).alias("own"))


def min_variance(returns: DataFrame, sigma: DataFrame, sector_of: DataFrame, added: int = 64, gap: float = 1e-3) -> DataFrame:
    """Per sector the weights (at least 0, sum 1) that minimise the variance of the portfolio, and its yearly
    volatility ``portfolio_vol``.

    ``returns`` (symbol, ts, ret) give the correlations, ``sigma`` (symbol, sigma) the volatilities; symbols
    without one, or with 0, are left out. ``added``: symbols that join a working set in each step.
    ``gap``: how far the variance may lie above its least value, as a share of it."""
    vectors = materialize(risk_vectors(returns, sigma, sector_of))
    calmest = Window.partitionBy("sector").orderBy(F.aggregate("v", F.col("own"), lambda s, x: s + x * x), "symbol")
    work = vectors.withColumn("_i", F.row_number().over(calmest)).filter(F.col("_i") <= added).drop("_i")
    while True:
        solved = materialize(work.groupBy("sector").applyInPandas(_solve, _SOLVED))
        weight = F.coalesce(F.element_at("weights", F.col("symbol")), F.lit(0.0))
        # How fast the variance grows with the symbol's weight: at the optimum, nowhere slower than on average.
        slope = F.aggregate(F.zip_with("v", "daily", lambda a, b: a * b), weight * F.col("own"), lambda s, x: s + x)
        asked = vectors.join(solved, "sector").withColumn("weight", weight).withColumn("slope", slope)
        better = materialize(asked.filter((F.col("weight") == 0) & (F.col("slope") < F.col("variance") * (1 - gap)))
                             .withColumn("_i", F.row_number().over(Window.partitionBy("sector").orderBy("slope", "symbol")))
                             .filter(F.col("_i") <= added).select("sector", "symbol"))
        if better.isEmpty():
            return asked.select("sector", "symbol", "weight", F.sqrt(F.col("variance") * TRADING_DAYS).alias("portfolio_vol"))
        held = asked.filter("weight > 0").select("sector", "symbol")
        work = vectors.join(held.union(better), ["sector", "symbol"], "left_semi")
