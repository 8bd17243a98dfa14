"""Price forecasting: price history, min-max scaling, lagged training windows, chronological splits,
per-symbol linear sequence models, the model registry, scoring and the day-one pick.

Windows are built with ``collect_list`` over a 60-row frame and scored with ``zip_with`` and
``aggregate``, so scoring stays inside the JVM; only the per-symbol least-squares fit runs in
Python, one symbol per group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import clean_symbol
from marketlake.operators.bars import running

LAGS = 60
HORIZON = 2
TRAIN_SHARE = 0.8
MODEL_ORDER = ("sequence", "tree_a", "tree_b")


def price_history(bars: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Adjusted closes per symbol within [start, end), forward-filled within the range."""
    b = bars
    if start is not None:
        b = b.filter(F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        b = b.filter(F.col("ts") < F.lit(end).cast("timestamp"))
    p = F.last("adjusted_close", ignorenulls=True).over(running(["symbol"], "ts"))
    return b.select("symbol", "ts", p.alias("price"))


def minmax_scale(prices: DataFrame) -> DataFrame:
    """``scaled = (price - lo) / (hi - lo)`` by each symbol's own min and max; 0 when hi = lo."""
    w = Window.partitionBy("symbol")
    p = prices.withColumn("lo", F.min("price").over(w)).withColumn("hi", F.max("price").over(w))
    scaled = F.when(F.col("price").isNull(), None).when(F.col("hi") == F.col("lo"), 0.0).otherwise(
        (F.col("price") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return p.withColumn("scaled", scaled)


def unscale(y, lo, hi) -> Column:
    return lo + y * (hi - lo)


def lag_windows(series: DataFrame, value: str, lags: int = LAGS, horizon: int = HORIZON) -> DataFrame:
    """Samples per symbol from a series with NULLs removed: features = the ``lags`` values before row i
    (oldest first), label = the value ``horizon - 1`` rows after i, ts = ts at i. n values give
    n - lags - horizon + 1 samples."""
    s = series.filter(F.col(value).isNotNull())
    w = Window.partitionBy("symbol").orderBy("ts")
    feats = F.collect_list(value).over(w.rowsBetween(-lags, -1))
    label = F.lead(value, horizon - 1).over(w)
    out = s.select("symbol", "ts", feats.alias("features"), label.alias("label"))
    return out.filter((F.size("features") == lags) & F.col("label").isNotNull())


def chrono_split(samples: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """The first floor(train_share * m) samples of each symbol in ts order are ``train``, the rest
    ``validation``."""
    w = Window.partitionBy("symbol").orderBy("ts")
    m = F.count("*").over(Window.partitionBy("symbol"))
    split = F.when(F.row_number().over(w) <= F.floor(m * train_share), "train").otherwise("validation")
    return samples.withColumn("split", split)


def linear_score(weights: str | Column, features: str | Column) -> Column:
    """``sum(w_k x_k) + w_last`` for a weight array one longer than the feature array."""
    w = F.col(weights) if isinstance(weights, str) else weights
    x = F.col(features) if isinstance(features, str) else features
    dot = F.aggregate(F.zip_with(F.slice(w, 1, LAGS), x, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return dot + F.element_at(w, LAGS + 1)


def scale_array(features: str | Column, lo, hi) -> Column:
    x = F.col(features) if isinstance(features, str) else features
    return F.transform(x, lambda p: F.try_divide(p - lo, hi - lo))


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ts")
    train = pdf[pdf["split"] == "train"]
    val = pdf[pdf["split"] == "validation"]
    X = np.vstack(train["features"].to_numpy()).astype(float)
    y = train["label"].to_numpy(float)
    A = np.hstack([X, np.ones((len(X), 1))])
    ridge = float(pdf["_ridge"].iloc[0])
    coef = np.linalg.solve(A.T @ A + ridge * np.eye(A.shape[1]), A.T @ y)

    def mse(part):
        if not len(part):
            return None
        Xp = np.vstack(part["features"].to_numpy()).astype(float)
        return float(np.mean((Xp @ coef[:-1] + coef[-1] - part["label"].to_numpy(float)) ** 2))

    return pd.DataFrame({"symbol": [pdf["symbol"].iloc[0]], "weights": [coef.tolist()],
                         "train_mse": [mse(train)], "val_mse": [mse(val)]})


def train_models(samples: DataFrame, ridge: float = 1e-6) -> DataFrame:
    """One least-squares model per symbol with at least one training sample: 60 lag weights and an
    intercept fitted to the training split (a small ridge keeps it well posed), with mean squared
    errors on both splits."""
    s = samples.withColumn("_ntrain", F.count_if(F.col("split") == "train").over(Window.partitionBy("symbol")))
    s = s.filter(F.col("_ntrain") > 0).select("symbol", "ts", "features", "label", "split", F.lit(ridge).alias("_ridge"))
    return s.groupBy("symbol").applyInPandas(
        _fit_group, "symbol string, weights array<double>, train_mse double, val_mse double")


def newest(registry: DataFrame, keys=("symbol", "model_kind")) -> DataFrame:
    """The registry row with the latest version per key, ties to the largest model id."""
    rest = [c for c in registry.columns if c not in keys]
    return (registry.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct("version", "model_id")).alias("_m"))
            .select(*keys, "_m.*"))


def clean_registry(registry: DataFrame) -> DataFrame:
    return registry.withColumn("symbol", clean_symbol("symbol"))


def latest_model(registry: DataFrame, symbols: DataFrame) -> DataFrame:
    """Newest model per listed symbol and kind, plus a ``has_model = false`` row for listed symbols
    without any model."""
    n = newest(clean_registry(registry)).select("symbol", "model_kind", "model_id", "version")
    listed = symbols.select("symbol").distinct()
    have = listed.join(n, "symbol").withColumn("has_model", F.lit(True))
    none = (listed.join(n.select("symbol").distinct(), "symbol", "left_anti")
            .select("symbol", F.lit(None).cast("string").alias("model_kind"), F.lit(None).cast("bigint").alias("model_id"),
                    F.lit(None).cast("timestamp").alias("version"), F.lit(False).alias("has_model")))
    return have.unionByName(none)


def latest_prices(bars: DataFrame, n: int = LAGS) -> DataFrame:
    """The ``n`` latest non-NULL adjusted closes per symbol, ``rn = 1`` for the latest. Planned as a
    window group limit, which keeps only n rows per symbol before the full sort."""
    w = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    b = bars.filter(F.col("adjusted_close").isNotNull())
    return b.select("symbol", "ts", "adjusted_close", F.row_number().over(w).alias("rn")).filter(F.col("rn") <= n)


def scoring_windows(bars: DataFrame, n: int = LAGS) -> DataFrame:
    """Per symbol with at least ``n`` prices: the latest ``n`` adjusted closes oldest first, and the
    last ts."""
    last = latest_prices(bars, n)
    g = last.groupBy("symbol").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ts", "adjusted_close"))), lambda s: s["adjusted_close"]).alias("window"),
        F.max("ts").alias("last_ts"), F.count("*").alias("_n"))
    return g.filter(F.col("_n") == n).drop("_n")


def score(models: DataFrame, windows: DataFrame) -> DataFrame:
    """Unscaled one-step forecast of each model on its symbol's scoring window."""
    j = models.filter(F.size("weights") == LAGS + 1).join(windows, "symbol")
    x = scale_array("window", F.col("scale_min"), F.col("scale_max"))
    y = linear_score("weights", x)
    return j.withColumn("forecast", unscale(y, F.col("scale_min"), F.col("scale_max")))


def forecast_score(registry: DataFrame, bars: DataFrame) -> DataFrame:
    seq = clean_registry(registry).filter((F.col("model_kind") == "sequence") & (F.size("weights") == LAGS + 1))
    m = newest(seq)
    return score(m, scoring_windows(bars)).select("symbol", "model_id", "last_ts", "forecast")


def forecast_pick(registry: DataFrame, bars: DataFrame) -> DataFrame:
    """Day-one forecast from each symbol's newest version: the first kind in ``MODEL_ORDER`` whose
    model scores."""
    r = clean_registry(registry)
    top = r.groupBy("symbol").agg(F.max("version").alias("version"))
    m = newest(r.join(top, ["symbol", "version"], "left_semi"))
    s = score(m, scoring_windows(bars)).filter(F.col("forecast").isNotNull())
    rank = F.array_position(F.array(*[F.lit(k) for k in MODEL_ORDER]), F.col("model_kind"))
    s = s.filter(rank > 0).withColumn("_rank", rank)
    best = s.groupBy("symbol").agg(F.min_by(F.struct("forecast", "model_kind"), "_rank").alias("_b"))
    return best.select("symbol", F.col("_b.forecast").alias("forecast"), F.col("_b.model_kind").alias("source"))


def forecast_loss(registry: DataFrame, prices: DataFrame) -> DataFrame:
    """Mean squared error of each stored sequence model on its symbol's train and validation samples,
    with features and label scaled by the model's own bounds (unclipped)."""
    samples = chrono_split(lag_windows(prices, "price"))
    m = clean_registry(registry).filter((F.col("model_kind") == "sequence") & (F.size("weights") == LAGS + 1))
    j = m.select("model_id", "symbol", "weights", "scale_min", "scale_max").join(samples, "symbol")
    x = scale_array("features", F.col("scale_min"), F.col("scale_max"))
    label = F.try_divide(F.col("label") - F.col("scale_min"), F.col("scale_max") - F.col("scale_min"))
    err = linear_score("weights", x) - label
    return j.groupBy("model_id", "symbol", "split").agg(F.avg(err * err).alias("mse"), F.count("*").alias("n"))


def modelled_symbols(registry: DataFrame) -> DataFrame:
    r = clean_registry(registry)
    return r.groupBy("symbol").agg(F.count_distinct("version").alias("n_versions")).orderBy("symbol")


def model_rows(trained: DataFrame, bounds: DataFrame, version, first_id) -> DataFrame:
    """Trained models as registry rows: kind ``sequence``, the scaler bounds, parameters as JSON and
    losses, stamped with ``version`` and ids from ``first_id`` upwards."""
    j = trained.join(bounds, "symbol")
    params = F.to_json(F.struct(F.lit(LAGS).alias("lags"), F.lit(HORIZON).alias("horizon"),
                                F.lit(TRAIN_SHARE).alias("train_share"), F.lit("least_squares").alias("fit")))
    rid = first_id + F.row_number().over(Window.orderBy("symbol")) - 1
    # Row ids are numbered over the new models only: one row per newly trained symbol.
    return j.select(rid.cast("bigint").alias("model_id"), "symbol", F.lit("sequence").alias("model_kind"),
                    version.alias("version"), "weights", F.col("lo").alias("scale_min"), F.col("hi").alias("scale_max"),
                    params.alias("params"), "train_mse", "val_mse")


def train_missing(registry: DataFrame, bars: DataFrame, version) -> DataFrame:
    """Registry rows for newly trained models of symbols with bars but without any stored model."""
    prices = price_history(bars)
    have = clean_registry(registry).select("symbol").distinct()
    todo = prices.join(have, "symbol", "left_anti")
    scaled = minmax_scale(todo)
    samples = chrono_split(lag_windows(scaled, "scaled"))
    bounds = scaled.groupBy("symbol").agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    next_id = registry.select(F.coalesce(F.max("model_id"), F.lit(0)) + 1).scalar()
    return model_rows(train_models(samples), bounds, version, next_id)


def forecast_run(registry: DataFrame, bars: DataFrame, version) -> tuple[DataFrame, DataFrame]:
    """Newly trained registry rows for symbols without a model, and the forecast of every symbol
    from its newest stored or new sequence model (``source`` says which)."""
    new = train_missing(registry, bars, version)
    cols = registry.columns
    allm = clean_registry(registry).select(*cols).withColumn("_src", F.lit("stored")).unionByName(
        new.select(*cols).withColumn("_src", F.lit("trained")))
    seq = newest(allm.filter((F.col("model_kind") == "sequence") & (F.size("weights") == LAGS + 1)))
    s = score(seq, scoring_windows(bars))
    return new, s.select("symbol", "model_id", "last_ts", "forecast", F.col("_src").alias("source"))
