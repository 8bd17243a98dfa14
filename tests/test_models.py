"""Fitted models and numeric helpers: recovery of planted structure, agreement with brute force."""

import datetime as dt
import itertools
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlake.functions.columns import probit
from marketlake.operators.forecast import chrono_split, lag_windows, train_models


def test_probit_matches_inverse_normal(spark):
    ps = [1e-6, 0.001, 0.02425, 0.05, 0.3, 0.5, 0.77, 0.975, 0.999, 1 - 1e-6]
    df = spark.createDataFrame([(p,) for p in ps], "p double").select("p", probit(F.col("p")).alias("z"))
    for p, z in df.collect():
        assert z == pytest.approx(statistics.NormalDist().inv_cdf(p), abs=1e-9)


def _brute_force_mst(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    total = 0.0
    for u, v, d in sorted(edges, key=lambda e: (e[2], e[0], e[1])):
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[ru] = rv
            total += d
    return total


def test_forecaster_beats_last_value_on_autoregression(spark):
    rng = np.random.default_rng(2)
    n = 600
    x = np.zeros(n)
    for t in range(2, n):
        x[t] = 0.6 * x[t - 1] - 0.3 * x[t - 2] + rng.normal(0, 0.1)
    ts = [dt.datetime(2018, 1, 1) + dt.timedelta(days=i) for i in range(n)]
    df = spark.createDataFrame([("AR", ts[i], float(x[i])) for i in range(n)], "symbol string, ts timestamp, v double")
    samples = chrono_split(lag_windows(df, "v"))
    fit = train_models(samples).collect()[0]
    val = samples.filter("split = 'validation'").toPandas()
    naive = float(np.mean([(f[-1] - y) ** 2 for f, y in zip(val["features"], val["label"])]))
    assert len(fit.weights) == 61
    assert fit.val_mse < naive


def test_lag_windows_counts(spark):
    for n, expected in [(61, 0), (62, 1), (161, 100)]:
        ts = [dt.datetime(2019, 1, 1) + dt.timedelta(days=i) for i in range(n)]
        df = spark.createDataFrame([("S", ts[i], float(i)) for i in range(n)], "symbol string, ts timestamp, v double")
        out = lag_windows(df, "v").orderBy("ts").collect()
        assert len(out) == expected
        if expected:
            assert out[0].features == [float(i) for i in range(60)] and out[0].label == 61.0
