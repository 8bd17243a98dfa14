"""Honest forecast tests: each year is forecast by a model that has seen earlier years only."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from marketlake.operators.forecast import HORIZON, LAGS

_RESULT = "symbol string, year int, n_train bigint, n_test bigint, rmse double, mae double, r2 double, naive_rmse double"


def fit(products: np.ndarray) -> np.ndarray:
    """Weights of the inputs from the sum of products of all rows (inputs, a constant 1, label).

    Each weight but the constant's is held back as if ``LAGS`` more samples had shown no effect, so short
    histories forecast close to the last price instead of fitting noise."""
    gram, goal = products[:-1, :-1], products[:-1, -1]
    n = gram[-1, -1]
    spread = np.maximum(np.diag(gram) / n - (gram[-1] / n) ** 2, 0)
    return np.linalg.lstsq(gram + np.diag(LAGS * spread), goal, rcond=None)[0]


def walk(prices: np.ndarray, years: np.ndarray) -> list[tuple]:
    """(year, n_train, n_test, rmse, mae, r2, naive_rmse) for each year that has samples before it.

    Sums of products are added up year by year, so every sample is multiplied once, not once for each
    later fit, and later prices can't reach an earlier year's model."""
    if len(prices) < LAGS + HORIZON:
        return []
    w = np.lib.stride_tricks.sliding_window_view(prices, LAGS + HORIZON)
    last, label_year = w[:, LAGS - 1], years[LAGS + HORIZON - 1 :]
    rows = np.column_stack([np.diff(w[:, :LAGS], axis=1), last, np.ones(len(w)), w[:, -1] - last])
    products, seen, out = np.zeros((rows.shape[1],) * 2), 0, []
    for year in np.unique(label_year):
        own = rows[label_year == year]
        if seen:
            error = own[:, -1] - own[:, :-1] @ fit(products)
            label = own[:, -1] + own[:, -3]
            spread = ((label - label.mean()) ** 2).sum()
            out.append((int(year), seen, len(own), np.sqrt((error**2).mean()), np.abs(error).mean(),
                        1 - (error**2).sum() / spread if spread > 0 else None, np.sqrt((own[:, -1] ** 2).mean())))
        products, seen = products + own.T @ own, seen + len(own)
    return out


def _symbol(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ts")
    rows = walk(pdf["price"].to_numpy(float), pdf["ts"].dt.year.to_numpy())
    return pd.DataFrame([(pdf["symbol"].iloc[0], *r) for r in rows], columns=["symbol", "year", "n_train", "n_test", "rmse", "mae", "r2", "naive_rmse"]).astype({"r2": float})


def walk_forward(prices: DataFrame) -> DataFrame:
    """Per symbol and year the errors of a linear forecast from ``LAGS`` prices, fitted on all earlier years,
    beside those of forecasting the last price (``naive_rmse``).

    ``prices`` (symbol, ts, price): one row per time, NULL prices are left out. A sample belongs to the
    year of the price that it forecasts, two steps after its last lag."""
    return prices.filter("price is not null").select("symbol", "ts", "price").groupBy("symbol").applyInPandas(_symbol, _RESULT)
