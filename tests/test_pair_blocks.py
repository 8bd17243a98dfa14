"""Correlations of all pairs in a sector, block by block, against one pair at a time."""

import datetime as dt
import itertools

import numpy as np
import pytest

from marketlake.operators import dependence as D
from marketlake.operators.blocks import joint_correlations

DAYS = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in range(30)]


def corr(x, y, least):
    both = ~(np.isnan(x) | np.isnan(y))
    x, y = x[both], y[both]
    return None if len(x) < least or np.ptp(x) == 0 or np.ptp(y) == 0 else pytest.approx(np.corrcoef(x, y)[0, 1])


@pytest.fixture(scope="module")
def panel(spark):
    x = np.random.default_rng(1).normal(size=(7, 30)) * 0.01
    x[:, 0] = np.nan
    x[1, 5:9] = np.nan
    x[2, 3:20] = 0.01
    x[3, 12] = 4.0
    x[:4, 15] = np.nan  # no return in the first sector
    rows = [(f"S{i}", t, None if np.isnan(v) else float(v)) for i in range(7) for t, v in zip(DAYS, x[i])]
    sector = {f"S{i}": "one" if i < 4 else "two" for i in range(7)}
    return (x, sector, spark.createDataFrame(rows, "symbol string, ts timestamp, ret double"),
            spark.createDataFrame(list(sector.items()), "symbol string, sector string"))


def test_sector_pairs_on_shared_dates(panel):
    x, sector, returns, sector_of = panel
    found = D.corr_matrix(returns, sector_of)
    assert "FlatMapGroupsInArrow" in found._jdf.queryExecution().executedPlan().toString()
    got = {(r.a, r.b): (r.sector, r.n, r.corr) for r in found.collect()}
    pairs = [(i, j) for i, j in itertools.combinations(range(7), 2) if sector[f"S{i}"] == sector[f"S{j}"]]
    assert got == {(f"S{i}", f"S{j}"): (sector[f"S{i}"], int((~np.isnan(x[i] + x[j])).sum()), corr(x[i], x[j], 2)) for i, j in pairs}


@pytest.mark.parametrize("block", [2, 100])
def test_rolling_pairs_without_a_row_for_every_date_and_pair(panel, monkeypatch, block):
    monkeypatch.setattr(D, "DATED_BLOCK", block)
    x, sector, returns, sector_of = panel
    found = D.rolling_corr_matrix(returns, sector_of, 8, 4)
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()
    got = {(r.ts, r.a, r.b): r.corr for r in found.collect()}
    mean = {(r.sector, r.ts): r.avg_corr for r in D.avg_pairwise_corr(returns, sector_of, 8, 4).collect()}
    want, every = {}, {}
    for i, j in itertools.combinations(range(7), 2):
        if (s := sector[f"S{i}"]) == sector[f"S{j}"]:
            live = [t for t in range(1, 30) if s == "two" or t != 15]
            for k in range(7, len(live)):
                at = live[k - 7:k + 1]
                want[DAYS[live[k]], f"S{i}", f"S{j}"] = corr(x[i, at], x[j, at], 4)
            for t in range(3, 30):
                at = slice(max(0, t - 7), t + 1)
                every.setdefault((s, DAYS[t]), []).append(corr(x[i, at], x[j, at], 2))
    assert got == want
    assert len(mean) == 60 and all(mean[s, t] is None for s in ("one", "two") for t in DAYS[:3])
    for k, values in every.items():
        values = [v.expected for v in values if v is not None]
        assert mean[k] == (pytest.approx(np.mean(values)) if values else None)


def test_series_constant_on_the_shared_dates_only():
    x = np.array([[0.1, 0.1, 0.1, 7.0], [1.0, 2.0, 4.0, np.nan]])
    assert np.isnan(joint_correlations(x, x)[0, 1]) and joint_correlations(x, x)[0, 0] == pytest.approx(1)
