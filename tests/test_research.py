"""Point-in-time panels, walk-forward tests, stored histories, portfolios and blocked pair statistics
against hand-written rows and brute force."""

import datetime as dt
import itertools
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from marketlake.operators import dependence as D
from marketlake.operators.asof import last_known
from marketlake.operators.blocks import correlations, matrix, pair_blocks, series
from marketlake.operators.history import deliveries, history_view, merge_history
from marketlake.operators.monthly import research_panel
from marketlake.operators.portfolio import least_variance, min_variance
from marketlake.operators.walk_forward import walk_forward

DAY = dt.timedelta(days=1)
at = lambda text: dt.datetime.fromisoformat(text)


def test_last_known_value_matches_a_scan(spark):
    rng = np.random.default_rng(3)
    start = at("2020-01-01")
    facts = {(k, start + int(d) * DAY): (None if rng.random() < 0.2 else float(d)) for k in "ab" for d in rng.integers(0, 400, 60)}
    points = [(k, start + int(d) * DAY, i) for i, (k, d) in enumerate(zip("abc" * 40, rng.integers(-20, 420, 120)))]
    f = spark.createDataFrame([(k, t, v) for (k, t), v in facts.items()], "k string, t timestamp, v double")
    p = spark.createDataFrame(points, "k string, t timestamp, i int")
    for before in (False, True):
        got = {r.i: r.v for r in last_known(p, f, ["k"], "t", "v", before).collect()}
        for k, t, i in points:
            seen = [(u, v) for (key, u), v in facts.items() if key == k and v is not None and (u < t or (u == t and not before))]
            assert got[i] == (max(seen)[1] if seen else None)


BARS = "symbol string, ts timestamp, open double, high double, low double, close double, volume bigint"


def panel(spark, bars, macro):
    out = research_panel(spark.createDataFrame(bars, BARS), spark.createDataFrame(macro, "series string, name string, ts timestamp, value double"))
    return {(r.symbol, r.month.isoformat()[:7]): r for r in out.collect()}


def test_monthly_panel_knows_only_the_past(spark):
    bars = [("A", at("2021-01-04T20:00"), None, 11.0, 9.0, 10.0, 5), ("A", at("2021-01-29T20:00"), 10.0, 13.0, 10.0, 12.0, None),
            ("A", at("2021-02-10T20:00"), 12.0, 12.0, 11.0, None, 7), ("A", at("2021-04-01T20:00"), 14.0, 16.0, 14.0, 15.0, 1), ("B", at("2021-03-01T20:00"), 1.0, 1.0, 1.0, 0.0, 2)]
    macro = [("yield", "10y", at("2021-01-30"), 1.5), ("yield", "2y", at("2020-06-01"), 0.5), ("yield", "2y", at("2021-01-31"), None),
             ("policy_rate", "USD", at("2021-02-01"), 2.0), ("policy_rate", "USD", at("2021-02-01"), 3.0), ("policy_rate", "EUR", at("2021-01-01"), 9.0)]
    got = panel(spark, bars, macro)
    assert sorted(got) == [("A", "2021-01"), ("A", "2021-02"), ("A", "2021-03"), ("A", "2021-04"), ("B", "2021-03")]
    jan, feb, mar, apr = (got["A", f"2021-0{m}"] for m in range(1, 5))
    assert tuple(jan)[2:] == (10.0, 13.0, 9.0, 12.0, 5, None, 1.0, None, None, None), "a Saturday's yield counts, the next day's rate doesn't"
    assert (feb.close, feb.volume, feb.ret, feb.usd_rate) == (None, 7, None, 3.0)
    assert (mar.open, mar.volume, mar.term_spread) == (None, 0, 1.0)
    assert apr.ret == pytest.approx(15 / 12 - 1)
    later = panel(spark, bars, [*macro, ("yield", "10y", at("2021-04-02"), 7.0), ("sentiment", "fed_tone", at("2021-03-31T23:59"), 0.1)])
    assert later["A", "2021-02"] == feb and later["A", "2021-03"].fed_tone == 0.1 and later["A", "2021-04"].term_spread == 6.5


def test_walk_forward_beats_the_last_price_and_keeps_the_past(spark):
    rng = np.random.default_rng(2)
    n = 1500
    x = np.zeros(n)
    for t in range(1, n):
        x[t] = 0.7 * x[t - 1] + rng.normal(0, 1)
    rows = [("AR", at("2018-01-01") + i * DAY, 100 + float(v)) for i, v in enumerate(x)] + [("FLAT", at("2018-01-01") + 5 * i * DAY, 5.0) for i in range(100)] + [("FEW", at("2018-01-01"), 1.0)]
    score = lambda r: {(x.symbol, x.year): x for x in walk_forward(spark.createDataFrame(r, "symbol string, ts timestamp, price double")).collect()}
    got = score(rows)
    assert [y for s, y in sorted(got) if s == "AR"] == [2019, 2020, 2021, 2022]
    assert all(r.rmse < 0.95 * r.naive_rmse and r.mae < r.rmse and r.r2 < 1 for (s, _), r in got.items() if s == "AR")
    assert got["AR", 2019].n_train == 365 - 61 and got["AR", 2019].n_test == 365
    flat = got["FLAT", 2019]
    assert flat.r2 is None and flat.rmse == pytest.approx(0, abs=1e-9) and flat.naive_rmse == 0
    earlier = score([r for r in rows if r[1].year < 2021])
    assert all(got[k] == r for k, r in earlier.items()) and len(earlier) == 3


def test_stored_history_keeps_the_newest_delivery(spark, tmp_path):
    bar = lambda i, day, close, loaded, symbol="A": (i, symbol, at(f"{day}T20:00"), None, None, None, close, None, 5, at(loaded))
    columns = "bar_id bigint, symbol string, ts timestamp, open double, high double, low double, close double, adjusted_close double, volume bigint, loaded_at timestamp"
    body = '{"Time Series (Daily)": {"2020-12-31": {"4. close": "7.5"}, "2021-01-04": {"4. close": "None", "5. volume": "9"}, "soon": {"4. close": "1"}}}'
    payloads = spark.createDataFrame([(1, "a ", "series_daily", at("2021-01-05"), body), (1, "a ", "series_daily", at("2021-01-05"), body), (2, "A", "series_weekly", at("2022-01-05"), body)],
                                     "payload_id bigint, symbol string, kind string, requested_at timestamp, body string")
    bars = [bar(1, "2021-01-04", 1.0, "2021-01-04"), bar(2, "2021-01-05", 2.0, "2021-01-05"), bar(3, "2021-01-05", 3.0, "2021-01-05"), bar(9, "2020-12-31", 4.0, "2021-01-05", " a")]
    path = f"{tmp_path}/history"

    def run(rows):
        stored = merge_history(spark, deliveries(spark.createDataFrame(rows, columns), payloads), path)
        return {(r.symbol, r.day.isoformat()): (r.close, r.volume, r.source, r.source_id) for r in history_view(stored).collect()}

    files = lambda: {p: p.stat().st_mtime_ns for p in (tmp_path / "history").rglob("*.parquet")}
    first = run(bars)
    assert first == {("A", "2020-12-31"): (4.0, 5, "bars", 9), ("A", "2021-01-04"): (None, 9, "vendor", 1), ("A", "2021-01-05"): (3.0, 5, "bars", 3)}
    before = files()
    assert run(bars) == first and run(bars[:1]) == first and files() == before, "a rerun writes nothing"
    assert run([bar(4, "2021-01-04", 8.0, "2021-02-01")]) == {**first, ("A", "2021-01-04"): (8.0, 5, "bars", 4)}
    assert {p for p in before if "year=2020" in str(p)} <= set(files()), "other years are left alone"


def brute_least_variance(cov):
    """The best of the fully invested portfolios of every subset of symbols."""
    best = np.inf
    for k in range(1, len(cov) + 1):
        for on in itertools.combinations(range(len(cov)), k):
            w = np.linalg.lstsq(cov[np.ix_(on, on)], np.ones(k), rcond=None)[0]
            if (w >= 0).all() and w.sum() > 0:
                w = w / w.sum()
                best = min(best, w @ cov[np.ix_(on, on)] @ w)
    return best


def test_least_variance_portfolios(spark):
    rng = np.random.default_rng(6)
    for n in (1, 2, 5, 8):
        load = rng.normal(0.5, 1, (n, 3))
        cov = load @ load.T + np.diag(rng.uniform(0.01, 1, n))
        w = least_variance(cov)
        assert w.min() >= 0 and w.sum() == pytest.approx(1) and w @ cov @ w == pytest.approx(brute_least_variance(cov), rel=1e-6)
    days, n = 200, 9
    r = 0.01 * (rng.normal(size=(days, 2)) @ rng.normal(0.6, 1, (2, n)) + rng.uniform(0.2, 2, n) * rng.normal(size=(days, n)))
    r[:, 8] = 0.002
    rows = [(f"S{a}", at("2020-01-01") + t * DAY, None if (t, a) == (7, 2) else float(r[t, a])) for a in range(n) for t in range(days)]
    sigma = {f"S{a}": float(r[:, a].std(ddof=1)) for a in range(8)} | {"S8": 0.05, "S9": None, "ALONE": 0.2}
    sector = [(f"S{a}", "x") for a in range(10)] + [(f"S{a}", "y") for a in (0, 8)] + [("ALONE", "z")]
    got = defaultdict(dict)
    for added in (2, 64):
        out = min_variance(spark.createDataFrame(rows, "symbol string, ts timestamp, ret double"), spark.createDataFrame(list(sigma.items()), "symbol string, sigma double"),
                           spark.createDataFrame(sector, "symbol string, sector string"), added=added).collect()
        for x in out:
            got[x.sector][x.symbol] = x
        corr = np.eye(n)
        corr[:8, :8] = np.corrcoef(np.delete(r, 7, 0)[:, :8].T)
        s = np.array([sigma[f"S{a}"] for a in range(n)])
        best = np.sqrt(252 * brute_least_variance(corr * np.outer(s, s)))
        assert set(got["x"]) == {f"S{a}" for a in range(n)} and sum(x.weight for x in got["x"].values()) == pytest.approx(1)
        assert all(best * (1 - 1e-9) <= x.portfolio_vol <= 1.001 * best for x in got["x"].values())
        assert got["z"]["ALONE"].weight == 1 and got["z"]["ALONE"].portfolio_vol == pytest.approx(0.2 * np.sqrt(252))


@pytest.fixture(scope="module")
def returns(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(0, 0.01, (60, 7)) + rng.normal(0, 0.01, (60, 1))
    x[:, 6] = 0.001
    return spark.createDataFrame([(f"S{a}", at("2020-01-01") + t * DAY, float(x[t, a])) for a in range(7) for t in range(60)], "symbol string, ts timestamp, ret double"), x


def test_pairs_of_blocks_are_all_pairs(spark, returns):
    df, x = returns
    wide = series(df, "symbol", ["ret"])
    products = lambda one, two: {"corr": correlations(matrix(one.column("ret")), matrix(two.column("ret")))}
    for block in (2, 100):
        got = {(r.a, r.b): r.corr for r in pair_blocks(wide, "symbol", products, ["corr"], block=block).collect()}
        assert len(got) == 21
        for i, j in itertools.combinations(range(7), 2):
            want = None if j == 6 else pytest.approx(np.corrcoef(x[:, i], x[:, j])[0, 1])
            assert got[f"S{i}", f"S{j}"] == want


def test_tails_of_scores_by_block(returns):
    df, _ = returns
    scores = D.gaussian_scores(df.filter("symbol < 'S6'"))
    p = scores.toPandas().pivot(index="ts", columns="symbol", values="score")
    low = (p < p.quantile(0.05)).astype(float).corr()
    got = {(r.a, r.b): r.lower_corr for r in D.tail_indicator_corr(scores).collect()}
    assert len(got) == 15 and all(v == pytest.approx(low.loc[a, b]) for (a, b), v in got.items())
    assert isinstance(p, pd.DataFrame)
