"""Series operators on small hand-made rows with NULLs, gaps, ties and dirty labels."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.functions.columns import normalize_option_type, parse_quote_time
from marketlake.operators import bars as B
from marketlake.operators import options as O


def d(day, hour=20):
    return dt.datetime(2024, 1, day, hour)


def test_interpolation_time_linear_and_gap_guard(spark):
    rows = [("A", d(1), None), ("A", d(2), 10.0), ("A", d(3), None), ("A", d(5), 16.0), ("A", d(6), None),
            ("A", d(20), None), ("A", d(21), 30.0), ("A", d(22), None)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, close double")
    t = B.interpolate(df, ["symbol"], "ts", ["close"], "time", suffix="_t")
    lin = B.interpolate(t, ["symbol"], "ts", ["close"], "linear", suffix="_l")
    gap = B.interpolate(lin, ["symbol"], "ts", ["close"], "time", max_gap="5 days", suffix="_g")
    out = {r.ts.day: r for r in gap.collect()}
    assert out[1].close_t is None and out[22].close_t is None
    assert out[3].close_t == pytest.approx(12.0)
    assert out[3].close_l == pytest.approx(13.0)
    assert out[6].close_t == pytest.approx(16.0 + 14.0 * 1 / 16)
    assert out[6].close_g is None and out[20].close_g is None
    assert out[2].close_g == 10.0 and out[21].close_g == 30.0


def test_fills_and_returns_bridge_nulls_and_zeros(spark):
    rows = [("A", d(1), None), ("A", d(2), 0.0), ("A", d(3), 5.0), ("A", d(4), None), ("A", d(5), 10.0)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, close double")
    r = {x.ts.day: x.ret for x in B.simple_return(df, ["symbol"], "ts", "close").collect()}
    assert r[1] is None and r[2] is None and r[3] is None
    assert r[4] == pytest.approx(0.0) and r[5] == pytest.approx(1.0)
    lr = {x.ts.day: x.log_ret for x in B.log_return(df, ["symbol"], "ts", "close").collect()}
    assert set(lr) == {3, 5} and lr[3] is None
    ff = B.backward_fill(B.forward_fill(df, ["symbol"], ["ts"], "close", "f"), ["symbol"], ["ts"], "close", "b")
    got = {x.ts.day: (x.f, x.b) for x in ff.collect()}
    assert got[1] == (None, 0.0) and got[4] == (5.0, 10.0)


def test_rolling_zscore_needs_ten_values_and_spread(spark):
    rows = [("A", d(i), 1.0) for i in range(1, 12)] + [("A", d(12), 5.0)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, close double")
    out = {x.ts.day: x for x in B.rolling_zscore(df, ["symbol"], "ts", "close", 50, 10).collect()}
    assert out[9].z is None and out[11].z is None
    assert out[12].z == pytest.approx((5 - 16 / 12) / ((sum((v - 16 / 12) ** 2 for v in [1.0] * 11 + [5.0]) / 12) ** 0.5))


def test_latest_revision_keeps_newest_load(spark):
    rows = [(1, " abc ", d(2), 1.0, d(3)), (2, "ABC", d(2), 2.0, d(9)), (3, "ABC", d(2), 3.0, d(9)), (3, "ABC", d(2), 3.0, d(9))]
    df = spark.createDataFrame(rows, "bar_id long, symbol string, ts timestamp, close double, loaded_at timestamp")
    out = B.latest_bars(df).collect()
    assert len(out) == 1 and out[0].symbol == "ABC" and out[0].bar_id == 3


def test_quote_time_forms(spark):
    # Made-up vendor time strings for the test, including broken ones.
    texts = ["2024-03-01T10:00:00Z", "2024-03-01T10:00:00+02:00", "2024-03-01 10:00:00", "2024-03-01",
             "n/a", "", "null", "2023-02-30", "2024-13-01T00:00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "q string").select("q", parse_quote_time("q").alias("ts"))
    got = {r.q: r.ts for r in df.collect()}
    assert got["2024-03-01T10:00:00Z"] == dt.datetime(2024, 3, 1, 10)
    assert got["2024-03-01T10:00:00+02:00"] == dt.datetime(2024, 3, 1, 8)
    assert got["2024-03-01 10:00:00"] == dt.datetime(2024, 3, 1, 10)
    assert got["2024-03-01"] == dt.datetime(2024, 3, 1)
    assert all(got[t] is None for t in ["n/a", "", "null", "2023-02-30", "2024-13-01T00:00:00Z"])


def test_option_type_labels(spark):
    df = spark.createDataFrame([(x,) for x in ["C", "call", "CALL", "Put", "p", "x", " C"]], "t string")
    got = [r[0] for r in df.select(normalize_option_type("t")).collect()]
    assert got == ["C", "C", "C", "P", "P", "x", " C"]


def test_term_structure_known_answer(spark):
    pts = [(O.F.lit((d_ / 365.25) ** 0.5), O.F.lit(v)) for d_, v in [(7, 0.27991), (30, 0.246094), (90, 0.245532857143)]]
    lvl, slope, curv = O.quadratic_through(pts)
    r = spark.range(1).select(lvl.alias("a"), slope.alias("b"), curv.alias("c")).collect()[0]
    assert r.a == pytest.approx(0.336509960, abs=1e-8)
    assert r.b == pytest.approx(-0.496087137, abs=1e-8)
    assert r.c == pytest.approx(0.630167281, abs=1e-8)
    two = O.quadratic_through([pts[0], (pts[1][0], F.lit(None).cast("double")), pts[2]])
    r2 = spark.range(1).select(*[c.alias(n) for c, n in zip(two, "abc")]).collect()[0]
    assert r2.c is None and r2.b == pytest.approx((0.245532857143 - 0.27991) / ((90 / 365.25) ** 0.5 - (7 / 365.25) ** 0.5))


def test_nearest_by_delta_ties_prefer_tight_spread(spark):
    rows = [("U", dt.date(2024, 2, 1), "C", 100.0, 0.60, 1.0, 1.2), ("U", dt.date(2024, 2, 1), "C", 105.0, 0.40, 1.0, 1.1),
            ("U", dt.date(2024, 2, 1), "C", 110.0, 0.40, None, 1.0), ("U", dt.date(2024, 2, 1), "C", 120.0, None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "underlying string, expiration date, option_type string, strike double, delta double, bid double, ask double")
    out = {r.target_delta: r for r in O.nearest_by_delta(df).collect()}
    assert out[0.5].strike == 105.0
    assert set(out) == {0.1, 0.25, 0.5}
