"""Prices in dollars on hand-made bars and quotes."""

import datetime as dt

import pytest

from marketlake.operators.currency import bars_in_usd


def test_bars_take_the_latest_earlier_rate_in_either_direction(spark):
    day = lambda d: dt.datetime(2024, 3, d, 20)
    bars = spark.createDataFrame(
        [("A", day(1), " cad", 10.0), ("A", day(4), "CAD", 10.0), ("B", day(4), "USD", 7.0), ("C", day(4), None, 5.0), ("D", day(4), "GBP", None), ("E", day(4), "JPY", 9.0)],
        "symbol string, ts timestamp, currency string, open double").selectExpr(
        "*", "open high", "open low", "open close", "open adjusted_close", "1L volume")
    ticks = spark.createDataFrame([
        (1, "usd/cad", "2024-01-05", None, 1.0, 1.5), (2, "CADUSD", "2024-03-04T20:00:00Z", 0.5, None, None), (3, "USDCAD", "2024-03-04T20:00:00Z", 4.0, None, None),
        (4, "CADUSD", "2024-03-04T20:00:01Z", 9.0, None, None), (5, "GBPUSD", "2024-02-01", 1.3, None, None), (6, "USDJPY", "2024-03-01", 0.0, None, None),
        (7, "JPYUSDX", "2024-03-01", 1.0, None, None)], "tick_id long, pair string, quote_time string, mid double, bid double, ask double")
    got = {(r.symbol, r.ts.day): (r.usd_rate, r.rate_ts, r.close, r.volume) for r in bars_in_usd(bars, ticks.union(ticks)).collect()}
    assert got == {("A", 1): (pytest.approx(0.8), dt.datetime(2024, 1, 5), pytest.approx(8.0), 1), ("A", 4): (0.25, day(4), 2.5, 1), ("B", 4): (1.0, None, 7.0, 1),
                   ("C", 4): (None, None, None, 1), ("D", 4): (1.3, dt.datetime(2024, 2, 1), None, 1), ("E", 4): (None, None, None, 1)}
