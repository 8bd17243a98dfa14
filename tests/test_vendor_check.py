"""Vendor series against daily bars. All payloads are made up for the test."""

import datetime as dt
import json

import pytest

from marketlake.operators.vendor_check import check_series


def _body(key, rows):
    names = ["1. open", "2. high", "3. low", "4. close", "5. volume"]
    return json.dumps({key: {day: dict(zip(names, map(str, values))) for day, values in rows.items()}})


def test_periods_are_compared_up_to_the_vendor_date(spark):
    day = lambda d: dt.datetime(2024, 3, d, 20)
    bars = spark.createDataFrame([
        ("A", day(4), None, 12.0, 9.0, 11.0, 100), ("A", day(5), 10.0, 13.0, 8.0, 12.0, 50), ("A", day(7), 11.0, 99.0, 1.0, None, None), ("A", day(11), 5.0, 5.0, 5.0, 5.0, 5)],
        "symbol string, ts timestamp, open double, high double, low double, close double, volume long")
    weekly, monthly = "Weekly Time Series", "Monthly Time Series"
    payloads = spark.createDataFrame([
        (1, " a", "series_weekly", day(20), _body(weekly, {"2024-03-06": (1, 1, 1, 1, 1), "2024-03-10": (10, 99, 1, 24, 0), "total": (1, 1, 1, 1, 1)})),
        (2, "A", "series_weekly", day(21), _body(weekly, {"2024-03-06": (10, 13, 8, 12.001, 150), "2024-03-01": (1, 1, 1, 1, 1)})),
        (3, "A", "series_monthly", day(21), _body(monthly, {"2024-03-31": (10, 99, 1, 5, 155)}))],
        "payload_id long, symbol string, kind string, requested_at timestamp, body string")
    got = {(r.interval, r.ts.day): r for r in check_series(bars, payloads.union(payloads)).collect()}
    assert {k: (r.n_bars, r.status) for k, r in got.items()} == {
        ("weekly", 6): (2, "match"), ("weekly", 10): (3, "differs"), ("weekly", 1): (0, "missing"), ("monthly", 31): (4, "match")}
    assert got["weekly", 10].close_diff == pytest.approx(-0.5) and got["weekly", 10].volume_diff is None
