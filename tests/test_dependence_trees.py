"""Return trees and component scores on small hand-made returns."""

import datetime as dt
import itertools

import numpy as np
import pytest
from marketlake.operators import dependence as D

DAYS = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)]


def test_dates_with_any_close(spark):
    df = spark.createDataFrame([("A", DAYS[0], 1.0), ("B", DAYS[0], 2.0), ("A", DAYS[1], 1.0), ("B", DAYS[1], None), ("A", DAYS[2], None)],
                               "symbol string, ts timestamp, close double")
    assert {r.ts: r.n_symbols for r in D.complete_dates(df).collect()} == {DAYS[0]: 2}
    assert {r.ts: r.n_symbols for r in D.complete_dates(df, every=False).collect()} == {DAYS[0]: 2, DAYS[1]: 1}
