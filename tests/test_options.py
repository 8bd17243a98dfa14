"""At-the-money rows and option features: copies, missing values, and what their plans shuffle."""

import datetime as dt
import re

import pytest

from marketlake.operators import options as O
from marketlake.plans import queries as Q

QUOTES = ("quote_id bigint, quote_ts timestamp, underlying string, expiration date, strike double, bid double, volume bigint, "
          "open_interest bigint, implied_volatility double, delta double, gamma double, vega double, theta double, rho double")
NEAR, FAR, PAST = dt.date(2024, 1, 12), dt.date(2024, 3, 1), dt.date(2024, 1, 2)


@pytest.fixture(scope="module")
def quotes(spark):
    def quote(i, underlying, expiration, strike, delta, volume, vol=0.2):
        return (i, dt.datetime(2024, 1, 5, 12), underlying, expiration, strike, 1.0, volume, 1, vol, delta, *[None] * 4)

    rows = [quote(1, "A", NEAR, 90.0, 0.9, 5), quote(2, "A", NEAR, 100.0, -0.45, None), quote(3, "A", NEAR, 105.0, 0.55, 7, 0.3),
            quote(4, "A", NEAR, 100.0, None, 1), quote(5, "A", PAST, 100.0, 0.5, 100),
            quote(6, "B", FAR, 10.0, None, 1), quote(7, "B", FAR, 20.0, None, 2, 0.4), quote(8, "B", FAR, 20.0, None, 3), quote(9, "B", FAR, 90.0, None, 4),
            quote(10, None, NEAR, 50.0, 0.1, 1), quote(11, None, FAR, 50.0, None, 1)]
    copies = [rows[0]] * 3 + [rows[8]] * 6  # would move B's median strike to 90
    return spark.createDataFrame(rows + copies, QUOTES).repartition(3)


def dealt_by_quote_id(df):
    """The columns that go along in every shuffle of the plan of ``df`` that deals rows out by quote id."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [set(re.findall(r"partial_first\((\w+)#", x)) for x in re.findall(r"Exchange hashpartitioning\(quote_id#.*\n(.*)", plan)]


def test_at_the_money_rows_count_copies_once(quotes):
    got = {(r.underlying, r.expiration): (r.quote_id, r.volume_sum) for r in O.atm_rows(O.term_buckets(quotes), totals=["volume"]).collect()}
    assert got.pop((None, NEAR))[0] == 10, "a NULL underlying keeps a row with a delta"
    assert got == {("A", NEAR): (2, 13), ("B", FAR): (7, 10)}


def test_option_features_shuffle_only_counted_columns_of_every_quote(quotes, monkeypatch):
    plans = []
    monkeypatch.setattr(O, "materialize", lambda df: plans.append(df) or df)
    got = {r.underlying: (r.iv_atm_1w, r.iv_atm_3m, r.iv_atm_1m, r.volume_sum) for r in O.option_features(quotes).collect()}
    assert got == {"A": (0.2, None, None, 13), "B": (None, None, 0.4, 10), None: (None, None, None, None)}
    assert dealt_by_quote_id(plans[0]) == [{"underlying", "expiration", "_strike", "volume", "open_interest"}]


def test_at_the_money_quotes_are_picked_before_the_shuffle(spark, quotes, tmp_path):
    quotes.write.parquet(str(tmp_path / "option_quotes.parquet"))
    found = Q.atm_select(spark, str(tmp_path))
    assert dealt_by_quote_id(found) == [{"underlying", "expiration", "_strike"}], "only what a median strike needs"
    got = {(r.underlying, r.expiration): (r.quote_id, r.strike, r.delta) for r in found.collect()}
    assert got == {("A", NEAR): (2, 100.0, -0.45), ("B", FAR): (7, 20.0, None), (None, NEAR): (10, 50.0, 0.1)}
    assert {r.underlying: r.volume_sum for r in Q.chain_flow_totals(spark, str(tmp_path)).collect()} == {"A": 13, "B": 10, None: 2}


def test_term_structure_carries_only_what_it_needs(spark, quotes, tmp_path):
    quotes.write.parquet(str(tmp_path / "option_quotes.parquet"))
    found = Q.iv_term_structure(spark, str(tmp_path))
    assert dealt_by_quote_id(found) == [{"underlying", "expiration", "_strike"}]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not {"bid", "volume", "gamma", "rho"} & set(re.findall(r"(\w+)#", plan)), "no other column is read"
    got = {r.underlying: (r.iv_1w, r.iv_1m, r.iv_3m, r.iv_level) for r in found.collect()}
    assert got == {"A": (0.2, None, None, None), "B": (None, 0.4, None, None), None: (None, None, None, None)}
