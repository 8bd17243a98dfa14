"""Named jobs over a data folder: each takes ``(spark, base)`` where ``base`` holds the lake's
parquet tables, and returns the job's result as a lazy DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import clean_symbol, normalize_option_type
from marketlake.operators import bars as B
from marketlake.operators import fx as X
from marketlake.operators import options as O
from marketlake.session import ensure_utc, materialize
from marketlake.sources.tables import Lake

ASOF = dt.datetime(2024, 12, 20, 21, 0, 0, tzinfo=dt.timezone.utc)
ALLOWED_PAIRS = ("EURUSD", "USDJPY", "GBPUSD")


def _lake(spark: SparkSession, base: str) -> Lake:
    ensure_utc(spark)
    return Lake(spark, base)


# ---------------------------------------------------------------- equity bars

def clean_bars(spark, base) -> DataFrame:
    return B.latest_bars(_lake(spark, base).bars)


def simple_returns(spark, base) -> DataFrame:
    b = clean_bars(spark, base)
    return B.simple_return(b, ["symbol"], "ts", "close").select("symbol", "ts", "ret")


def log_returns(spark, base) -> DataFrame:
    b = clean_bars(spark, base)
    return B.log_return(b, ["symbol"], "ts", "close").select("symbol", "ts", "log_ret")


def zscore_outliers(spark, base) -> DataFrame:
    b = B.rolling_zscore(clean_bars(spark, base), ["symbol"], "ts", "close", 50, 10)
    return b.select("symbol", "ts", "close", "z", B.flag_outliers(F.col("z")).alias("outlier"))


def resample_weekly(spark, base) -> DataFrame:
    return B.resample_ohlcv(clean_bars(spark, base))


def interpolate_gaps(spark, base) -> DataFrame:
    b = clean_bars(spark, base).select("symbol", "ts", "close")
    b = B.interpolate(b, ["symbol"], "ts", ["close"], "time", max_gap="5 days", suffix="_time")
    b = B.interpolate(b, ["symbol"], "ts", ["close"], "linear", max_gap="5 days", suffix="_linear")
    return b.select("symbol", "ts", "close", "close_time", "close_linear")


def validate_bars(spark, base) -> DataFrame:
    return B.validate_bars(_lake(spark, base).bars)


def fill_panel(spark, base) -> DataFrame:
    from marketlake.operators.dependence import filled_closes
    return filled_closes(clean_bars(spark, base))


def drop_incomplete(spark, base) -> DataFrame:
    from marketlake.operators.dependence import complete_dates
    return complete_dates(clean_bars(spark, base))


def price_history(spark, base, start="2020-01-01", end="2024-01-01") -> DataFrame:
    from marketlake.operators.forecast import price_history as ph
    return ph(clean_bars(spark, base), start, end)


def take_latest_n(spark, base) -> DataFrame:
    from marketlake.operators.forecast import latest_prices
    return latest_prices(clean_bars(spark, base), 60)


# ---------------------------------------------------------------- FX

def fx_time_parse(spark, base) -> DataFrame:
    t = X.parse_ticks(_lake(spark, base).fx_ticks)
    return t.select("tick_id", "pair", "ts", "bid", "ask", "mid", "source")


def pair_filter(spark, base) -> DataFrame:
    return X.pair_filter(_lake(spark, base).fx_ticks, ALLOWED_PAIRS).select("tick_id", "pair")


def resample_last(spark, base) -> DataFrame:
    t = X.parse_ticks(_lake(spark, base).fx_ticks)
    return X.resample_last(t, ["pair"], "ts", ["bid", "ask", "mid"], "day")


def fx_clean(spark, base) -> DataFrame:
    return X.clean_fx(_lake(spark, base).fx_ticks, (), "hour")


def fx_returns(spark, base) -> DataFrame:
    return X.daily_log_returns(_lake(spark, base).fx_ticks)


def momentum(spark, base) -> DataFrame:
    return X.momentum(fx_returns(spark, base))


def realized_vol(spark, base) -> DataFrame:
    return X.realized_vol(fx_returns(spark, base))


def sigmoid_regime(spark, base) -> DataFrame:
    return X.sigmoid_regime(fx_returns(spark, base))


def fx_carry(spark, base) -> DataFrame:
    lake = _lake(spark, base)
    return X.fx_carry(lake.fx_ticks, lake.macro_series)


def rate_change_zscore(spark, base) -> DataFrame:
    return X.rate_change_zscore(_lake(spark, base).macro_series)


# ---------------------------------------------------------------- side series


# ---------------------------------------------------------------- options

def _quotes(spark, base) -> DataFrame:
    return _lake(spark, base).option_quotes


def mid_price(spark, base) -> DataFrame:
    return X.with_mid(_quotes(spark, base)).select("quote_id", "bid", "ask", "mid")


def option_type_normalize(spark, base) -> DataFrame:
    return O.option_type_counts(_quotes(spark, base))


def term_buckets(spark, base) -> DataFrame:
    return O.term_buckets(_quotes(spark, base)).select("quote_id", "underlying", "expiration", "days_to_exp", "bucket")


def snapshot_asof(spark, base) -> DataFrame:
    s = O.snapshot_asof(_quotes(spark, base), F.lit(ASOF).cast("timestamp"))
    return s.select("underlying", "expiration", "strike", "option_type", "quote_id", "quote_ts", "bid", "ask",
                    "delta", "implied_volatility")


def scope_by_expiry(spark, base) -> DataFrame:
    asof = F.lit(ASOF).cast("timestamp")
    q = _quotes(spark, base).filter(F.col("quote_ts") <= asof)
    e = q.select("underlying", "expiration").distinct().withColumn("dte", O.days_until("expiration", asof))
    return O.scope_by_expiry(e).select("underlying", "expiration", "dte", "targets")


def nearest_by_delta(spark, base) -> DataFrame:
    q = _quotes(spark, base).withColumn("option_type", normalize_option_type("option_type"))
    latest = O.top1(q, list(O.CONTRACT), F.struct("quote_ts", "quote_id"), largest=True)
    picks = O.nearest_by_delta(latest.filter(F.col("option_type").isin("C", "P")))
    return picks.select("underlying", "expiration", "option_type", "target_delta", "strike", "delta",
                        "delta_dist", "spread")


def option_select(spark, base) -> DataFrame:
    return O.select_options(_quotes(spark, base))


def union_picks(spark, base) -> DataFrame:
    """Selections of each tenor target stacked with ``unionByName``; a contract chosen for two
    targets appears twice."""
    return O.union_picks(_quotes(spark, base))


def _live(spark, base) -> DataFrame:
    """Live quotes with their copies, which each job removes where they count."""
    return O.term_buckets(_quotes(spark, base))


def atm_select(spark, base) -> DataFrame:
    return O.atm_rows(_live(spark, base).select(*O.ATM_COLUMNS))


def iv_term_structure(spark, base) -> DataFrame:
    live = _live(spark, base).select("underlying", "expiration", "quote_id", "strike", "delta", "implied_volatility", "bucket")
    return O.iv_term_structure(live, O.atm_rows(live))


def chain_flow_totals(spark, base) -> DataFrame:
    return O.chain_flow_totals(O.distinct_quotes(_live(spark, base)))


def option_features(spark, base) -> DataFrame:
    return O.option_features(_quotes(spark, base))


def call_put_flow(spark, base) -> DataFrame:
    return O.call_put_flow(_lake(spark, base).option_flow)


def validate_chain(spark, base) -> DataFrame:
    return O.validate_chain(_quotes(spark, base))


def symbols_of_bars(spark, base) -> DataFrame:
    return _lake(spark, base).bars.select(clean_symbol("symbol").alias("symbol")).distinct()


# ---------------------------------------------------------------- dependence

def _sectors(lake: Lake) -> DataFrame:
    from marketlake.operators.dependence import sectors
    return sectors(lake.sector_map)


def _panel_returns(lake: Lake) -> DataFrame:
    from marketlake.operators.dependence import panel_returns
    return panel_returns(B.latest_bars(lake.bars))


def _complete_returns(lake: Lake) -> DataFrame:
    from marketlake.operators.dependence import on_complete_dates
    return on_complete_dates(_panel_returns(lake))


def basket_return(spark, base) -> DataFrame:
    from marketlake.operators.dependence import basket_return as br
    lake = _lake(spark, base)
    r = B.simple_return(B.latest_bars(lake.bars), ["symbol"], "ts", "close")
    return br(r, _sectors(lake))


def corr_matrix(spark, base) -> DataFrame:
    from marketlake.operators.dependence import corr_matrix as cm
    lake = _lake(spark, base)
    return cm(_panel_returns(lake), _sectors(lake))


def corr_distance(spark, base) -> DataFrame:
    from marketlake.operators.dependence import corr_distance as cd
    m = corr_matrix(spark, base)
    return m.select("sector", "a", "b", cd(F.col("corr")).alias("distance"))


def corr_to_benchmark(spark, base) -> DataFrame:
    from marketlake.operators.dependence import corr_to_benchmark as cb
    return cb(_panel_returns(_lake(spark, base)))


def rolling_corr_matrix(spark, base) -> DataFrame:
    from marketlake.operators.dependence import rolling_corr_matrix as rc
    lake = _lake(spark, base)
    return rc(_panel_returns(lake), _sectors(lake))


def avg_pairwise_corr(spark, base) -> DataFrame:
    from marketlake.operators.dependence import avg_pairwise_corr as ap
    lake = _lake(spark, base)
    return ap(_panel_returns(lake), _sectors(lake))


def gaussian_scores(spark, base) -> DataFrame:
    from marketlake.operators.dependence import gaussian_scores as gs
    return gs(_complete_returns(_lake(spark, base))).select("symbol", "ts", "u", "score")


def copula_corr(spark, base) -> DataFrame:
    from marketlake.operators.dependence import score_corr
    return score_corr(gaussian_scores(spark, base))


def tail_indicator_corr(spark, base) -> DataFrame:
    from marketlake.operators.dependence import tail_indicator_corr as tc
    return tc(gaussian_scores(spark, base))


def _fx_complete_scores(spark, base) -> DataFrame:
    from marketlake.operators.dependence import gaussian_scores as gs
    from marketlake.operators.dependence import on_complete_dates
    r = on_complete_dates(fx_returns(spark, base), "pair", "log_ret")
    return gs(r, "pair", "log_ret", offset=0.0)


def joint_tail_corr(spark, base) -> DataFrame:
    from marketlake.operators.dependence import joint_tail_corr as jt
    return jt(_fx_complete_scores(spark, base))


# ---------------------------------------------------------------- risk


def iv_rank_history(spark, base) -> DataFrame:
    return O.iv_rank_history(_lake(spark, base).option_quotes)


def risk_return_screen(spark, base) -> DataFrame:
    from marketlake.operators.universe import risk_return_screen as screen
    lake = _lake(spark, base)
    return screen(lake.bars, lake.listings, lake.sector_map)


# ---------------------------------------------------------------- fitted regimes and volatility

def _basket(spark, base) -> DataFrame:
    return basket_return(spark, base)


# ---------------------------------------------------------------- forecasting

def _prices(spark, base) -> DataFrame:
    from marketlake.operators.forecast import price_history as ph
    return ph(clean_bars(spark, base))


def minmax_scale(spark, base) -> DataFrame:
    from marketlake.operators.forecast import minmax_scale as mm
    return mm(_prices(spark, base)).select("symbol", "ts", "price", "scaled", "lo", "hi")


def lag_windows(spark, base) -> DataFrame:
    from marketlake.operators.forecast import lag_windows as lw
    from marketlake.operators.forecast import minmax_scale as mm
    return lw(mm(_prices(spark, base)), "scaled")


def chrono_split(spark, base) -> DataFrame:
    from marketlake.operators.forecast import chrono_split as cs
    return cs(lag_windows(spark, base)).select("symbol", "ts", "split")


def forecast_train(spark, base) -> DataFrame:
    from marketlake.operators.forecast import chrono_split as cs
    from marketlake.operators.forecast import train_models
    return train_models(cs(lag_windows(spark, base)))


def forecast_loss(spark, base) -> DataFrame:
    from marketlake.operators.forecast import forecast_loss as fl
    lake = _lake(spark, base)
    return fl(lake.model_registry, _prices(spark, base))


def forecast_score(spark, base) -> DataFrame:
    from marketlake.operators.forecast import forecast_score as fs
    return fs(_lake(spark, base).model_registry, clean_bars(spark, base))


def forecast_pick(spark, base) -> DataFrame:
    from marketlake.operators.forecast import forecast_pick as fp
    return fp(_lake(spark, base).model_registry, clean_bars(spark, base))


def latest_model(spark, base) -> DataFrame:
    from marketlake.operators.forecast import latest_model as lm
    lake = _lake(spark, base)
    syms = lake.listings.select(clean_symbol("symbol").alias("symbol"))
    return lm(lake.model_registry, syms)


def modelled_symbols(spark, base) -> DataFrame:
    from marketlake.operators.forecast import modelled_symbols as ms
    return ms(_lake(spark, base).model_registry)


# ---------------------------------------------------------------- universe

def listing_clean(spark, base) -> DataFrame:
    from marketlake.operators.universe import listing_clean as lc
    return lc(_lake(spark, base).listings, "Active")


def exchange_filter(spark, base) -> DataFrame:
    from marketlake.operators.universe import exchange_filter as ef
    return ef(_lake(spark, base).listings, "nyse").select("listing_id", "exchange")


def listing_search(spark, base) -> DataFrame:
    from marketlake.operators.universe import listing_search as ls
    return ls(_lake(spark, base).listings, "vale").select("listing_id", "symbol", "name")


def sector_universe(spark, base) -> DataFrame:
    from marketlake.operators.universe import sector_universe as su
    lake = _lake(spark, base)
    return su(lake.listings, lake.sector_map, "technology").select("listing_id", "symbol")


def name_lookup(spark, base) -> DataFrame:
    from marketlake.operators.universe import name_lookup as nl
    lake = _lake(spark, base)
    return nl(symbols_of_bars(spark, base), lake.listings)


def universe_screen(spark, base) -> DataFrame:
    from marketlake.operators.universe import universe_screen as us
    lake = _lake(spark, base)
    return us(lake.listings, lake.sector_map, "NYSE", "Technology", "Active")


# ---------------------------------------------------------------- vendor payloads


def csv_scan(spark, base) -> DataFrame:
    """The listing files among the vendor's CSV responses, each read by its own header."""
    from marketlake.sources.csv import csv_bodies
    files = _lake(spark, base).vendor_payloads.filter("kind = 'listing_csv' and body is not null")
    return csv_bodies(files, "payload_id", "body", profile="listing", symbol_from_file=False)


def resolve_columns(spark, base) -> DataFrame:
    """The option chain read through the option-feature column roles (canonical names or vendor
    aliases, matched ignoring case)."""
    from marketlake.sources.csv import apply_profile
    return apply_profile(_quotes(spark, base), "option_features")


def cross_asset_corr(spark, base) -> DataFrame:
    from marketlake.plans.pipelines import cross_asset_corr as xa
    lake = _lake(spark, base)
    return xa(fx_returns(spark, base), lake.macro_series)


def pca_features(spark, base) -> DataFrame:
    from marketlake.plans.pipelines import fx_feature_block, pca_features as pf
    lake = _lake(spark, base)
    return pf(fx_feature_block(fx_returns(spark, base), lake.fx_ticks, lake.macro_series))


# ---------------------------------------------------------------- research tables and portfolios

def monthly_research_panel(spark, base) -> DataFrame:
    """Monthly bars with the macro state known at each month's end."""
    from marketlake.operators.monthly import research_panel
    lake = _lake(spark, base)
    return research_panel(B.latest_bars(lake.bars), lake.macro_series)


def forecast_walk_forward(spark, base) -> DataFrame:
    """Yearly errors of the price forecast, fitted on earlier years only."""
    from marketlake.operators.walk_forward import walk_forward
    return walk_forward(_prices(spark, base))


def min_variance_portfolio(spark, base) -> DataFrame:
    """The long-only portfolio of least variance in every sector."""
    from marketlake.operators.portfolio import min_variance
    lake = _lake(spark, base)
    members = lake.sector_map.filter("sector is not null").select(clean_symbol("symbol").alias("symbol"), F.lower(F.trim("sector")).alias("sector")).distinct()
    sigma = simple_returns(spark, base).groupBy("symbol").agg(F.stddev_samp("ret").alias("sigma"))
    return min_variance(_panel_returns(lake), sigma, members)


def bars_in_usd(spark, base) -> DataFrame:
    """Every bar's prices in dollars at the exchange rate known at its time."""
    from marketlake.operators.currency import bars_in_usd as in_usd
    lake = _lake(spark, base)
    return in_usd(B.latest_bars(lake.bars), lake.fx_ticks)


def vendor_series_check(spark, base) -> DataFrame:
    """How far the vendor's weekly and monthly series are from the stored daily bars."""
    from marketlake.operators.vendor_check import check_series
    lake = _lake(spark, base)
    return check_series(B.latest_bars(lake.bars), lake.vendor_payloads)
