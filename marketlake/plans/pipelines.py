"""End-to-end jobs: clean equity bars and FX ticks, select options, build option, equity and FX
feature sets, land vendor payloads, keep upserted tables current, export per-symbol CSV, and run
the forecast cycle.

Each job reads tables from a data folder, writes its outputs under the shared folder named by
``spark.checkpoint.dir`` or a given one, and returns its main table as a DataFrame. Jobs that keep a table
over runs have one folder per data folder; the others take a fresh one for each call.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import finite, parse_quote_time
from marketlake.operators import bars as B
from marketlake.operators import dependence as D
from marketlake.operators import fx as X
from marketlake.operators import macro as M
from marketlake.operators import options as O
from marketlake.operators import regimes as R
from marketlake.operators import risk as K
from marketlake.operators.components import panel_components
from marketlake.operators.panel import densify
from marketlake.session import ensure_utc, job_dir, materialize, new_run_dir
from marketlake.sources.tables import Lake

EQUITY_REQUIRED = ("symbol", "ts", "open", "high", "low", "close", "volume")
CHAIN_REQUIRED = ("underlying", "expiration", "strike", "option_type", "currency", "delta", "bid", "ask")
CLEAN_BAR_COLUMNS = ("symbol", "ts", "open", "high", "low", "close", "adjusted_close", "volume", "close_z",
                     "outlier_z", "ret", "outlier_iforest")


def _lake(spark: SparkSession, base: str) -> Lake:
    ensure_utc(spark)
    return Lake(spark, base)


# ---------------------------------------------------------------- equity cleaning

def clean_equity(raw: DataFrame) -> DataFrame:
    """Latest revision per (symbol, ts), interior price gaps filled linearly in time, rolling close
    z-score and flag, simple return and isolation-forest flag per symbol."""
    b = B.latest_bars(raw)
    b = B.interpolate(b, ["symbol"], "ts", list(B.BAR_PRICES), "time")
    b = B.rolling_zscore(b, ["symbol"], "ts", "close", 50, 10, out="close_z")
    b = b.withColumn("outlier_z", B.flag_outliers(F.col("close_z")))
    b = B.simple_return(b, ["symbol"], "ts", "close", pad=False)
    flags = R.isolation_outliers(b).select("symbol", "ts", "outlier_iforest")
    return b.join(flags, ["symbol", "ts"], "left").withColumn(
        "outlier_iforest", F.coalesce("outlier_iforest", F.lit(False))).select(*CLEAN_BAR_COLUMNS)


def equity_clean(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validation report and clean bar table, written under ``out`` (replaced on rerun): the table
    partitioned by symbol. Returns the written clean table."""
    raw = _lake(spark, base).bars
    out = out or job_dir(spark, "equity_clean", base)
    B.validation_summary(raw, EQUITY_REQUIRED, "ts", ["symbol"], "bar_id").write.mode("overwrite").parquet(f"{out}/report")
    clean_equity(raw).repartition("symbol").write.mode("overwrite").partitionBy("symbol").parquet(f"{out}/bars")
    return spark.read.parquet(f"{out}/bars").select(*CLEAN_BAR_COLUMNS)


# ---------------------------------------------------------------- FX cleaning

def fx_clean(spark: SparkSession, base: str, out: str | None = None, allowed_pairs=(), freq: str = "hour") -> DataFrame:
    """Parse, filter, resample and fill FX ticks; reports the number of dropped unparsable times and
    writes the clean table partitioned by pair."""
    ticks = _lake(spark, base).fx_ticks
    out = out or new_run_dir(spark, "fx_clean")
    parsed = ticks.withColumn("_ok", F.col("tick_id").isNotNull() & parse_quote_time("quote_time").isNotNull())
    parsed.agg(F.count("*").alias("rows"), F.count_if(~F.col("_ok")).alias("dropped_unparsable")) \
        .write.mode("overwrite").parquet(f"{out}/report")
    X.clean_fx(ticks, allowed_pairs, freq).write.mode("overwrite").partitionBy("pair").parquet(f"{out}/fx")
    return spark.read.parquet(f"{out}/fx").select("pair", "ts", "bid", "ask", "mid")


# ---------------------------------------------------------------- option selection and features

def option_select(spark: SparkSession, base: str, out: str | None = None, asof=None) -> DataFrame:
    """Chain validation report, then the delta selection written sorted by underlying, expiry, type,
    target delta and strike."""
    q = _lake(spark, base).option_quotes
    out = out or new_run_dir(spark, "option_select")
    B.validation_summary(q, CHAIN_REQUIRED, "quote_ts", ["underlying"], "quote_id") \
        .write.mode("overwrite").parquet(f"{out}/report")
    order = ["underlying", "expiration", "option_type", "target_delta", "strike"]
    sel = O.select_options(q, asof)
    sel.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(f"{out}/selection")
    return spark.read.parquet(f"{out}/selection")


def option_features(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per-underlying features, with principal-component loadings and a feature-correlation tree
    over underlyings as side outputs."""
    q = _lake(spark, base).option_quotes
    out = out or new_run_dir(spark, "option_features")
    feats = O.option_features(q)
    feats.write.mode("overwrite").parquet(f"{out}/features")
    stored = spark.read.parquet(f"{out}/features")
    K.pca_cross_section(stored, "underlying", O.FEATURE_COLUMNS).write.mode("overwrite").parquet(f"{out}/pca_loadings")
    K.feature_tree(stored, "underlying", O.FEATURE_COLUMNS, scores=True).write.mode("overwrite").parquet(f"{out}/tree")
    return stored


# ---------------------------------------------------------------- feature runs

def _long(df: DataFrame, key: str | None, cols, block: str) -> DataFrame:
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    stack = ", ".join(f"'{c}', CAST({c} AS DOUBLE)" for c in cols)
    return df.select(F.lit(block).alias("block"), k.alias("key"), F.col("ts").cast("timestamp").alias("ts"),
                     F.expr(f"stack({len(cols)}, {stack}) AS (feature, value)"))


def equity_features(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The equity feature and risk run over one universe. Time features (benchmark correlation,
    average pairwise correlation per sector, volatility and return regimes, PCA scores, macro factors,
    ETF-flow averages and option call/put flow) are returned as one long table ``(block, key, ts, feature, value)``;
    PCA loadings, DCC correlations, copula and tail correlations and the spanning tree with its
    centrality are written under ``out``."""
    lake = _lake(spark, base)
    out = out or new_run_dir(spark, "equity_features")
    bars = B.latest_bars(lake.bars)
    rets = D.panel_returns(bars)
    rets.write.mode("overwrite").parquet(f"{out}/returns")
    rets = spark.read.parquet(f"{out}/returns")
    sec = D.sectors(lake.sector_map)
    simple = B.simple_return(bars, ["symbol"], "ts", "close")
    basket = D.basket_return(simple, sec)
    hmm = R.hmm_regime(basket.withColumn("abs_ret", F.abs("basket_ret")), "sector", "abs_ret")
    # Complete-date returns feed PCA, EWMA, DCC and the normal scores, and the scores feed both
    # copula outputs: each is written once under the run folder and read back by its consumers.
    D.on_complete_dates(rets).write.mode("overwrite").parquet(f"{out}/complete_returns")
    complete = spark.read.parquet(f"{out}/complete_returns")
    K.pca_returns(complete).write.mode("overwrite").parquet(f"{out}/pca")
    pca = K.pca_return_scores(complete, spark.read.parquet(f"{out}/pca"))
    blocks = [
        _long(D.corr_to_benchmark(rets), "symbol", ["corr_bench_60"], "benchmark_corr"),
        _long(D.avg_pairwise_corr(rets, sec), "sector", ["avg_corr"], "pairwise_corr"),
        _long(hmm, "sector", ["p0", "p1", "state"], "vol_regime"),
        _long(R.hmm_regime(basket, "sector", "basket_ret"), "sector", ["p0", "p1", "state"], "return_regime"),
        _long(pca.withColumn("key", F.concat(F.lit("pc"), F.col("pc").cast("string"))), "key", ["score"], "pca"),
        _long(M.macro_factors(lake.macro_series), None, ["term_spread", "fed_tone"], "macro"),
        _long(M.flow_moving_avg(lake.macro_series), "name", ["flow_ma5"], "etf_flow"),
        _long(O.call_put_flow(lake.option_flow).withColumnRenamed("trade_date", "ts"), None,
              ["call_notional", "put_notional", "imbalance"], "option_flow"),
    ]
    time_features = blocks[0]
    for b in blocks[1:]:
        time_features = time_features.unionByName(b)
    K.dcc_corr_cov(complete, K.ewma_vol(complete)).write.mode("overwrite").parquet(f"{out}/dcc")
    D.gaussian_scores(complete).write.mode("overwrite").parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    D.score_corr(scores).join(D.tail_indicator_corr(scores), ["a", "b"], "full") \
        .write.mode("overwrite").parquet(f"{out}/copula")
    dist = D.corr_matrix(rets, sec).select("sector", F.col("a").alias("u"), F.col("b").alias("v"),
                                           D.corr_distance(F.col("corr")).alias("distance"))
    tree = K.spanning_forest(dist.filter(F.col("distance").isNotNull()), "sector")
    tree.write.mode("overwrite").parquet(f"{out}/mst")
    K.degree_centrality(spark.read.parquet(f"{out}/mst"), D.sector_members(rets, sec)) \
        .write.mode("overwrite").parquet(f"{out}/centrality")
    time_features.write.mode("overwrite").partitionBy("block").parquet(f"{out}/time_features")
    return spark.read.parquet(f"{out}/time_features")


def fx_feature_block(returns: DataFrame, ticks: DataFrame, macro: DataFrame) -> DataFrame:
    """Per pair and day: momentum, realised volatility and carry, wide."""
    mom = X.momentum(returns)
    vol = X.realized_vol(returns)
    carry = X.fx_carry(ticks, macro).filter(F.col("pair").rlike("^[A-Z]{6}$"))
    return mom.join(vol, ["pair", "ts"], "full").join(carry, ["pair", "ts"], "left")


def pca_features(block: DataFrame, key: str = "pair", cols=("mom_5", "mom_21", "mom_63", "vol_21", "vol_63", "carry"),
                 max_k: int = 5) -> DataFrame:
    """Scores of the first principal components of the feature block, one column per (key, feature):
    infinities to NULL, all-NULL dates dropped, each column filled forward then backward and
    standardised, k = min(max_k, columns, max(1, floor(0.8 * dates))); scores rejoin every date
    (NULL where the date was dropped). Long output ``(ts, pc, score)``."""
    stack = ", ".join(f"'{c}', CAST({c} AS DOUBLE)" for c in cols)
    long = block.select("ts", F.col(key).alias("_k"), F.expr(f"stack({len(cols)}, {stack}) AS (feature, value)"))
    long = materialize(long.select("ts", F.concat_ws(":", "_k", "feature").alias("col"), finite("value").alias("value")))
    all_dates = long.select("ts").distinct()
    live = long.groupBy("ts").agg(F.count("value").alias("_n")).filter("_n > 0").select("ts")
    cols_live = long.groupBy("col").agg(F.count("value").alias("_n")).filter("_n > 0").select("col")
    x = densify(cols_live, live, "ts").join(long, ["col", "ts"], "left")
    x = B.forward_fill(x, ["col"], ["ts"], "value", "_f")
    x = B.backward_fill(x, ["col"], ["ts"], "_f", "value")
    st = x.groupBy("col").agg(F.avg("value").alias("_m"), F.stddev_pop("value").alias("_s"))
    z = materialize(x.join(st, "col").select("col", "ts", F.when(F.col("_s") > 0, (F.col("value") - F.col("_m")) / F.col("_s"))
                                             .otherwise(0.0).alias("z")))
    load = materialize(panel_components(z, "col", "z", lambda columns, dates: min(max_k, columns, max(1, dates * 4 // 5))))
    scores = (z.join(load.select(F.col("symbol").alias("col"), "pc", "loading"), "col")
              .groupBy("ts", "pc").agg(F.sum(F.col("z") * F.col("loading")).alias("score")))
    pcs = load.select("pc").distinct()
    return densify(pcs, all_dates, "ts").join(scores, ["ts", "pc"], "left").select("ts", "pc", "score")


def fx_features(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The FX feature run: the per-pair block (momentum, volatility, carry) returned as a long table
    ``(block, key, ts, feature, value)`` together with cross-asset correlation, macro, flows, PCA
    scores, the DCC-like correlation, regimes and policy-rate z-scores; joint-tail copula
    correlations and the spanning tree are written under ``out``."""
    lake = _lake(spark, base)
    out = out or new_run_dir(spark, "fx_features")
    rets = X.daily_log_returns(lake.fx_ticks)
    rets.write.mode("overwrite").parquet(f"{out}/returns")
    rets = spark.read.parquet(f"{out}/returns")
    # The per-pair block feeds both the long output and the PCA; it is written once and read back.
    fx_feature_block(rets, lake.fx_ticks, lake.macro_series).write.mode("overwrite").parquet(f"{out}/block")
    block = spark.read.parquet(f"{out}/block")
    xa = cross_asset_corr(rets, lake.macro_series)
    sig = X.sigmoid_regime(rets)
    regime = R.markov_switching(rets, sig)
    cal = rets.select(F.to_date("ts").alias("day"))
    etf = M.daily_values(lake.macro_series.filter(F.col("series") == "flow")).select("name", "day", "value")
    opt = (lake.option_flow.groupBy(F.to_date("trade_date").alias("day")).agg(F.sum("notional").alias("value"))
           .select(F.lit("option_notional").alias("name"), "day", "value"))
    flows = M.flow_rolling_sums(etf.unionByName(opt), cal)
    parts = [
        _long(block, "pair", ["mom_5", "mom_21", "mom_63", "vol_21", "vol_63", "carry"], "basic"),
        _long(xa.withColumn("key", F.concat_ws(":", "pair", "asset")), "key", ["corr_21", "corr_63"], "cross_asset"),
        _long(M.macro_factors(lake.macro_series), None, ["term_spread", "fed_tone"], "macro"),
        _long(M.risk_on_flag(lake.macro_series), None, ["risk_on_21", "risk_on_63"], "risk"),
        _long(flows, "name", ["sum_5", "sum_21"], "flows"),
        _long(pca_features(block).withColumn("key", F.concat(F.lit("pc"), F.col("pc").cast("string"))), "key",
              ["score"], "pca"),
        _long(K.dcc_proxy(rets).withColumn("key", F.concat_ws(":", "a", "b")), "key", ["corr"], "dcc"),
        _long(regime, "pair", ["prob"], "regime"),
        _long(R.hmm_pair_regime(rets), "pair", ["flag"], "pair_regime"),
        _long(X.rate_change_zscore(lake.macro_series), "currency", ["z"], "policy_rate"),
    ]
    feats = parts[0]
    for p in parts[1:]:
        feats = feats.unionByName(p)
    D.on_complete_dates(rets, "pair", "log_ret").write.mode("overwrite").parquet(f"{out}/complete_returns")
    complete = spark.read.parquet(f"{out}/complete_returns")
    scores = D.gaussian_scores(complete, "pair", "log_ret", offset=0.0)
    D.joint_tail_corr(scores).write.mode("overwrite").parquet(f"{out}/copula")
    K.return_tree(rets).write.mode("overwrite").parquet(f"{out}/mst")
    feats.write.mode("overwrite").partitionBy("block").parquet(f"{out}/features")
    return spark.read.parquet(f"{out}/features")


def cross_asset_corr(returns: DataFrame, macro: DataFrame, lookbacks=(21, 63)) -> DataFrame:
    """Rolling correlation of each pair's daily log return with each cross-asset series' log return,
    the series aligned to the FX dates by exact UTC date and carried forward; full frames only."""
    from pyspark.sql import Window
    from marketlake.functions.columns import safe_corr_over
    cal = returns.select(F.to_date("ts").alias("day"))
    daily = M.daily_values(macro.filter(F.col("series") == "cross_asset"))
    aligned = M.align_to_calendar(daily, cal, flow_series=())
    w = Window.partitionBy("name").orderBy("day")
    ratio = F.try_divide(F.col("value"), F.lag("value").over(w))
    assets = aligned.select(F.col("name").alias("asset"), F.col("day").cast("timestamp").alias("ts"),
                            F.when(ratio > 0, F.log(ratio)).alias("_a"))
    j = returns.select("pair", "ts", "log_ret").join(assets, "ts")
    pw = Window.partitionBy("pair", "asset").orderBy("ts")
    cols = []
    for L in lookbacks:
        fr = pw.rowsBetween(-(L - 1), 0)
        full = (F.count("log_ret").over(fr) == L) & (F.count("_a").over(fr) == L) & (F.regr_count("log_ret", "_a").over(fr) == L)
        cols.append(F.when(full, safe_corr_over("log_ret", "_a", fr)).alias(f"corr_{L}"))
    return j.select("pair", "asset", "ts", *cols)


# ---------------------------------------------------------------- vendor landing

def vendor_landing(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Triage landed payloads; rejected ones go to a quarantine table with their reason, accepted ones
    feed typed bar, chain, FX-quote, profile and listing tables. Payload ids already landed under
    ``out`` are skipped, so a rerun of the same payloads adds nothing."""
    from marketlake.sources import payloads as P
    from marketlake.streaming.store import VersionedTable
    lake = _lake(spark, base)
    out = out or job_dir(spark, "vendor_landing", base)
    status_store = VersionedTable(spark, f"{out}/status")
    seen = status_store.read()
    raw = lake.vendor_payloads
    if seen is not None:
        raw = raw.join(seen.select("payload_id"), "payload_id", "left_anti")
    # A batch has its own folders until its status is recorded, so a rerun after a stop replaces them.
    batch = f"batch={status_store.version() + 1}"
    status = P.landing_status(raw)
    status.write.mode("overwrite").parquet(f"{out}/_batch_status")
    status = spark.read.parquet(f"{out}/_batch_status")
    accepted = raw.join(status.filter(F.col("status") == "accepted").select("payload_id"), "payload_id", "left_semi")
    status.filter(F.col("status") == "rejected").join(raw.dropDuplicates(["payload_id"]).select("payload_id", "body"),
                                                      "payload_id").write.mode("overwrite").parquet(f"{out}/quarantine/{batch}")
    for name, fn in (("series", P.series_bars), ("chain", P.chain_records), ("fx_quote", P.fx_quotes),
                     ("profile", P.profiles), ("listing", P.listing_rows)):
        fn(accepted).write.mode("overwrite").parquet(f"{out}/{name}/{batch}")
    merged = status if seen is None else seen.unionByName(status)
    status_store.commit(merged, f"landing-{status_store.version() + 1}")
    return status_store.read()


# ---------------------------------------------------------------- exports

def per_symbol_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    from marketlake.sources.csv import per_symbol_export as export
    lake = _lake(spark, base)
    out = out or new_run_dir(spark, "per_symbol_export")
    summary = export(B.latest_bars(lake.bars), lake.listings, f"{out}/csv")
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def csv_sink(spark: SparkSession, base: str, out: str | None = None, float_format: str | None = "%.6f",
             sep: str = ",") -> DataFrame:
    """Clean bars written as headed CSV sorted by symbol and time, read back as text columns."""
    from marketlake.sources.csv import csv_sink as sink
    lake = _lake(spark, base)
    out = out or new_run_dir(spark, "csv_sink")
    bars = B.latest_bars(lake.bars).select("symbol", "ts", "open", "high", "low", "close", "adjusted_close", "volume")
    path = sink(bars, f"{out}/bars", ["symbol"], "ts", float_format=float_format, sep=sep)
    return spark.read.option("header", True).option("sep", sep).csv(path)


# ---------------------------------------------------------------- forecasting cycle

def _kept_registry(given: DataFrame, path: str) -> DataFrame:
    """The registry stored at ``path`` with the given models it lacks; models trained earlier stay."""
    spark = given.sparkSession
    try:
        given = given.join(spark.read.parquet(path).select("model_id"), "model_id", "left_anti").select(*given.columns)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    given.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def model_table(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Train a sequence model for every symbol with enough history and append them, with scaler
    bounds, parameters and losses, as a new version to a copy of the registry under ``out``."""
    from marketlake.operators import forecast as FC
    lake = _lake(spark, base)
    out = out or new_run_dir(spark, "model_table")
    stored = _kept_registry(lake.model_registry, f"{out}/registry")
    prices = FC.price_history(B.latest_bars(lake.bars))
    scaled = FC.minmax_scale(prices)
    samples = FC.chrono_split(FC.lag_windows(scaled, "scaled"))
    bounds = scaled.groupBy("symbol").agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    next_id = stored.select(F.coalesce(F.max("model_id"), F.lit(0)) + 1).scalar()
    version = stored.select(F.max("version") + F.expr("INTERVAL 1 DAY")).scalar()
    new = FC.model_rows(FC.train_models(samples), bounds, version, next_id)
    new.select(*stored.columns).write.mode("append").parquet(f"{out}/registry")
    return spark.read.parquet(f"{out}/registry")


def forecast_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Score every symbol with its newest stored sequence model, first training and appending a model
    for symbols that have none."""
    from marketlake.operators import forecast as FC
    lake = _lake(spark, base)
    out = out or new_run_dir(spark, "forecast_run")
    stored = _kept_registry(lake.model_registry, f"{out}/registry")
    bars = B.latest_bars(lake.bars)
    version = stored.select(F.max("version") + F.expr("INTERVAL 1 DAY")).scalar()
    new, _ = FC.forecast_run(stored, bars, version)
    new.select(*stored.columns).write.mode("overwrite").parquet(f"{out}/new_models")
    trained = spark.read.parquet(f"{out}/new_models")
    trained.write.mode("append").parquet(f"{out}/registry")
    allm = spark.read.parquet(f"{out}/registry")
    seq = FC.newest(FC.clean_registry(allm).filter((F.col("model_kind") == "sequence") & (F.size("weights") == FC.LAGS + 1)))
    scored = FC.score(seq, FC.scoring_windows(bars))
    kind = F.when(F.col("_t").isNotNull(), "trained").otherwise("stored")
    scored = scored.join(trained.select("model_id", F.lit(1).alias("_t")), "model_id", "left")
    scored.select("symbol", "model_id", "last_ts", "forecast", kind.alias("source")).write.mode("overwrite").parquet(f"{out}/forecasts")
    return spark.read.parquet(f"{out}/forecasts")


# ---------------------------------------------------------------- upserts and streams

def bars_upsert(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply the bars table in loaded_at order as yearly batches to a stored latest-revision table."""
    from marketlake.streaming.upserts import batches_by_year, upsert_bar_batches
    raw = _lake(spark, base).bars
    out = out or job_dir(spark, "bars_upsert", base)
    return upsert_bar_batches(spark, f"{out}/table", batches_by_year(raw))


def bars_stream_upsert(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    from marketlake.sources.tables import table_path
    from marketlake.streaming.upserts import stream_bars
    ensure_utc(spark)
    out = out or job_dir(spark, "bars_stream_upsert", base)
    t = stream_bars(spark, table_path(base, "bars"), out)
    return t.select("symbol", "ts", "bar_id", "close", "volume", "loaded_at")


def fx_stream_hourly(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    from marketlake.sources.tables import table_path
    from marketlake.streaming.upserts import stream_fx_hourly
    ensure_utc(spark)
    out = out or job_dir(spark, "fx_stream_hourly", base)
    return stream_fx_hourly(spark, table_path(base, "fx_ticks"), out)


def series_backfill(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Complete the stored daily history from bars and landed vendor series, the newest delivery winning."""
    from marketlake.operators.history import deliveries, history_view, merge_history
    lake = _lake(spark, base)
    out = out or job_dir(spark, "series_backfill", base)
    return history_view(merge_history(spark, deliveries(lake.bars, lake.vendor_payloads), f"{out}/history"))
