"""Option-chain operators: live-quote buckets, as-of snapshots, expiry and delta selection, ATM
rows, the implied-volatility term structure, flow totals and chain quality checks.

Every top-1-per-group rule is a ``min_by``/``max_by`` aggregate over a struct ordering key, so
partial aggregation collapses each group map-side before the shuffle; an underlying that holds a
large share of all quotes never sends its raw rows to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import normalize_option_type, side_of
from marketlake.operators.bars import ordered_counts
from marketlake.session import materialize

TERM_TARGET_DAYS = (7, 30, 90)
TARGET_DELTAS = (0.10, 0.25, 0.50)
BUCKETS = ("1w", "1m", "3m")
GREEKS = ("delta", "gamma", "vega", "theta", "rho")
CONTRACT = ("underlying", "expiration", "strike", "option_type")
ATM_COLUMNS = ("underlying", "expiration", "quote_id", "strike", "implied_volatility", *GREEKS)


def top1(df: DataFrame, keys: Sequence[str], order: Column, cols: Sequence[str] | None = None,
         largest: bool = False) -> DataFrame:
    """The row with the least (or largest) ``order`` per key; rows whose ``order`` is NULL never win."""
    cols = [c for c in (cols or df.columns) if c not in keys]
    pick = (F.max_by if largest else F.min_by)(F.struct(*cols), order)
    return df.groupBy(*keys).agg(pick.alias("_top")).filter(F.col("_top").isNotNull()).select(*keys, "_top.*")


def distinct_quotes(quotes: DataFrame) -> DataFrame:
    """Exact copies share a quote id; keep one row per quote id."""
    return quotes.dropDuplicates(["quote_id"])


def reference_date(quotes: DataFrame):
    """UTC date of the latest quote in the table, as a scalar subquery."""
    return quotes.select(F.to_date(F.max("quote_ts"))).scalar()


def bucket_of(days) -> Column:
    """Nearest of 7, 30 and 90 days: 0-18 is 1w, 19-60 is 1m, 61 and over is 3m."""
    d = F.col(days) if isinstance(days, str) else days
    return F.when(d <= 18, "1w").when(d <= 60, "1m").otherwise("3m")


def term_buckets(quotes: DataFrame) -> DataFrame:
    """Live quotes with ``days_to_exp`` (calendar days from the reference date) and a term bucket;
    expired rows and rows without an expiration are dropped."""
    days = F.datediff(F.col("expiration"), reference_date(quotes))
    return (quotes.withColumn("days_to_exp", days).filter(F.col("days_to_exp") >= 0)
            .withColumn("bucket", bucket_of("days_to_exp")))


def snapshot_asof(quotes: DataFrame, asof, contract: Sequence[str] = CONTRACT) -> DataFrame:
    """The whole latest row per contract with ``quote_ts <= asof`` (ties to the largest quote id)."""
    live = quotes.filter(F.col("quote_ts") <= asof)
    return top1(live, contract, F.struct("quote_ts", "quote_id"), largest=True)


def days_until(expiration: str, asof) -> Column:
    """Floor of (expiration at 00:00 UTC minus ``asof``) in whole days."""
    micros = F.unix_micros(F.col(expiration).cast("timestamp")) - F.unix_micros(asof)
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def scope_by_expiry(expiries: DataFrame, targets: Sequence[int] = TERM_TARGET_DAYS) -> DataFrame:
    """Per underlying and target, the expiry with ``dte >= 0`` nearest the target (ties to the earlier
    expiry). Input: distinct (underlying, expiration, dte). One row per chosen expiry with the
    ascending list of targets it won."""
    t = (expiries.filter(F.col("dte") >= 0)
         .select("*", F.explode(F.array(*[F.lit(x) for x in targets])).alias("target")))
    won = top1(t, ["underlying", "target"], F.struct(F.abs(F.col("dte") - F.col("target")), F.col("expiration")),
               ["expiration", "dte"])
    return won.groupBy("underlying", "expiration", "dte").agg(F.sort_array(F.collect_list("target")).alias("targets"))


def nearest_by_delta(chain: DataFrame, targets: Sequence[float] = TARGET_DELTAS,
                     group: Sequence[str] = ("underlying", "expiration", "option_type")) -> DataFrame:
    """Per group and target delta, the row with least ``abs(abs(delta) - target)``, then least spread
    (NULL last), then lower strike. Adds ``target_delta``, ``delta_dist`` and ``spread``; a row with
    NULL delta never wins and one contract can win several targets."""
    t = (chain.filter(F.col("delta").isNotNull())
         .withColumn("spread", F.abs(F.col("ask") - F.col("bid")))
         .select("*", F.explode(F.array(*[F.lit(float(x)) for x in targets])).alias("target_delta"))
         .withColumn("delta_dist", F.abs(F.abs(F.col("delta")) - F.col("target_delta"))))
    order = F.struct("delta_dist", F.col("spread").isNull(), "spread", "strike")
    return top1(t, [*group, "target_delta"], order)


def select_options(quotes: DataFrame, asof=None, term_targets: Sequence[int] = TERM_TARGET_DAYS,
                   delta_targets: Sequence[float] = TARGET_DELTAS) -> DataFrame:
    """Contracts nearest the target deltas for the expiries nearest the target tenors, per underlying,
    from the chain as of ``asof`` (default: the latest quote time in the table)."""
    q = quotes.withColumn("option_type", normalize_option_type("option_type"))
    if asof is None:
        asof = q.select(F.max("quote_ts")).scalar()
    elif not isinstance(asof, Column):
        asof = F.lit(asof).cast("timestamp")
    snap = snapshot_asof(q, asof).withColumn("dte", days_until("expiration", asof))
    scope = scope_by_expiry(snap.select("underlying", "expiration", "dte").distinct(), term_targets)
    scoped = (snap.join(scope.select("underlying", "expiration"), ["underlying", "expiration"], "left_semi")
              .filter(F.col("option_type").isin("C", "P"))
              .withColumn("mid", (F.col("bid") + F.col("ask")) / 2))
    picks = nearest_by_delta(scoped, delta_targets)
    return picks.select("quote_ts", "underlying", "expiration", "dte", "option_type", "strike", "bid", "ask",
                        "mid", "delta", "target_delta", "contract_id", "implied_volatility", "delta_dist", "spread")


def union_picks(quotes: DataFrame, asof=None) -> DataFrame:
    """The delta picks stacked once per tenor target their expiry won (``term_target``), keeping
    repeats: an expiry nearest to two targets contributes its picks twice."""
    sel = select_options(quotes, asof)
    q = quotes.withColumn("option_type", normalize_option_type("option_type"))
    if asof is None:
        asof = q.select(F.max("quote_ts")).scalar()
    elif not isinstance(asof, Column):
        asof = F.lit(asof).cast("timestamp")
    exp = (q.filter(F.col("quote_ts") <= asof).select("underlying", "expiration").distinct()
           .withColumn("dte", days_until("expiration", asof)))
    won = scope_by_expiry(exp).select("underlying", "expiration", F.explode("targets").alias("term_target"))
    return sel.join(won, ["underlying", "expiration"])


def atm_rows(live: DataFrame, keys: Sequence[str] = ("underlying", "expiration"), totals: Sequence[str] = ()) -> DataFrame:
    """The at-the-money row per key, by default (underlying, expiration): least ``abs(abs(delta) - 0.5)`` (ties by
    quote id) among rows with a delta; for groups without any delta, the strike nearest the
    group's median strike (ties by quote id). ``totals`` are columns to add up over the whole key, as ``<name>_sum``.
    Copies of a quote count once, so ``live`` may hold them."""
    g = list(keys)
    sums = [f"{c}_sum" for c in totals]
    keep = [c for c in live.columns if c not in g]
    no_delta = F.col("delta").isNull()
    live = live.withColumn("_strike", F.when(no_delta, F.col("strike")))
    # Before they are shuffled, a key's rows with a delta shrink to one and those without to one per strike.
    best = top1(live, [*g, "_strike"], F.struct(no_delta, F.abs(F.abs(F.col("delta")) - 0.5), F.col("quote_id")), keep)
    # Copies matter only to medians and totals, which need few columns.
    counted = distinct_quotes((live if totals else live.filter(no_delta)).select(*g, "quote_id", "_strike", *totals))
    stats = counted.groupBy(*g).agg(F.median("_strike").alias("_med"), F.count("*").alias("_rows"),
                                    *[F.sum(c).alias(s) for c, s in zip(totals, sums)])
    # Keys that hold a NULL match no statistics; they keep a row only if it has a delta.
    found = best.join(stats, g, "left").filter(~no_delta | F.col("_rows").isNotNull())
    return top1(found, g, F.struct(no_delta, F.when(no_delta, F.abs(F.col("strike") - F.col("_med"))), F.col("quote_id")), keep + sums)


def quadratic_through(points: Sequence[tuple[Column, Column]]):
    """Level, slope and curvature of ``y = level + slope x + curvature x^2`` through the points that
    are present (y not NULL): exact with three, a straight line with NULL curvature with two,
    all NULL with fewer. ``points`` holds (x, y) pairs in ascending x."""
    (x1, y1), (x2, y2), (x3, y3) = points
    have = [y.isNotNull() for _, y in points]
    f12, f23 = (y2 - y1) / (x2 - x1), (y3 - y2) / (x3 - x2)
    c3 = (f23 - f12) / (x3 - x1)
    quad = (y1 - f12 * x1 + c3 * x1 * x2, f12 - c3 * (x1 + x2), c3)

    def line(xa, ya, xb, yb):
        s = (yb - ya) / (xb - xa)
        return ya - s * xa, s

    all3 = have[0] & have[1] & have[2]
    l12, l13, l23 = line(x1, y1, x2, y2), line(x1, y1, x3, y3), line(x2, y2, x3, y3)

    def pick(i):
        return (F.when(all3, quad[i])
                .when(have[0] & have[1], l12[i]).when(have[0] & have[2], l13[i]).when(have[1] & have[2], l23[i]))

    return pick(0), pick(1), F.when(all3, quad[2])


def iv_term_structure(live: DataFrame, atm: DataFrame) -> DataFrame:
    """Per underlying: mean ATM implied volatility per term bucket and the term-structure fit through
    the bucket points at ``x = sqrt(d / 365.25)`` for d = 7, 30, 90."""
    underlyings = live.select("underlying").distinct()
    piv = atm.groupBy("underlying").pivot("bucket", list(BUCKETS)).agg(F.avg("implied_volatility"))
    t = underlyings.join(piv, "underlying", "left")
    xs = [F.lit((d / 365.25) ** 0.5) for d in TERM_TARGET_DAYS]
    lvl, slope, curv = quadratic_through([(xs[i], F.col(b)) for i, b in enumerate(BUCKETS)])
    return t.select("underlying", F.col("1w").alias("iv_1w"), F.col("1m").alias("iv_1m"), F.col("3m").alias("iv_3m"),
                    lvl.alias("iv_level"), slope.alias("iv_slope"), curv.alias("iv_curvature"))


def iv_rank_history(quotes: DataFrame, near: int = 19, far: int = 60) -> DataFrame:
    """Daily one-month implied volatility per underlying and its place in the range seen so far.

    ``iv_1m`` is the mean over expirations ``near`` to ``far`` days ahead of the at-the-money quote's
    volatility, from each contract's last quote of the day. ``iv_rank`` is 0 at the lowest and 1 at the
    highest value up to that day, NULL while they are equal."""
    q = distinct_quotes(quotes).withColumn("day", F.to_date("quote_ts"))
    q = q.filter(F.datediff("expiration", "day").between(near, far)).withColumn("option_type", normalize_option_type("option_type"))
    last = top1(q, ["day", *CONTRACT], F.struct("quote_ts", "quote_id"),
                ["quote_id", "delta", "implied_volatility"], largest=True)
    iv = (atm_rows(last, ["underlying", "day", "expiration"]).groupBy("underlying", "day")
          .agg(F.avg("implied_volatility").alias("iv_1m")).filter(F.col("iv_1m").isNotNull()))
    w = Window.partitionBy("underlying").orderBy("day")
    past = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lo, hi = F.min("iv_1m").over(past), F.max("iv_1m").over(past)
    return iv.select("underlying", "day", "iv_1m", (F.col("iv_1m") - F.lag("iv_1m").over(w)).alias("iv_change"),
                     F.try_divide(F.col("iv_1m") - lo, hi - lo).alias("iv_rank"))


def chain_flow_totals(live: DataFrame) -> DataFrame:
    """Total volume and open interest per underlying over live quotes (0 when none is known)."""
    return live.groupBy("underlying").agg(
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("volume_sum"),
        F.coalesce(F.sum("open_interest"), F.lit(0)).cast("bigint").alias("open_interest_sum"))


FEATURE_COLUMNS = ("iv_atm_1w", "iv_atm_1m", "iv_atm_3m", "delta_atm_mean", "gamma_atm_mean", "vega_atm_mean",
                   "theta_atm_mean", "rho_atm_mean", "volume_sum", "open_interest_sum", "iv_level", "iv_slope",
                   "iv_curvature")


def option_features(quotes: DataFrame) -> DataFrame:
    """Per underlying: ATM implied volatility by term bucket, mean ATM Greeks over expirations, flow
    totals over live quotes and the fitted IV term structure."""
    live = term_buckets(quotes).select(*ATM_COLUMNS, "bucket", "volume", "open_interest")
    # One row per expiration carries all that the features need, so only this step reads the quotes.
    atm = materialize(atm_rows(live, totals=["volume", "open_interest"]).select(
        "underlying", "bucket", "implied_volatility", *GREEKS, F.col("volume_sum").alias("volume"), F.col("open_interest_sum").alias("open_interest")))
    iv = iv_term_structure(atm, atm)
    greeks = atm.groupBy("underlying").agg(*[F.avg(g).alias(f"{g}_atm_mean") for g in GREEKS])
    flows = chain_flow_totals(atm)
    out = iv.join(greeks, "underlying", "left").join(flows, "underlying", "left")
    return out.select("underlying", F.col("iv_1w").alias("iv_atm_1w"), F.col("iv_1m").alias("iv_atm_1m"),
                      F.col("iv_3m").alias("iv_atm_3m"), *[f"{g}_atm_mean" for g in GREEKS], "volume_sum",
                      "open_interest_sum", "iv_level", "iv_slope", "iv_curvature")


def call_put_flow(flow: DataFrame) -> DataFrame:
    """Daily notional bought in calls and puts over all underlyings and their difference. The amount
    is the notional, else the volume, else 0; unknown sides are left out."""
    side = side_of("call_put")
    amt = F.coalesce(F.col("notional"), F.col("volume").cast("double"), F.lit(0.0))
    g = flow.groupBy("trade_date").agg(
        F.coalesce(F.sum(F.when(side == "call", amt)), F.lit(0.0)).alias("call_notional"),
        F.coalesce(F.sum(F.when(side == "put", amt)), F.lit(0.0)).alias("put_notional"))
    return g.withColumn("imbalance", F.col("call_notional") - F.col("put_notional"))


def validate_chain(quotes: DataFrame) -> DataFrame:
    """Chain quality counts per underlying (copies counted): missing prices, deltas and currency,
    crossed markets, expired quotes, unknown option types and rows out of time order by quote id."""
    checks = {
        "missing_price": F.col("bid").isNull() | F.col("ask").isNull(),
        "missing_delta": F.col("delta").isNull(),
        "missing_currency": F.col("currency").isNull(),
        "crossed": F.col("bid") > F.col("ask"),
        "expired": F.col("expiration") < F.to_date("quote_ts"),
        "bad_type": ~F.upper("option_type").isin("C", "P", "CALL", "PUT"),
    }
    names = [*checks, "unsorted"]
    parts = ordered_counts(quotes, ["underlying"], "quote_ts", "quote_id", checks)
    agg = parts.groupBy("underlying").agg(F.sum("rows").alias("n_rows"), *[F.sum(k).alias(k) for k in names])
    stack = ", ".join(f"'{k}', {k}" for k in names)
    return agg.selectExpr("underlying", f"stack({len(names)}, {stack}) AS (check, n_bad)", "n_rows")


def option_type_counts(quotes: DataFrame) -> DataFrame:
    """Each raw option-type label with its normalised form and row count (copies counted)."""
    return (quotes.groupBy(F.col("option_type").alias("raw")).agg(F.count("*").alias("n"))
            .select("raw", normalize_option_type("raw").alias("option_type"), "n"))
