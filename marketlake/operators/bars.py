"""Per-instrument series operators on daily bars: revisions, fills, interpolation, returns,
rolling z-scores, resampling and quality checks.

Every operator takes the key columns and the time column, so the same plan serves one symbol
or a whole universe. Windows are partitioned by key; frames count rows, not days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import clean_symbol, finite, week_ending_sunday

BAR_PRICES = ("open", "high", "low", "close", "adjusted_close")


def _w(keys: Sequence[str], *order) -> Window:
    return Window.partitionBy(*keys).orderBy(*order)


def latest_revision(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the whole row with the largest ``order`` tuple.

    Written as an aggregate so partial aggregation runs before the shuffle: repeated
    deliveries of a hot key collapse map-side instead of landing in one task.
    """
    rest = [c for c in df.columns if c not in key]
    win = F.max_by(F.struct(*rest), F.struct(*order)).alias("_win")
    return df.groupBy(*key).agg(win).select(*key, "_win.*")


def latest_bars(bars: DataFrame) -> DataFrame:
    """Bars with trimmed upper-case symbols, one per (symbol, ts): latest loaded_at, then largest
    bar_id. Exact copies collapse."""
    return latest_revision(bars.withColumn("symbol", clean_symbol("symbol")),
                           ["symbol", "ts"], ["loaded_at", "bar_id"])


def running(keys: Sequence[str], *order) -> Window:
    return _w(keys, *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def forward_fill(df: DataFrame, keys: Sequence[str], order: Sequence, col: str, out: str) -> DataFrame:
    """``out`` = the column if non-NULL, else its latest earlier non-NULL value; leading NULLs stay."""
    return df.withColumn(out, F.last(col, ignorenulls=True).over(running(keys, *order)))


def backward_fill(df: DataFrame, keys: Sequence[str], order: Sequence[Column], col: str, out: str) -> DataFrame:
    """``out`` = the column if non-NULL, else its earliest later non-NULL value.

    Uses a running frame in descending order, which is linear, rather than a frame to
    unbounded following."""
    desc = [o.desc() if isinstance(o, Column) else F.col(o).desc() for o in order]
    return df.withColumn(out, F.last(col, ignorenulls=True).over(running(keys, *desc)))


def interpolate(df: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str],
                method: str = "time", max_gap: str | None = None, suffix: str = "") -> DataFrame:
    """Fill interior NULLs linearly between the nearest non-NULL neighbours.

    ``method`` is ``time`` (weights by elapsed time) or ``linear`` (rows equally spaced).
    Leading and trailing NULLs stay and observed values never change. With ``max_gap``
    (an interval such as ``'5 days'``), a row more than ``max_gap`` after its predecessor
    starts a new segment and no fill crosses a segment boundary.
    """
    if method not in ("time", "linear"):
        raise ValueError(f"unknown interpolation method {method!r}")
    seg_keys = list(keys)
    if max_gap is not None:
        gap = F.col(ts) > F.lag(ts).over(_w(keys, ts)) + F.expr(f"INTERVAL {max_gap}")
        df = df.withColumn("_seg", F.sum(F.coalesce(gap.cast("int"), F.lit(0))).over(running(keys, ts)))
        seg_keys.append("_seg")
    if method == "time":
        pos = F.unix_micros(F.col(ts)).cast("double")
    else:
        df = df.withColumn("_pos", F.row_number().over(_w(seg_keys, ts)).cast("double"))
        pos = F.col("_pos")
    fwd = running(seg_keys, ts)
    bwd = running(seg_keys, F.col(ts).desc())
    for c in cols:
        point = F.when(F.col(c).isNotNull(), F.struct(pos.alias("x"), F.col(c).alias("y")))
        df = (df.withColumn("_prev", F.last(point, ignorenulls=True).over(fwd))
                .withColumn("_next", F.last(point, ignorenulls=True).over(bwd)))
        frac = (pos - F.col("_prev.x")) / (F.col("_next.x") - F.col("_prev.x"))
        filled = F.col("_prev.y") + (F.col("_next.y") - F.col("_prev.y")) * frac
        df = df.withColumn(c + suffix, F.coalesce(F.col(c), F.when(F.col("_next.x") > F.col("_prev.x"), filled)))
    return df.drop("_prev", "_next", "_seg", "_pos")


def simple_return(df: DataFrame, keys: Sequence[str], ts: str, price: str = "close",
                  out: str = "ret", pad: bool = True) -> DataFrame:
    """``price / previous price - 1`` per key. With ``pad``, NULL prices first take the latest
    earlier price. NULL on the first row, a NULL side or a zero previous price."""
    p = F.last(price, ignorenulls=True).over(running(keys, ts)) if pad else F.col(price)
    df = df.withColumn("_p", p)
    prev = F.lag("_p").over(_w(keys, ts))
    ret = F.when(prev != 0, finite(F.col("_p") / prev - 1))
    return df.withColumn(out, ret).drop("_p")


def log_return(df: DataFrame, keys: Sequence[str], ts: str, price: str = "close", out: str = "log_ret") -> DataFrame:
    """``ln(p) - ln(previous kept p)`` after dropping NULL and non-positive prices, so returns bridge
    them; NULL on each key's first kept row."""
    kept = df.filter(F.col(price) > 0)
    return kept.withColumn(out, F.log(price) - F.lag(F.log(price)).over(_w(keys, ts)))


def rolling_zscore(df: DataFrame, keys: Sequence[str], ts: str, col: str, window: int = 50,
                   min_periods: int = 10, out: str = "z") -> DataFrame:
    """``(x - mean) / population std`` over the current and ``window - 1`` previous rows; NULL when
    x is NULL, fewer than ``min_periods`` values are present or the std is 0."""
    fr = _w(keys, ts).rowsBetween(-(window - 1), 0)
    mean, sd, n = F.avg(col).over(fr), F.stddev_pop(col).over(fr), F.count(col).over(fr)
    z = F.when((n >= min_periods) & (sd > 0), (F.col(col) - mean) / sd)
    return df.withColumn(out, z)


def flag_outliers(z, threshold: float = 4.0) -> Column:
    """``abs(z) > threshold``, false where z is NULL."""
    return F.coalesce(F.abs(z) > threshold, F.lit(False))


def resample_ohlcv(bars: DataFrame, keys: Sequence[str] = ("symbol",), ts: str = "ts",
                   keep_empty: bool = True) -> DataFrame:
    """Weekly OHLCV bars closing on Sunday: first non-NULL open, max high, min low, last non-NULL
    close and adjusted close, summed volume. With ``keep_empty`` every week between a key's first
    and last bar is present; empty weeks have NULL prices and volume 0."""
    b = bars.withColumn("_wk", week_ending_sunday(ts))

    def first_of(c):
        return F.min_by(c, F.when(F.col(c).isNotNull(), F.col(ts)))

    def last_of(c):
        return F.max_by(c, F.when(F.col(c).isNotNull(), F.col(ts)))

    agg = b.groupBy(*keys, "_wk").agg(
        first_of("open").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        last_of("close").alias("close"), last_of("adjusted_close").alias("adjusted_close"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("volume"))
    if keep_empty:
        weeks = (b.groupBy(*keys).agg(F.min("_wk").alias("_lo"), F.max("_wk").alias("_hi"))
                 .select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 7 DAYS"))).alias("_wk")))
        agg = (weeks.join(agg, [*keys, "_wk"], "left")
               .withColumn("volume", F.coalesce("volume", F.lit(0)).cast("bigint")))
    return agg.withColumn(ts, F.col("_wk").cast("timestamp")).select(
        *keys, ts, "open", "high", "low", "close", "adjusted_close", "volume")


def validate_bars(raw: DataFrame, columns: Sequence[str] = (*BAR_PRICES, "volume", "currency")) -> DataFrame:
    """Quality report per symbol as written: ``null_count`` per column, ``unsorted`` rows (ts earlier
    than the previous row in bar_id order) and ``duplicate_ts`` rows (beyond the first per ts).
    Zero counts are reported too; copies count as rows."""
    present = [c for c in columns if c in raw.columns]
    w = _w(["symbol"], "bar_id")
    flagged = raw.withColumn("_unsorted", F.coalesce(F.col("ts") < F.lag("ts").over(w), F.lit(False)))
    per_ts = raw.groupBy("symbol", "ts").agg(F.count("*").alias("_n"))
    dup = per_ts.groupBy("symbol").agg(F.sum(F.col("_n") - 1).alias("n_bad")).select(
        "symbol", F.lit("duplicate_ts").alias("check"), F.lit("ts").alias("column"), "n_bad")
    counts = flagged.groupBy("symbol").agg(
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in present],
        F.count_if("_unsorted").alias("unsorted_ts"))
    stack = ", ".join([f"'null_count', '{c}', null_{c}" for c in present] + ["'unsorted', 'ts', unsorted_ts"])
    long = counts.selectExpr("symbol", f"stack({len(present) + 1}, {stack}) AS (check, column, n_bad)")
    missing = [c for c in ("symbol", "ts", *columns) if c not in raw.columns]
    out = long.unionByName(dup).withColumn("n_bad", F.col("n_bad").cast("bigint"))
    if missing:
        spark = raw.sparkSession
        out = out.unionByName(spark.createDataFrame(
            [(None, "missing_column", c, None) for c in missing], out.schema))
    return out


def ordered_counts(df: DataFrame, keys: Sequence[str], ts: str, order: str, counts: dict[str, Column],
                   block: int = 1_000_000) -> DataFrame:
    """``rows``, ``counts`` and ``unsorted`` (rows with an earlier ``ts`` than the row before them in
    ``order``, a whole-number id) per key and block of ``block`` ids; add them up for totals.

    A hot key is sorted block by block; only each block's first and last time meet the next block's."""
    t = df.withColumn("_block", F.floor(F.col(order) / block))
    t = t.withColumn("_unsorted", F.coalesce(F.col(ts) < F.lag(ts).over(_w([*keys, "_block"], order)), F.lit(False)))
    edge = F.struct(F.col(order).alias("id"), F.col(ts).alias("ts"))
    parts = t.groupBy(*keys, "_block").agg(
        F.count("*").alias("rows"), *[F.count_if(F.coalesce(v, F.lit(False))).alias(k) for k, v in counts.items()],
        F.count_if("_unsorted").alias("_inside"), F.min(edge).alias("_first"), F.max(edge).alias("_last"))
    across = F.coalesce(F.col("_first.ts") < F.lag("_last.ts").over(_w(keys, "_block")), F.lit(False))
    return parts.select(*keys, "rows", *counts, (F.col("_inside") + across.cast("long")).alias("unsorted"))


def validation_summary(raw: DataFrame, required: Sequence[str], ts: str, keys: Sequence[str], order: str) -> DataFrame:
    """Table-level report: missing required columns, emptiness, unsorted rows and NULLs per column.
    One row per (check, column) with a count."""
    present = [c for c in required if c in raw.columns]
    nulls = {f"null_{c}": F.col(c).isNull() for c in present}
    parts = ordered_counts(raw, keys, ts, order, nulls)
    agg = parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows", "unsorted", *nulls)])
    pieces = ["'empty', CAST(NULL AS STRING), CAST(rows = 0 AS BIGINT)", "'unsorted', '" + ts + "', unsorted"]
    pieces += [f"'null_count', '{c}', null_{c}" for c in present]
    pieces += [f"'missing_column', '{c}', CAST(1 AS BIGINT)" for c in required if c not in raw.columns]
    return agg.selectExpr(f"stack({len(pieces)}, {', '.join(pieces)}) AS (check, column, n_bad)")
