"""Keep a latest-revision bar table and an hourly FX table current as new rows arrive, in batches or
from a Structured Streaming source.

Both tables are merged per micro-batch into a ``VersionedTable`` (state lives in the stored table,
not in the streaming state store), so a revision or a tick arriving any time later still lands
in its key: nothing is dropped as late. Each merge is idempotent, and the streaming checkpoint
plus the store's commit log let a restarted query neither lose nor double rows.

The bar table is partitioned by the year of the bar time and the hourly FX table by the month of
the hour, so a batch writes only the partitions its rows fall in; a revision a few days late touches
one or two years of bars, not the whole history. A micro-batch takes as many files as fit in
``BATCH_BYTES``, so many small files do not cost a merge each.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import clean_symbol
from marketlake.operators.bars import latest_revision
from marketlake.operators.fx import parse_ticks
from marketlake.streaming.store import VersionedTable

BAR_COLUMNS = ("symbol", "ts", "bar_id", "open", "high", "low", "close", "adjusted_close", "volume", "loaded_at")
FX_COLUMNS = ("bid", "ask", "mid")
BATCH_BYTES = 1 << 29


def bar_store(spark: SparkSession, root: str) -> VersionedTable:
    """The stored latest-revision bar table, partitioned by the year of the bar time: per (symbol, ts) the row
    with the latest loaded_at, ties to the largest bar_id."""
    return VersionedTable(spark, root, partition=lambda: F.year("ts"),
                          merge=lambda rows: latest_revision(rows, ["symbol", "ts"], ["loaded_at", "bar_id"]))


def _merged_hours(hours: DataFrame) -> DataFrame:
    return hours.groupBy("pair", "ts").agg(*[F.max(c).alias(c) for c in FX_COLUMNS],
                                           F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("ids"))


def fx_hour_store(spark: SparkSession, root: str) -> VersionedTable:
    """The stored hourly FX table, partitioned by the month of the hour: the latest non-NULL bid, ask and mid per
    (pair, hour) by (time, tick_id) and the set of tick ids seen."""
    return VersionedTable(spark, root, partition=lambda: F.date_format("ts", "yyyy-MM"), merge=_merged_hours)


def merge_bars(store: VersionedTable, batch: DataFrame, batch_id: str, columns=BAR_COLUMNS) -> bool:
    """Upsert one batch of raw bar rows. Returns False when the batch was already applied."""
    return store.upsert(batch.withColumn("symbol", clean_symbol("symbol")).select(*columns), batch_id)


def upsert_bar_batches(spark: SparkSession, root: str, batches: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Apply (batch id, rows) in order; batches already committed are skipped, so a rerun after a
    stop resumes from the last committed batch."""
    store = bar_store(spark, root)
    for batch_id, df in batches:
        merge_bars(store, df, batch_id)
    return store.read()


def batches_by_year(bars: DataFrame) -> list[tuple[str, DataFrame]]:
    """The bars table cut into batches by the year of ``loaded_at``, oldest first.

    A batch is named by what it holds, so that a year with rows loaded since is merged again."""
    years = bars.groupBy(F.year("loaded_at").alias("y")).agg(F.count("*").alias("n"), F.unix_micros(F.max("loaded_at")).alias("last")).orderBy("y")
    return [(f"loaded-{y}-{n}-{last}", bars.filter(F.year("loaded_at") == y)) for y, n, last in years.collect()]


def _hour_partials(ticks: DataFrame) -> DataFrame:
    t = parse_ticks(ticks).withColumn("_h", F.date_trunc("hour", "ts"))
    aggs = [F.max(F.when(F.col(c).isNotNull(), F.struct("ts", "tick_id", F.col(c).alias("v")))).alias(c) for c in FX_COLUMNS]
    return t.groupBy("pair", F.col("_h").alias("ts")).agg(*aggs, F.array_sort(F.collect_set("tick_id")).alias("ids"))


def merge_fx_hours(store: VersionedTable, batch: DataFrame, batch_id: str) -> bool:
    """Fold one batch of raw ticks into the hourly table. Returns False when the batch was already applied."""
    return store.upsert(_hour_partials(batch), batch_id)


def hourly_view(table: DataFrame) -> DataFrame:
    return table.select("pair", "ts", *[F.col(f"{c}.v").alias(c) for c in FX_COLUMNS], F.size("ids").cast("bigint").alias("n_ticks"))


def _run_stream(spark: SparkSession, source: DataFrame, checkpoint: str, merge, store: VersionedTable) -> None:
    def each(batch: DataFrame, epoch: int):
        merge(store, batch, f"epoch-{epoch}")

    q = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each).start()
    try:
        q.processAllAvailable()
    finally:
        q.stop()


def _source(spark: SparkSession, path: str, max_bytes: int) -> DataFrame:
    """A parquet stream over a folder, or over one file named by its path (its folder filtered to it)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    if at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).isFile():
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_bars(spark: SparkSession, path: str, root: str, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Read a folder or file of bar parquet as a stream and upsert every micro-batch."""
    src = _source(spark, path, max_bytes)
    store = bar_store(spark, f"{root}/table")
    _run_stream(spark, src, f"{root}/checkpoint", merge_bars, store)
    return store.read()


def stream_fx_hourly(spark: SparkSession, path: str, root: str, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Read raw FX ticks as a stream and keep the hourly last-value table current."""
    src = _source(spark, path, max_bytes)
    store = fx_hour_store(spark, f"{root}/table")
    _run_stream(spark, src, f"{root}/checkpoint", merge_fx_hours, store)
    return hourly_view(store.read())
