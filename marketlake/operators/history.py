"""A stored daily price history, completed from several sources and kept by year."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import clean_symbol
from marketlake.operators.bars import BAR_PRICES
from marketlake.session import new_run_dir
from marketlake.sources.payloads import series_bars

#: What decides which delivery of a day wins: the time it arrived, then bars before vendor series, then its id.
ARRIVAL = "struct<arrived: timestamp, is_bar: boolean, id: bigint>"


def deliveries(bars: DataFrame, payloads: DataFrame) -> DataFrame:
    """All rows of ``bars`` and of the daily series in ``payloads`` by symbol and UTC day, with their ``arrival``."""
    daily = payloads.filter(F.col("kind") == "series_daily")
    asked = daily.groupBy("payload_id").agg(F.max("requested_at").alias("_at"))
    vendor = series_bars(daily).join(asked, "payload_id").withColumn("day", F.col("ts"))
    arrival = lambda at, is_bar, i: F.struct(at.alias("arrived"), F.lit(is_bar).alias("is_bar"), i.alias("id")).cast(ARRIVAL).alias("arrival")
    columns = [clean_symbol("symbol").alias("symbol"), "day", *BAR_PRICES, "volume"]
    own = bars.withColumn("day", F.to_date("ts")).select(*columns, arrival(F.col("loaded_at"), True, F.col("bar_id")))
    return own.unionByName(vendor.select(*columns, arrival(F.col("_at"), False, F.col("payload_id")))).filter("day is not null")


def newest(rows: DataFrame) -> DataFrame:
    """The row of each symbol and day that arrived last, whole, its NULLs included."""
    rest = [c for c in rows.columns if c not in ("symbol", "day")]
    return rows.groupBy("symbol", "day").agg(F.max_by(F.struct(*rest), "arrival").alias("_r")).select("symbol", "day", "_r.*")


def merge_history(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Bring the history stored at ``path`` up to date with ``rows`` and return it.

    Only years in which a delivery is newer than what is stored are written, by Spark's dynamic partition
    overwrite, from a staged copy. So a rerun changes nothing, and one after a stop completes the rest."""
    staging = new_run_dir(spark, "history")
    newest(rows).withColumn("year", F.year("day")).write.parquet(f"{staging}/new")
    new = spark.read.parquet(f"{staging}/new")
    try:
        stored = spark.read.schema(new.schema).parquet(path)
        held = stored.select("symbol", "day", "year", F.col("arrival").alias("_held"))
        ahead = new.join(held, ["symbol", "day", "year"], "left").filter(F.col("_held").isNull() | (F.col("arrival") > F.col("_held")))
        years = [r.year for r in ahead.select("year").distinct().collect()]
        new = stored.filter(F.col("year").isin(years)).unionByName(new.filter(F.col("year").isin(years)))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        years = None
    if years != []:
        newest(new).write.parquet(f"{staging}/merged")
        (spark.read.parquet(f"{staging}/merged").repartitionByRange("year", "symbol").sortWithinPartitions("year", "symbol", "day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path))
    return spark.read.schema(new.schema).parquet(path)


def history_view(stored: DataFrame) -> DataFrame:
    """The history with the ``source`` (bars or vendor) and row id that each day comes from."""
    source = F.when(F.col("arrival.is_bar"), "bars").otherwise("vendor")
    return stored.select("symbol", "day", *BAR_PRICES, "volume", source.alias("source"), F.col("arrival.id").alias("source_id"))
