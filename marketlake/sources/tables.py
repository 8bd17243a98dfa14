"""Parquet tables of the market-data lake.

``read_table`` keeps the physical file order in a ``file_pos`` column (file path and row
index within the file) for the rules that say "first" or "last in file order"; the
column is pruned away by Catalyst wherever it is not used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("bars", "option_quotes", "fx_ticks", "option_flow", "listings", "sector_map",
          "macro_series", "vendor_payloads", "model_registry")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, file_order: bool = False) -> DataFrame:
    df = spark.read.parquet(table_path(base, name))
    if file_order:
        df = df.withColumn("file_pos", F.struct(F.col("_metadata.file_path").alias("file"),
                                                F.col("_metadata.row_index").alias("row")))
    return df


class Lake:
    """The tables of one data folder, read lazily."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base, name,
                              file_order=name in ("macro_series", "sector_map", "listings"))
        raise AttributeError(name)
