"""Stored intermediate tables and small column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketlake.session import new_run_dir

#: Word separators: the ASCII blanks. Every other character belongs to a word.
BLANKS = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Cuts the lineage at a point that survives lost executors, and lets Spark see the table's real
    size when it picks a join."""
    path = f"{new_run_dir(df.sparkSession, 'corpus')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Versions:
    """One table that a loop writes anew each time. A version is removed when the next one is stored, so at
    most two take up disk."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._folder, self._n = spark, f"{new_run_dir(spark, 'corpus')}/{name}", 0

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self._folder}/{self._n}"
        df.write.parquet(path)
        if self._n:
            old = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{self._n - 1}")
            old.getFileSystem(self._spark._jsparkSession.sessionState().newHadoopConf()).delete(old, True)
        self._n += 1
        return self._spark.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body).getItem(0)


def words_of(text: Column) -> Column:
    """The blank-separated words of a text; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def covered(starts: Column, width: int) -> Column:
    """How many positions the windows ``[s, s + width)`` cover, for ascending distinct starts."""
    steps = F.transform(starts, lambda s, k: F.least(F.lit(width), F.coalesce(F.get(starts, k + 1) - s, F.lit(width))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)
