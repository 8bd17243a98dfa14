"""Stored results survive later loads, reruns and odd rows. The rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F
from marketlake.plans.pipelines import _kept_registry
from marketlake.sources.csv import csv_sink
from marketlake.streaming.upserts import _source, batches_by_year


def test_rows_loaded_later_in_a_year_make_a_new_batch(spark):
    rows = [(i, dt.datetime(2024, 1 + i, 1)) for i in range(3)]
    names = [[n for n, _ in batches_by_year(spark.createDataFrame(rows[:k], "bar_id long, loaded_at timestamp"))] for k in (2, 3)]
    assert len(names[0]) == len(names[1]) == 1 and names[0] != names[1]


def test_folder_and_file_tables_are_streamed(spark, tmp_path):
    path = f"{tmp_path}/t.parquet"
    spark.range(5).repartition(2).write.parquet(path)
    part = next(p for p in (tmp_path / "t.parquet").iterdir() if p.suffix == ".parquet")
    for source, least in ((path, 5), (str(part), 1)):
        name = f"s{least}"
        q = _source(spark, source, 10).writeStream.format("memory").queryName(name).start()
        q.processAllAvailable()
        q.stop()
        assert spark.table(name).count() >= least


def test_trained_models_stay_in_the_registry(spark, tmp_path):
    given = spark.createDataFrame([(1, "A")], "model_id long, symbol string")
    _kept_registry(given, f"{tmp_path}/r")
    spark.createDataFrame([(2, "B")], "model_id long, symbol string").write.mode("append").parquet(f"{tmp_path}/r")
    assert sorted(r[0] for r in _kept_registry(given, f"{tmp_path}/r").collect()) == [1, 2]


def test_null_prices_are_empty_in_csv(spark, tmp_path):
    df = spark.createDataFrame([("A", 1.5), ("B", None)], "symbol string, close double")
    csv_sink(df, f"{tmp_path}/c", ["symbol"], float_format="%.2f")
    assert "null" not in "".join(p.read_text() for p in (tmp_path / "c").glob("*.csv"))
