"""CSV files of different layouts, and row order checked in blocks, on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from marketlake.operators.bars import ordered_counts
from marketlake.sources.csv import csv_bodies, csv_scan


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    (tmp_path / "AAAA.csv").write_text("Date,Open,Close,Volume\n2024-01-02,1.5,2.5,10\n2024-01-03,x,,11\n")
    (tmp_path / "bbbb.csv").write_text('Volume,Note,Close,Open,Timestamp\n7,"a, b",4.5,3.5,2024-01-02 20:00:00\n\n')
    (tmp_path / "CCCC.csv").write_text("Ticker,date,last\nZZZZ,2024-01-02,9\n")
    (tmp_path / "note.csv").write_text("nothing here\nat all\n")
    got = {(r.symbol, r.ts): (r.open, r.close, r.volume) for r in csv_scan(spark, str(tmp_path)).collect()}
    assert got == {("AAAA", dt.datetime(2024, 1, 2)): (1.5, 2.5, 10), ("AAAA", dt.datetime(2024, 1, 3)): (None, None, 11),
                   ("BBBB", dt.datetime(2024, 1, 2, 20)): (3.5, 4.5, 7), ("ZZZZ", dt.datetime(2024, 1, 2)): (None, 9.0, None)}


def test_wide_files_and_quoted_values(spark, tmp_path):
    """A file of 100 columns is read whole; files in a table give the same rows as files in a folder."""
    names = [f"extra{i}" for i in range(98)]
    text = ",".join(["", *names[1:], "Close", "name"]).replace(",extra5,", ',"Ticker",') + "\r\n"
    text += ",".join(["", *["x"] * 4, '"A,B"', *["y"] * 92, "2.5", '"say ""hi"", all"']) + "\r\n" + ",".join("z" * 99) + "\n"
    (tmp_path / "wide.csv").write_text(text)
    want = [("A,B", 2.5), ("z", None)]
    assert sorted((r.symbol, r.close) for r in csv_scan(spark, str(tmp_path)).collect()) == want
    bodies = spark.createDataFrame([("wide.csv", text), ("none.csv", None), ("blank.csv", " \n"), ("other.csv", "a,b\n1,2")], "file string, body string")
    assert [(r.symbol, r.close) for r in csv_bodies(bodies, "file", "body").collect()] == want
    assert [r.name for r in csv_bodies(bodies, "file", "body", "listing").collect()] == ['say "hi", all', None]


def test_order_is_checked_across_blocks(spark):
    times = [5, 4, 6, 3, None, 2, 7, 7, 1, 8]
    df = spark.createDataFrame([("A", i, t) for i, t in enumerate(times)] + [("B", 3, 1)], "k string, id long, t long")
    for block in (1, 2, 3, 100):
        totals = ordered_counts(df, ["k"], "t", "id", {}, block).groupBy("k").agg(F.sum("rows"), F.sum("unsorted"))
        assert {tuple(r) for r in totals.collect()} == {("A", 10, 3), ("B", 1, 0)}
