"""Upserted tables: replayed batches change nothing, late revisions land, streams restart cleanly."""

import datetime as dt

from marketlake.streaming.upserts import bar_store, fx_hour_store, hourly_view, merge_bars, merge_fx_hours, stream_bars, stream_fx_hourly

COLS = "bar_id long, symbol string, ts timestamp, open double, high double, low double, close double, " \
       "adjusted_close double, volume long, loaded_at timestamp"


def bar(i, sym, day, close, loaded):
    return (i, sym, dt.datetime(2024, 1, day, 20), close, close, close, close, close, 10, dt.datetime(2024, 1, loaded))


def test_replayed_batch_and_late_revision(spark, tmp_path):
    store = bar_store(spark, str(tmp_path / "bars"))
    b1 = spark.createDataFrame([bar(1, "AAA", 2, 1.0, 2), bar(2, "aaa ", 3, 2.0, 3)], COLS)
    b2 = spark.createDataFrame([bar(3, "AAA", 2, 9.0, 21), bar(3, "AAA", 2, 9.0, 21)], COLS)
    assert merge_bars(store, b1, "b1")
    first = sorted(store.read().collect())
    assert not merge_bars(store, b1, "b1")
    assert sorted(store.read().collect()) == first
    merge_bars(store, b2, "b2")
    got = {r.ts.day: r.close for r in store.read().collect()}
    assert got == {2: 9.0, 3: 2.0}
    # Re-applying a batch under a new id is idempotent too.
    merge_bars(store, b2, "b2-again")
    assert {r.ts.day: r.close for r in store.read().collect()} == got


def test_fx_hours_merge_counts_distinct_ticks(spark, tmp_path):
    store = fx_hour_store(spark, str(tmp_path / "fx"))
    schema = "tick_id long, pair string, quote_time string, bid double, ask double, mid double, source string"
    t1 = spark.createDataFrame([(1, "EURUSD", "2024-01-02T10:05:00Z", 1.0, 1.2, None, "a"),
                                (2, "EURUSD", "2024-01-02T10:50:00Z", None, 1.3, None, "a")], schema)
    late = spark.createDataFrame([(3, "EURUSD", "2024-01-02T10:30:00Z", 1.1, 1.4, None, "a"),
                                  (2, "EURUSD", "2024-01-02T10:50:00Z", None, 1.3, None, "a")], schema)
    merge_fx_hours(store, t1, "t1")
    merge_fx_hours(store, late, "t2")
    r = hourly_view(store.read()).collect()[0]
    assert (r.bid, r.ask, r.n_ticks) == (1.1, 1.3, 3)


def test_stream_restart_neither_loses_nor_doubles(spark, tmp_path):
    src = tmp_path / "src"
    spark.createDataFrame([bar(1, "AAA", 2, 1.0, 2)], COLS).write.parquet(str(src / "part1"))
    root = str(tmp_path / "stream")
    stream_bars(spark, str(src / "part1"), root)
    first = stream_bars(spark, str(src / "part1"), root).collect()
    assert len(first) == 1 and first[0].close == 1.0


def test_batch_rewrites_only_its_partitions(spark, tmp_path):
    store = bar_store(spark, str(tmp_path / "years"))
    old = spark.createDataFrame([(1, "AAA", dt.datetime(2023, 6, 1, 20), 1.0, 1.0, 1.0, 1.0, 1.0, 10,
                                  dt.datetime(2023, 6, 2))], COLS)
    merge_bars(store, old.unionByName(spark.createDataFrame([bar(2, "AAA", 2, 2.0, 3)], COLS)), "first")
    assert store.manifest() == {"2023": 1, "2024": 1}
    # A late revision of a 2024 bar: the 2023 folder is left where it is and still read.
    merge_bars(store, spark.createDataFrame([bar(3, "AAA", 2, 5.0, 20)], COLS), "late")
    assert store.manifest() == {"2023": 1, "2024": 2}
    got = {(r.ts.year, r.bar_id, r.close) for r in store.read().collect()}
    assert got == {(2023, 1, 1.0), (2024, 3, 5.0)}


def test_many_batches_do_not_rewrite_the_whole_partition_each_time(spark, tmp_path):
    store = bar_store(spark, str(tmp_path / "many"))
    written = 0
    for i in range(8):
        merge_bars(store, spark.createDataFrame([bar(i, f"S{i}", 2, float(i), 3), bar(10 + i, "AAA", 2, float(i), 3 + i)], COLS), f"b{i}")
        written += spark.read.parquet(f"{tmp_path}/many/v={store.version():06d}").filter("symbol <> 'AAA'").count()
    assert written == 1 + 2 + 1 + 4 + 1 + 2 + 1 + 8
    merge_bars(store, spark.createDataFrame([bar(99, "AAA", 2, -1.0, 2)], COLS), "early revision")
    got = {r.symbol: r.close for r in store.read().collect()}
    assert got == {"AAA": 7.0, **{f"S{i}": float(i) for i in range(8)}} and store.read().count() == 9


def test_small_files_share_a_micro_batch(spark, tmp_path):
    src = str(tmp_path / "files")
    spark.createDataFrame([bar(i, f"S{i}", 2, 1.0, 2) for i in range(6)], COLS).repartition(6, "bar_id").write.parquet(src)
    assert stream_bars(spark, src, str(tmp_path / "files_out")).count() == 6
    assert bar_store(spark, str(tmp_path / "files_out/table")).version() == 1


def test_small_tick_files_share_a_micro_batch(spark, tmp_path):
    src = str(tmp_path / "ticks")
    rows = [(i, "EURUSD", f"2024-01-02T1{i % 2}:0{i}:00Z", 1.0 + i, None, None, "a") for i in range(6)]
    schema = "tick_id long, pair string, quote_time string, bid double, ask double, mid double, source string"
    spark.createDataFrame(rows, schema).repartition(6, "tick_id").write.parquet(src)
    got = {r.ts.hour: (r.bid, r.n_ticks) for r in stream_fx_hourly(spark, src, str(tmp_path / "ticks_out")).collect()}
    assert sorted(got.values()) == [(5.0, 3), (6.0, 3)]
    assert fx_hour_store(spark, str(tmp_path / "ticks_out/table")).version() == 1
