"""The business-day load, atomic publishing and file-by-file idempotent loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadsmith.plans import daily as dl
from loadsmith.plans import feed as f
from loadsmith.sources.sinks import LoadCheckFailed, publish_load, read_published

from .conftest import assert_same_rows


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_daily_load_publishes_new_trades(spark, sf001):
    new = dl.daily_trade_load(spark, sf001)
    clean = f.validate_trade_feed(spark, sf001)
    resent = f.feed_resent_rows(spark, sf001).select("row_id")
    expected = clean.where("error_flag IS NULL").join(resent, "row_id", "left_anti").count()
    assert new.count() == expected
    assert new.select("sor_trans_id").distinct().count() == expected


def test_failed_check_publishes_nothing(spark, sf001, tmp_path):
    out = str(tmp_path)
    outputs = {"a": spark.range(5), "b": spark.range(3)}
    publish_load(spark, out, "ok", outputs, {"fine": lambda staged: True})
    with pytest.raises(LoadCheckFailed):
        publish_load(spark, out, "bad", {"a": spark.range(7), "b": spark.range(1)},
                     {"never": lambda staged: False})
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("id", T.LongType())])
    assert read_published(spark, out, "a", schema).count() == 5
    assert read_published(spark, out, "b", schema).count() == 3


def test_publish_reports_visible_rows(spark, sf001):
    got = {r.output: r.rows for r in dl.publish_load_atomically(spark, sf001).collect()}
    assert got["clean_feed"] == spark.read.parquet(f"{sf001}/trade_feed.parquet").count()


def test_file_loads_are_idempotent(spark, sf001, tmp_path):
    table = str(tmp_path / "clean")
    files = sorted(r.source_file for r in spark.read.parquet(f"{sf001}/trade_feed.parquet")
                   .select("source_file").distinct().collect())
    half = files[: len(files) // 2]
    dl.load_feed_files(spark, sf001, table, half)
    dl.load_feed_files(spark, sf001, table, half[:3])
    dl.load_feed_files(spark, sf001, table, files[len(files) // 3:])
    dl.load_feed_files(spark, sf001, table, files[:5])
    loaded = dl.read_loaded_feed(spark, table)
    assert _rows(loaded) == _rows(f.validate_trade_feed(spark, sf001))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_file_loads_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(dl.load_feed_files_idempotent(spark, root), f.VALIDATE_TRADE_FEED_SQL, root)


def test_file_without_rows_replaces_its_earlier_rows(spark, sf001, tmp_path):
    feed = spark.read.parquet(f"{sf001}/trade_feed.parquet")
    gone = feed.agg(F.min("source_file")).first()[0]
    later, table = str(tmp_path / "later"), str(tmp_path / "clean")
    feed.where(F.col("source_file") != gone).write.parquet(f"{later}/trade_feed.parquet")
    dl.load_feed_files(spark, sf001, table)
    dl.load_feed_files(spark, later, table, [gone])
    assert _rows(dl.read_loaded_feed(spark, table)) == _rows(f.validate_trade_feed(spark, later))


def _days(spark, root):
    rows = spark.read.parquet(f"{root}/trade_feed.parquet").select(F.to_date("received_at").alias("d")).distinct()
    return sorted(r.d for r in rows.collect())


def test_daily_load_of_single_days(spark, sf001, tmp_path):
    out = str(tmp_path)
    whole = {tuple(r) for r in dl.daily_trade_load(spark, sf001).collect()}
    days = _days(spark, sf001)
    first = dl.daily_trade_load(spark, sf001, out, day=days[0])
    ids = {r.row_id for r in spark.read.parquet(f"{sf001}/trade_feed.parquet")
           .where(F.to_date("received_at") == F.lit(days[0])).collect()}
    assert {tuple(r) for r in first.collect()} == {r for r in whole if r[0] in ids}
    dl.daily_trade_load(spark, sf001, out)
    again = dl.daily_trade_load(spark, sf001, out, day=days[-1]).collect()
    assert len(again) == len(whole) and {tuple(r) for r in again} == whole


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_catch_up_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(dl.trade_history_catch_up(spark, root), dl.TRADE_HISTORY_CATCH_UP_SQL, root)


def test_history_day_by_day_equals_one_pass(spark, tmp_path):
    # Made-up feed rows of one code on three days; stored trades know the code too.
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    raw = [(i, dt.datetime(2024, 1, d, 9), "f", "C1", "20240101", str(price), "1", "5", "ABCD")
           for i, d, price in [(1, 1, 10), (2, 1, 11), (3, 2, 12), (4, 3, 13), (5, 3, 10)]]
    feed = spark.createDataFrame(raw, "row_id long, received_at timestamp_ntz, source_file string, trans_code string, "
                                      "trade_date string, trade_price string, trade_qty string, net_amount string, "
                                      "product_type string")
    for name in ["counterparty_code", "cpty_code_type", "isin", "remarks"]:
        feed = feed.withColumn(name, F.lit(None).cast("string"))
    feed.write.parquet(f"{root}/trade_feed.parquet")
    spark.createDataFrame([(7, "C1", "EFG", dt.datetime(2023, 12, 1))],
                          "sor_trans_id long, sor_trans_code string, product_type string, trade_time timestamp_ntz") \
        .withColumn("trade_qty", F.lit(1).cast("decimal(8,0)")).write.parquet(f"{root}/trades.parquet")
    spark.createDataFrame([], "ucndg string").write.parquet(f"{root}/accounts.parquet")
    spark.createDataFrame([], "matchcode string").write.parquet(f"{root}/matchcodes.parquet")
    for d in [1, 2, 3, 2, 3]:
        history = dl.trade_history_catch_up(spark, root, out, day=dt.date(2024, 1, d))
    got = {r.row_id: (r.last_origin, r.last_id) for r in history.collect()}
    # Row 5 repeats row 1 and is not taken.
    assert got == {1: ("stored", 7), 2: ("stored", 7), 3: ("feed", 2), 4: ("feed", 3)}
    assert _rows(history) == _rows(dl.trade_history_catch_up(spark, root))
