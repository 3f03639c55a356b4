"""Documents, times, changes and streams that need care; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadsmith.functions.dates import decode_time
from loadsmith.operators.changes import apply_changes
from loadsmith.plans import counterparties, daily
from loadsmith.session import new_location
from loadsmith.sources.tables import read_table
from loadsmith.streaming.common import stream_table

BODY = "<currency>EUR</currency>"


def test_times_beyond_the_calendar_are_null(spark):
    rows = [("200000000", "year"), ("2000000000", "month"), ("999999999", "day"), ("9000", "year"), ("99999999999", "day"), ("1", "day")]
    times = spark.createDataFrame(rows, "value string, type string").select(decode_time(
        F.col("value"), F.col("type"), F.lit("UTC"), F.lit(dt.date(2024, 1, 1))).alias("t")).collect()
    assert [r.t for r in times] == [None] * 5 + [dt.datetime(2024, 1, 2)]


@pytest.mark.parametrize("mode", ["update", "update_as_insert"])
def test_an_insert_appends_one_row_also_for_repeated_keys(spark, mode):
    target = spark.createDataFrame([(1, 10, "a"), (1, 11, "b"), (2, 20, "c")], "k long, v long, other string")
    changes = spark.createDataFrame([(1, 1, 0, 99)], "k long, seq long, op int, v long")
    once = apply_changes(target, changes, "k", "seq", ["v"], mode)
    assert once.count() == 4 and apply_changes(once, changes, "k", "seq", ["v"], mode).count() == 5


def test_streams_read_files_and_folders(spark, sf001):
    feed = read_table(spark, sf001, "trade_feed")
    for layout in ("folder", "landing"):
        root = new_location(spark, layout)
        if layout == "folder":
            feed.repartition(3).write.parquet(f"{root}/trade_feed.parquet")
        else:
            for k in range(2):
                feed.where(F.col("row_id") % 2 == k).write.parquet(f"{root}/trade_feed-{k}.parquet")
        feed.limit(1).write.parquet(f"{root}/trade_feed_errors.parquet")
        query = (stream_table(spark, root, "trade_feed").writeStream.format("memory").queryName(f"seen_{layout}")
                 .option("checkpointLocation", new_location(spark, "progress")).trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table(f"seen_{layout}").count() == feed.count()


def test_daily_load_replaces_its_day(spark, sf001):
    out = new_location(spark, "daily_twice")
    assert daily.daily_trade_load(spark, sf001, out).count() == daily.daily_trade_load(spark, sf001, out).count()


def test_lookup_is_kept_between_runs(spark, sf001):
    first, again = (counterparties.materialize_preferred_matchcodes(spark, sf001) for _ in range(2))
    assert first.inputFiles() == again.inputFiles()
    assert counterparties.materialize_preferred_matchcodes(spark, sf001, refresh=True).inputFiles() != first.inputFiles()
