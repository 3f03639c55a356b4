"""Pending trades found by a join of two streams, whichever side arrives first."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loadsmith.session import new_location
from loadsmith.sources.tables import read_table
from loadsmith.streaming.pending import STREAM_PENDING_TRADES_SQL, stream_pending_trades

from .conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_at_once(spark, folder):
    root = f"{data_dir()}/{folder}"
    assert_same_rows(stream_pending_trades(spark, root), STREAM_PENDING_TRADES_SQL, root)


@pytest.mark.parametrize("first,second", [("trades", "deal_status"), ("deal_status", "trades")])
def test_one_side_ahead_with_restarts(spark, first, second):
    root, source, out = f"{data_dir()}/odd", new_location(spark, "arrivals"), new_location(spark, "pending")
    times = {"trades": "tv_tstamp", "deal_status": "staged_at"}
    for name in (first, second):  # the second stream starts only after the first has wholly arrived
        table, late = read_table(spark, root, name), F.col(times[name]) >= F.lit("2024-01-01").cast("timestamp_ntz")
        table.where(~late | late.isNull()).coalesce(1).write.parquet(f"{source}/{name}-0.parquet")
        if name == first:
            read_table(spark, root, second).limit(0).write.parquet(f"{source}/{second}-9.parquet")
        stream_pending_trades(spark, root, out=out, source=source)
        table.where(late).coalesce(1).write.parquet(f"{source}/{name}-1.parquet")
        got = stream_pending_trades(spark, root, out=out, source=source)
    assert_same_rows(got, STREAM_PENDING_TRADES_SQL, root)
    assert_same_rows(stream_pending_trades(spark, root, out=out, source=source), STREAM_PENDING_TRADES_SQL, root)


def test_rows_without_partners_are_forgotten(spark):
    source, out = new_location(spark, "arrivals"), new_location(spark, "pending")
    trade = "sor_trans_id long, dealid long, product_type string, tv_tstamp timestamp_ntz"
    flag = "dealid long, product_type string, status_flag string, staged_at timestamp_ntz"
    put = lambda name, n, rows, shape: spark.createDataFrame(rows, "_at string, " + shape.rsplit(",", 1)[0]).withColumn(
        shape.rsplit(",", 1)[1].split()[0], F.col("_at").cast("timestamp_ntz")).coalesce(1).write.parquet(f"{source}/{name}-{n}.parquet")
    run = lambda: sorted(r.sor_trans_id for r in stream_pending_trades(spark, source, 2, "1 day", out, source).collect())
    put("trades", 0, [("2024-01-01", 1, 7, "FX"), ("2024-01-01", 2, 8, "FX")], trade)
    put("deal_status", 0, [("2024-01-02", 7, "FX", "N"), ("2024-01-04", 8, "FX", "N"), ("2024-01-01", 8, "FX", "n")], flag)
    assert run() == [1]
    put("trades", 1, [("2024-03-01", 3, 9, "FX")], trade)
    put("deal_status", 1, [("2024-03-02", 9, "FX", "N")], flag)
    assert run() == [1, 3]
    put("deal_status", 2, [("2024-01-02", 8, "FX", "N")], flag)  # two months late
    assert run() == [1, 3]
