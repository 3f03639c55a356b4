"""Laws the jobs keep whatever the data: row counts of lookups, idempotent reloads,
results independent of partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loadsmith.plans import counterparties as c
from loadsmith.plans import dimension as d
from loadsmith.plans import trades as t
from loadsmith.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lookups_keep_row_count(spark, request, which):
    root = request.getfixturevalue(which)
    feed_rows = read_table(spark, root, "trade_feed").count()
    assert c.resolve_feed_counterparty(spark, root).count() == feed_rows
    assert c.feed_account_attributes(spark, root).count() == feed_rows
    assert c.feed_direct_account_check(spark, root).count() == feed_rows
    distinct_trades = read_table(spark, root, "trades").select("sor_trans_id").distinct().count()
    assert t.trade_account_segment(spark, root).count() == distinct_trades


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reloading_a_snapshot_changes_nothing(spark, request, which):
    root = request.getfixturevalue(which)
    lid, ts = d.calendar_load(spark, root, None)
    snapshot = read_table(spark, root, "cpty_snapshot").where(F.col("load_id") == lid)
    once = d.counterparty_dimension_load(spark, root)
    twice = d.apply_snapshot(spark, once, snapshot, ts)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


@pytest.mark.parametrize("job", [t.trade_surrogate_keys, c.resolve_feed_counterparty, d.counterparty_history_rebuild,
                                 t.trade_contract_lateral])
def test_results_do_not_depend_on_partition_count(spark, sf001, job):
    a = sorted(map(tuple, job(spark, sf001).collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        b = sorted(map(tuple, job(spark, sf001).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
