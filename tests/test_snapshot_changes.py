"""Late snapshot loads and the change log of snapshots."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from loadsmith.plans import snapshot_changes as changes
from loadsmith.plans.dimension import counterparty_history_rebuild, quarantined_snapshot_rows
from loadsmith.session import new_location
from loadsmith.sources.tables import read_table

from .conftest import assert_same_rows, data_dir


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("parts", [1, 4096])
def test_change_log(spark, folder, parts):
    root = f"{data_dir()}/{folder}"
    assert_same_rows(changes.counterparty_change_log(spark, root, parts), changes.COUNTERPARTY_CHANGE_LOG_SQL, root)


@pytest.mark.parametrize("folder,late", [("sf0.01", 4), ("odd", 1), ("odd", 6), ("odd", 12)])
def test_late_load_gives_the_history_of_the_right_order(spark, folder, late):
    root, out = f"{data_dir()}/{folder}", new_location(spark, "late")
    rows = changes.late_counterparty_load(spark, root, late, out).cache()
    old, new = spark.read.parquet(f"{out}/history"), spark.read.parquet(f"{out}/corrected/history")
    assert same(new, counterparty_history_rebuild(spark, root))
    dates = ["bus_key", "valid_from", "valid_to"]
    expected_old = old.select(*dates).exceptAll(new.select(*dates))
    expected_new = new.select(*dates).exceptAll(old.select(*dates))
    assert rows.count() > 0
    assert same(rows.where("change <> 'added'").select("bus_key", "valid_from", F.col("old_valid_to")), expected_old)
    assert same(rows.where("change <> 'removed'").select("bus_key", "valid_from", F.col("new_valid_to")), expected_new)


def test_loads_in_any_order(spark):
    """Made-up snapshots with absent, conflicting and returning keys, taken in by chance order."""
    rng = random.Random(5)
    rows = []
    for load in range(1, 8):
        for key in range(40):
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                rows.append((load, rng.randrange(3), f"K{key}", rng.choice("AB"), "S", None, None))
    snapshots = spark.createDataFrame(rows, read_table(spark, f"{data_dir()}/odd", "cpty_snapshot").schema).where("load_id <> 5").cache()
    calendar = spark.range(1, 8).select(F.col("id").alias("load_id"), F.expr("timestamp_ntz'2024-01-01' + make_dt_interval(cast(id as int))").alias("load_ts"))
    times = {r.load_id: r.load_ts for r in calendar.collect()}
    conflicts = quarantined_snapshot_rows(snapshots).select("load_id", "bus_key").distinct().cache()
    whole = changes.scd_history(snapshots, calendar, changes.KEY, changes.TRACKED_ATTRIBUTES).select(*changes.HISTORY_COLUMNS)
    history, order = whole.limit(0), list(times)
    rng.shuffle(order)
    for n, load in enumerate(order):
        known = F.col("load_id").isin(order[:n])
        _, _, history = changes.add_late_load(history, snapshots, load, times[load], calendar.where(known), conflicts.where(known),
                                              new_location(spark, "late"))
    assert same(history, whole)
