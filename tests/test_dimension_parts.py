"""The dimension in buckets against the dimension rewritten by every load."""

from __future__ import annotations

import os

import pytest

from loadsmith.plans.dimension import counterparty_dimension_replay
from loadsmith.plans.dimension_parts import BucketedDimension, counterparty_dimension_bucketed
from loadsmith.session import new_location
from loadsmith.sources.tables import read_table

from .conftest import data_dir

VALUES = ["msg_id", "bus_key", "md5_hash", "status", "segment", "country_code", "rating", "active_flag", "valid_from", "valid_to"]


@pytest.mark.parametrize("folder,buckets", [("sf0.001", 1000), ("odd", 3)])
def test_equals_the_replay(spark, folder, buckets):
    root = f"{data_dir()}/{folder}"
    got = counterparty_dimension_bucketed(spark, root, buckets).cache()
    expected = counterparty_dimension_replay(spark, root).select(*VALUES)
    assert got.select(*VALUES).exceptAll(expected).count() == 0 and expected.exceptAll(got.select(*VALUES)).count() == 0
    rows = got.collect()
    assert len({r.taba_ldd_id for r in rows}) == len(rows)
    assert len({(r.bus_key, r.bucket) for r in rows}) == len({r.bus_key for r in rows})
    times = {}
    for r in rows:
        times.setdefault(r.bucket, set()).add(r.rewritten_at)
    changes = {}
    for r in rows:
        changes.setdefault(r.bucket, []).extend(t for t in (r.valid_from, r.valid_to) if t and t.year >= 2024)
    assert all(times[b] == {max(changes[b], default=None)} for b in times)


def test_untouched_buckets_keep_their_files(spark, sf001):
    path = new_location(spark, "bucketed")
    table = BucketedDimension(spark, path, 50)
    dimension = read_table(spark, sf001, "dim_counterparty").limit(200).cache()
    table.write(dimension, None)
    files = lambda: {f for f in table.read().inputFiles()}
    before = files()
    active = dimension.where("active_flag = 'Y'").orderBy("bus_key").collect()
    # The snapshot repeats all active counterparties but one, which is closed; its values are taken from the dimension.
    rows = [(1, r.msg_id, r.bus_key, r.status, r.segment, r.country_code, r.rating) for r in active[1:]]
    snapshot = spark.createDataFrame(rows, read_table(spark, sf001, "cpty_snapshot").schema)
    latest = read_table(spark, sf001, "load_calendar").first().load_ts
    changed = table.apply(snapshot, latest)
    assert len(changed) == 1 and len(before - files()) == len([f for f in before if f"bucket={changed[0]}/" in f])
    assert table.apply(snapshot, latest) == [] and os.path.exists(path.removeprefix("file:"))
