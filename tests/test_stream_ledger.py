"""The position ledger against a plain pass over all changes in order, however they are cut into micro-batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loadsmith.plans.positions import CHANGE_VALUES, committed_change_groups, quarantine_rejected_changes
from loadsmith.session import new_location
from loadsmith.sources.tables import SCHEMAS, read_table
from loadsmith.streaming.ledger import stream_ledger_rejects, stream_position_ledger

from .conftest import as_multiset, data_dir


def plain_ledger(spark, root, source=None):
    committed = {r.change_seq for r in committed_change_groups(spark, source or root).collect()}
    values = lambda r: tuple(r[v] for v in CHANGE_VALUES)
    state = {r.position_id: values(r) for r in read_table(spark, root, "positions").collect()}
    rows = []
    for r in sorted(read_table(spark, source or root, "position_changes").collect(), key=lambda r: r.change_seq):
        if r.change_seq not in committed or r.op not in (0, 1, 2):
            continue
        old = state.pop(r.position_id, None)
        if r.op != 2:
            state[r.position_id] = values(r)
        kind = (("missing" if old is None else "delete") if r.op == 2
                else "insert" if old is None else "unchanged" if old == values(r) else "update")
        rows.append((r.change_seq, r.batch_id, r.position_id, kind, old and old[0], None if r.op == 2 else r.nominal_eur_val))
    return as_multiset(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_at_once(spark, folder):
    root = f"{data_dir()}/{folder}"
    assert as_multiset(stream_position_ledger(spark, root).collect()) == plain_ledger(spark, root)


@pytest.mark.parametrize("interleaved", [False, True])
def test_groups_open_across_micro_batches(spark, interleaved):
    """Any cut gives the same ledger, also if batches alternate row by row (made up from the given changes)."""
    root, changed = f"{data_dir()}/odd", new_location(spark, "changes")
    changes = read_table(spark, root, "position_changes")
    if interleaved:
        changes = changes.withColumn("batch_id", F.pmod(F.xxhash64("change_seq"), F.lit(3))).withColumn("position_id", F.pmod("position_id", F.lit(40)))
    changes.select(*[F.col(c).cast(SCHEMAS["position_changes"][c].dataType) for c in changes.columns]).write.parquet(f"{changed}/position_changes.parquet")
    changes = read_table(spark, changed, "position_changes")
    source, out = new_location(spark, "arrivals"), new_location(spark, "ledger")
    edges = [0, *changes.select(F.percentile("change_seq", [0.13, 0.4, 0.41, 0.77])).first()[0], 1 << 62]
    for n, (low, high) in enumerate(zip(edges, edges[1:])):
        changes.where((F.col("change_seq") > low) & (F.col("change_seq") <= high)).coalesce(1).write.parquet(f"{source}/position_changes-{n}.parquet")
        if n != 1:  # the run after that finds two parts
            got = stream_position_ledger(spark, root, out=out, source=source, max_files=1)
    assert as_multiset(got.collect()) == plain_ledger(spark, root, changed)
    assert as_multiset(stream_position_ledger(spark, root, out=out, source=source).collect()) == plain_ledger(spark, root, changed)
    assert stream_ledger_rejects(spark, out).count() == quarantine_rejected_changes(spark, changed).count()
