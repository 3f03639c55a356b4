"""Streaming jobs: final results equal the batch jobs, across restarts and late data."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from loadsmith.plans import dimension as d
from loadsmith.plans import feed as f
from loadsmith.plans import trades as t
from loadsmith.streaming import jobs as s

from .conftest import assert_same_rows, duck


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _split(root, name, folder, order_by, parts=2, descending=False):
    """Copy a table into ``parts`` files of the stream folder, in ``order_by`` order."""
    table = pq.read_table(f"{root}/{name}.parquet").sort_by([(order_by, "descending" if descending else "ascending")])
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        paths.append((path, chunk))
    return paths


def test_feed_ingest_survives_restarts(spark, sf001, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(source)
    parts = _split(sf001, "trade_feed", source, "received_at", 3)
    for path, chunk in parts[:2]:
        pq.write_table(chunk, path)
    s.feed_stream_ingest(spark, sf001, out=out, source=source)
    s.feed_stream_ingest(spark, sf001, out=out, source=source)
    pq.write_table(parts[2][1], parts[2][0])
    clean = s.feed_stream_ingest(spark, sf001, out=out, source=source)
    assert clean.count() == clean.select("row_id").distinct().count()
    assert _rows(clean) == _rows(f.validate_trade_feed(spark, sf001))
    errors = s.feed_stream_errors(spark, out)
    assert errors.count() == clean.where("error_flag = 'E'").count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feed_ingest_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(s.feed_stream_ingest(spark, root), f.VALIDATE_TRADE_FEED_SQL, root)


def test_last_trade_stream_with_late_high_ids(spark, sf001, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(source)
    parts = _split(sf001, "trades", source, "sor_trans_id", 2, descending=True)
    pq.write_table(parts[1][1], parts[1][0])
    s.stream_last_trade_per_code(spark, sf001, out=out, source=source)
    pq.write_table(parts[0][1], parts[0][0])
    final = s.stream_last_trade_per_code(spark, sf001, out=out, source=source)
    assert _rows(final) == _rows(t.last_trade_per_code(spark, sf001))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_position_upserts_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(s.stream_position_upserts(spark, root), s.STREAM_POSITION_UPSERTS_SQL, root)


def test_position_upserts_in_batches(spark, sf001, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(source)
    for path, chunk in _split(sf001, "position_changes", source, "change_seq", 3):
        pq.write_table(chunk, path)
        s.stream_position_upserts(spark, sf001, out=out, source=source)
    final = s.stream_position_upserts(spark, sf001, out=out, source=source)
    assert_same_rows(final, s.STREAM_POSITION_UPSERTS_SQL, sf001)


def test_hourly_counts_close_after_watermark(spark, sf001, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(source)
    parts = _split(sf001, "trade_feed", source, "received_at", 2)
    pq.write_table(parts[1][1], parts[1][0])
    first = {tuple(r) for r in s.feed_volume_by_hour_stream(spark, sf001, out=out, source=source).collect()}
    pq.write_table(parts[0][1], parts[0][0])  # every row of this file is behind the watermark
    second = {tuple(r) for r in s.feed_volume_by_hour_stream(spark, sf001, out=out, source=source).collect()}
    assert first == second
    later = duck(sf001).execute(f"""
        SELECT trans_code, time_bucket(INTERVAL 1 HOUR, received_at) AS h, count(*) FROM trade_feed
        WHERE received_at >= (SELECT min(received_at) FROM read_parquet('{parts[1][0]}'))
        GROUP BY 1, 2""").fetchall()
    closed_until = max(r[2] for r in first)
    expected = {(c, h, n) for c, h, n in later if h < closed_until}
    got = {(r[0], r[1], r[3]) for r in first}
    assert got == expected and got


def test_counterparty_stream_equals_replay(spark, sf001):
    streamed = s.stream_counterparty_loads(spark, sf001)
    assert _rows(streamed) == _rows(d.counterparty_dimension_replay(spark, sf001))


def test_counterparty_stream_load_by_load(spark, sf001, tmp_path):
    import pyarrow.compute as pc
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(source)
    table = pq.read_table(f"{sf001}/cpty_snapshot.parquet")
    loads = sorted(set(table.column("load_id").to_pylist()))
    for i, chunk in enumerate([loads[:3], loads[3:7], loads[7:]]):
        for lid in chunk:
            part = table.filter(pc.equal(table.column("load_id"), lid))
            pq.write_table(part, os.path.join(source, f"cpty_snapshot-{lid:03d}.parquet"))
        streamed = s.stream_counterparty_loads(spark, sf001, out=out, source=source)
    assert _rows(streamed) == _rows(d.counterparty_dimension_replay(spark, sf001))


def test_position_upserts_rewrite_only_touched_buckets(spark, sf001, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(source)
    parts = _split(sf001, "position_changes", source, "change_seq", 4)
    for path, chunk in parts:
        pq.write_table(chunk.slice(0, 3), path)
        s.stream_position_upserts(spark, sf001, out=out, source=source, buckets=16)
    commits = spark.read.parquet(f"{out}/table/commits")
    assert commits.groupBy("epoch").count().agg({"count": "max"}).first()[0] <= 3
    final = s.stream_position_upserts(spark, sf001, out=out, source=source, buckets=16)
    assert final.count() == final.select("position_id").distinct().count()


def test_counterparty_stream_with_loads_split_across_batches(spark, sf001, tmp_path):
    import pyarrow.compute as pc
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(source)
    table = pq.read_table(f"{sf001}/cpty_snapshot.parquet")
    for lid in sorted(set(table.column("load_id").to_pylist())):
        part = table.filter(pc.equal(table.column("load_id"), lid))
        half = part.num_rows // 2
        for j, chunk in enumerate([part.slice(0, half), part.slice(half)]):
            pq.write_table(chunk, os.path.join(source, f"cpty_snapshot-{lid:03d}-{j}.parquet"))
            s.stream_counterparty_loads(spark, sf001, out=out, source=source)
    streamed = s.stream_counterparty_loads(spark, sf001, out=out, source=source)
    assert _rows(streamed) == _rows(d.counterparty_dimension_replay(spark, sf001))


def test_late_snapshot_rows_are_reported(spark, sf001, tmp_path):
    import pyarrow.compute as pc
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(source)
    table = pq.read_table(f"{sf001}/cpty_snapshot.parquet")
    calendar = pq.read_table(f"{sf001}/load_calendar.parquet").sort_by("load_ts").column("load_id").to_pylist()
    filled = [x for x in calendar if x in set(table.column("load_id").to_pylist())]
    first = table.filter(pc.equal(table.column("load_id"), filled[0]))
    pq.write_table(first.slice(0, 5), os.path.join(source, "cpty_snapshot-000.parquet"))
    pq.write_table(table.filter(pc.equal(table.column("load_id"), filled[1])), os.path.join(source, "cpty_snapshot-001.parquet"))
    before = _rows(s.stream_counterparty_loads(spark, sf001, out=out, source=source))
    assert s.late_counterparty_rows(spark, out).count() == 0
    pq.write_table(first.slice(5), os.path.join(source, "cpty_snapshot-002.parquet"))
    assert _rows(s.stream_counterparty_loads(spark, sf001, out=out, source=source)) == before
    assert s.late_counterparty_rows(spark, out).count() == first.num_rows - 5


def test_rejected_changes_are_logged_once(spark, sf001, tmp_path):
    s.stream_position_upserts(spark, sf001, out=str(tmp_path))
    s.stream_position_upserts(spark, sf001, out=str(tmp_path))
    rejected = duck(sf001).execute("SELECT count(*) FROM position_changes WHERE op IS NULL OR op NOT IN (0, 1, 2)").fetchone()[0]
    assert s.stream_rejected_changes(spark, str(tmp_path)).count() == rejected
