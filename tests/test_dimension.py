"""Counterparty dimension jobs against SQL, the hand-built three-load case and history laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadsmith.plans import dimension as d
from loadsmith.session import new_location

from .conftest import assert_same_rows, duck


@pytest.mark.parametrize("job, sql", [
    (d.counterparty_row_hash, d.COUNTERPARTY_ROW_HASH_SQL),
    (d.snapshot_dimension_alignment, d.SNAPSHOT_DIMENSION_ALIGNMENT_SQL),
    (d.counterparty_load_classification, d.COUNTERPARTY_LOAD_CLASSIFICATION_SQL),
    (d.route_snapshot_groups, d.ROUTE_SNAPSHOT_GROUPS_SQL),
    (d.counterparty_terminations, d.COUNTERPARTY_TERMINATIONS_SQL),
    (d.counterparty_dimension_load, d.COUNTERPARTY_DIMENSION_LOAD_SQL),
    (d.counterparties_active_as_of, d.COUNTERPARTIES_ACTIVE_AS_OF_SQL),
    (d.dimension_version_heads, d.DIMENSION_VERSION_HEADS_SQL),
    (d.dimension_integrity_check, d.DIMENSION_INTEGRITY_CHECK_SQL),
    (d.snapshot_load_profile, d.SNAPSHOT_LOAD_PROFILE_SQL),
])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), sql, root)


def test_stored_hashes_match_row_hash(spark, sf001):
    dim = spark.read.parquet(f"{sf001}/dim_counterparty.parquet")
    from loadsmith.functions.hashing import row_hash
    bad = dim.where(F.col("md5_hash") != row_hash("status", "segment", "country_code", "rating")).count()
    assert bad == 0


def test_hash_separates_null_positions(spark):
    from loadsmith.functions.hashing import row_hash
    df = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    a, b = [r.h for r in df.select(row_hash("x", "y").alias("h")).collect()]
    assert a != b


def _write_case(spark, folder):
    t = [dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 29), dt.datetime(2024, 3, 31)]
    loads = [  # made-up snapshots: t1 {A:x,B:x,C:x}; t2 {A:x,B:y,D:NULL}; t3 {A:x,B:y,C:x,D:x}
        (1, [("A", "x"), ("B", "x"), ("C", "x")]),
        (2, [("A", "x"), ("B", "y"), ("D", None)]),
        (3, [("A", "x"), ("B", "y"), ("C", "x"), ("D", "x")]),
    ]
    rows = [(lid, 100 + lid, k, v, "S", "PL", "A") for lid, keys in loads for k, v in keys]
    spark.createDataFrame(rows, "load_id long, msg_id long, bus_key string, status string, "
                                "segment string, country_code string, rating string") \
        .write.parquet(f"{folder}/cpty_snapshot.parquet")
    spark.createDataFrame([(i + 1, ts, "FULL") for i, ts in enumerate(t)],
                          "load_id long, load_ts timestamp_ntz, load_kind string") \
        .write.parquet(f"{folder}/load_calendar.parquet")
    spark.createDataFrame([], d.DIMENSION_SCHEMA).write.parquet(f"{folder}/dim_counterparty.parquet")
    return t


def test_three_loads_hand_built(spark, tmp_path):
    t = _write_case(spark, str(tmp_path))
    expected = {  # key, status, flag, from, to
        ("A", "x", "Y", t[0], None), ("B", "x", "N", t[0], t[1]), ("C", "x", "N", t[0], t[1]),
        ("B", "y", "Y", t[1], None), ("D", None, "N", t[1], t[2]), ("C", "x", "Y", t[2], None),
        ("D", "x", "Y", t[2], None)}
    rebuilt = d.counterparty_history_rebuild(spark, str(tmp_path)).collect()
    assert {(r.bus_key, r.status, r.active_flag, r.valid_from, r.valid_to) for r in rebuilt} == expected
    replayed = d.counterparty_dimension_replay(spark, str(tmp_path)).collect()
    assert {(r.bus_key, r.status, r.active_flag, r.valid_from, r.valid_to) for r in replayed} == expected
    assert len({r.taba_ldd_id for r in replayed}) == 7
    per_load = {r.load_id: (r.active, r.opened, r.closed, r.reactivated)
                for r in d.active_counterparties_per_load(spark, str(tmp_path)).collect()}
    assert per_load == {1: (3, 3, 0, 0), 2: (3, 2, 2, 0), 3: (4, 2, 1, 1)}


def _history_columns(df):
    return df.select("bus_key", "status", "segment", "country_code", "rating", "md5_hash",
                     "active_flag", "valid_from", "valid_to")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rebuild_equals_repeated_loads(spark, request, which):
    root = request.getfixturevalue(which)
    rebuilt = d.counterparty_history_rebuild(spark, root)
    empty = spark.createDataFrame([], d.DIMENSION_SCHEMA)
    replayed = d.replay_loads(spark, root, empty, new_location(spark, "test", "replay"))
    a = sorted(map(tuple, _history_columns(rebuilt).collect()), key=repr)
    b = sorted(map(tuple, _history_columns(replayed).collect()), key=repr)
    assert a == b


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_replay_laws(spark, request, which):
    root = request.getfixturevalue(which)
    replayed = d.counterparty_dimension_replay(spark, root)
    stored = spark.read.parquet(f"{root}/dim_counterparty.parquet")
    assert replayed.select("taba_ldd_id").distinct().count() == replayed.count()
    assert replayed.join(stored.select("taba_ldd_id"), "taba_ldd_id", "left_semi").count() == stored.count()
    new = replayed.join(stored.select("bus_key").distinct(), "bus_key", "left_anti")
    assert new.groupBy("bus_key").agg(F.count_if(F.col("active_flag") == "Y").alias("n")) \
        .where("n > 1").count() == 0


def test_active_counts_match_versions(spark, sf001):
    history = d.counterparty_history_rebuild(spark, sf001).collect()
    got = {r.load_id: r for r in d.active_counterparties_per_load(spark, sf001).collect()}
    calendar = duck(sf001).execute("SELECT load_id, load_ts FROM load_calendar").fetchall()
    by_key = {}
    for v in history:
        by_key.setdefault(v.bus_key, []).append(v)
    for lid, ts in calendar:
        active = sum(1 for v in history if v.valid_from <= ts and (v.valid_to is None or v.valid_to > ts))
        opened = sum(1 for v in history if v.valid_from == ts)
        closed = sum(1 for v in history if v.valid_to == ts)
        react = 0
        for vs in by_key.values():
            vs = sorted(vs, key=lambda v: v.valid_from)
            react += sum(1 for a, b in zip(vs, vs[1:]) if b.valid_from == ts and a.valid_to < ts)
        r = got[lid]
        assert (r.active, r.opened, r.closed, r.reactivated) == (active, opened, closed, react)


def _md5(values):
    import hashlib
    text = "".join("N" if v is None else f"{len(v)}:{v}" for v in values)
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def _replay_by_hand(root):
    """Apply every load to the stored dimension row by row, as the load rules state."""
    con = duck(root)
    cols = ["taba_ldd_id", "msg_id", "bus_key", "md5_hash", "status", "segment", "country_code", "rating",
            "active_flag", "valid_from", "valid_to"]
    dim = [dict(zip(cols, r)) for r in con.execute(f"SELECT {', '.join(cols)} FROM dim_counterparty").fetchall()]
    loads = con.execute("SELECT load_id, load_ts FROM load_calendar ORDER BY load_ts").fetchall()
    snap = con.execute("SELECT DISTINCT load_id, msg_id, bus_key, status, segment, country_code, rating "
                       "FROM cpty_snapshot WHERE bus_key IS NOT NULL").fetchall()
    for load_id, ts in loads:
        rows = {}
        for r in snap:
            if r[0] == load_id:
                rows.setdefault(r[2], []).append(r)
        latest = {}
        for v in dim:
            if v["bus_key"] not in latest or v["taba_ldd_id"] > latest[v["bus_key"]]["taba_ldd_id"]:
                latest[v["bus_key"]] = v
        top = max([v["taba_ldd_id"] for v in dim], default=0)
        opened = []
        for key, found in rows.items():
            if len(found) > 1:
                continue
            _, msg, _, *attrs = found[0]
            h, last = _md5(attrs), latest.get(key)
            if last is not None and last["active_flag"] == "Y" and last["md5_hash"] == h:
                continue
            if last is not None and last["active_flag"] == "Y":
                last["active_flag"], last["valid_to"] = "N", ts
            opened.append((key, msg, h, attrs))
        for key, last in latest.items():
            if key not in rows and last["active_flag"] == "Y":
                last["active_flag"], last["valid_to"] = "N", ts
        for i, (key, msg, h, attrs) in enumerate(sorted(opened, key=lambda o: o[0].encode("utf-8"))):
            dim.append(dict(zip(cols, [top + i + 1, msg, key, h, *attrs, "Y", ts, None])))
    return sorted((tuple(v[c] for c in cols) for v in dim), key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_replay_matches_loads_applied_by_hand(spark, request, which):
    root = request.getfixturevalue(which)
    got = sorted(map(tuple, d.counterparty_dimension_replay(spark, root).collect()), key=repr)
    assert got == _replay_by_hand(root)
