"""Position schedule and change-feed jobs against SQL, plus hand-built cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loadsmith.operators import schedules as sch
from loadsmith.operators.changes import apply_changes, commit_groups, track_changes
from loadsmith.plans import positions as p

from .conftest import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (p.position_period_counts, p.POSITION_PERIOD_COUNTS_SQL),
    (p.payment_date_series, p.PAYMENT_DATE_SERIES_SQL),
    (p.repayment_schedule, p.REPAYMENT_SCHEDULE_SQL),
    (p.schedule_rejected_positions, p.SCHEDULE_REJECTED_POSITIONS_SQL),
    (p.repayment_cashflow_by_quarter, p.REPAYMENT_CASHFLOW_BY_QUARTER_SQL),
    (p.apply_position_changes, p.APPLY_POSITION_CHANGES_SQL),
    (p.changes_update_as_insert, p.CHANGES_UPDATE_AS_INSERT_SQL),
    (p.changes_update_else_insert, p.CHANGES_UPDATE_ELSE_INSERT_SQL),
    (p.committed_change_groups, p.COMMITTED_CHANGE_GROUPS_SQL),
    (p.track_position_change_kinds, p.TRACK_POSITION_CHANGE_KINDS_SQL),
    (p.tag_position_changes, p.TAG_POSITION_CHANGES_SQL),
    (p.quarantine_rejected_changes, p.QUARANTINE_REJECTED_CHANGES_SQL),
])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), sql, root)


D = dt.date.fromisoformat
SCHEDULES = [  # made-up positions: start, end, interval, nominal, kind -> (date, nominal, amount) rows
    ("2024-01-15", "2024-10-15", 3, "1000", 3, [("2024-01-15", "1000", "333.33"), ("2024-04-15", "666.67", "333.33"),
                                               ("2024-07-15", "333.34", "333.33"), ("2024-10-15", "0", "333.34")]),
    ("2024-01-15", "2025-01-15", 6, "1000", 1, [("2024-01-15", "1000", "0"), ("2024-07-15", "1000", "0"),
                                               ("2025-01-15", "0", "1000")]),
    ("2023-01-30", "2023-05-30", 1, "100", 4, [("2023-01-30", "100", "25"), ("2023-02-28", "75", "25"),
                                             ("2023-03-31", "50", "25"), ("2023-04-30", "25", "25"),
                                             ("2023-05-30", "0", "25")]),
    ("2024-01-15", "2024-09-01", 3, "500", 3, [("2024-01-15", "500", "250"), ("2024-04-15", "250", "250"),
                                              ("2024-09-01", "0", "250")]),
    ("2024-01-15", "2024-03-15", 1, "0.05", 3, [("2024-01-15", "0.05", "0.03"), ("2024-02-15", "0.02", "0.03"),
                                               ("2024-03-15", "0", "0.02")]),
    ("2024-01-15", "2024-02-15", 3, "100", 1, [("2024-01-15", "100", "0")]),
    ("2023-01-30", "2023-02-28", 1, "100", 1, [("2023-01-30", "100", "0"), ("2023-02-28", "100", "0")]),
    ("2024-01-15", "2024-02-15", 3, "100", 3, "rejected"),
    ("2024-01-15", "2024-01-15", 1, "100", 3, []),
]


def test_schedules_hand_built(spark):
    rows = [(i, D("2024-01-01"), 1, 1, Decimal(nom), k, D(e), D(s), kind)
            for i, (s, e, k, nom, kind, _) in enumerate(SCHEDULES)]
    positions = spark.createDataFrame(rows, p.POSITIONS_SCHEMA)
    out, rejects = sch.repayment_schedule(positions, ["position_id"])
    got = {}
    for r in out.orderBy("position_id", "period").collect():
        got.setdefault(r.position_id, []).append((r.payment_date, r.nominal_eur_val, r.amount_eur_val))
    rejected = {r.position_id for r in rejects.collect()}
    for i, (*_, expected) in enumerate(SCHEDULES):
        if expected == "rejected":
            assert i in rejected and i not in got
        else:
            assert got.get(i, []) == [(D(d), Decimal(n), Decimal(a)) for d, n, a in expected]
    long_last = out.where("position_id = 3 AND period = 2").first()
    assert long_last.month == 9
    stepped, _ = sch.repayment_schedule(positions, ["position_id"], stepped_calendar=True)
    assert stepped.where("position_id = 3 AND period = 2").first().month == 7


def test_schedule_sums_to_nominal(spark, sf001):
    rows = p.repayment_schedule(spark, sf001)
    per = rows.where("period >= 1").groupBy("position_id").agg(F.sum("amount_eur_val").alias("s"),
                                                               F.max("period").alias("n"))
    check = per.join(spark.read.parquet(f"{sf001}/positions.parquet"), "position_id") \
        .where(F.col("amortization_type_tr").isin(3, 4))
    assert check.where(F.col("s") != F.col("nominal_eur_val")).count() == 0
    last = rows.join(per, "position_id").where(F.col("period") == F.col("n")) \
        .join(spark.read.parquet(f"{sf001}/positions.parquet").select("position_id", "first_payment_date"),
              "position_id")
    assert last.where((F.col("payment_date") != F.col("first_payment_date"))
                      | (F.col("nominal_eur_val") != 0)).count() == 0


def _target_and_changes(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "key long, value string")
    changes = spark.createDataFrame(  # made-up change rows
        [(1, "A", 1, 1), (2, None, 2, 2), (3, "c", 0, 3), (4, "d", 1, 4), (5, "e", 3, 5)],
        "key long, value string, op int, seq long")
    return target, changes


@pytest.mark.parametrize("mode, expected", [
    ("update", [(1, "A"), (3, "c")]),
    ("update_as_insert", [(1, "a"), (1, "A"), (3, "c"), (4, "d")]),
    ("update_else_insert", [(1, "A"), (3, "c"), (4, "d")]),
])
def test_change_modes(spark, mode, expected):
    target, changes = _target_and_changes(spark)
    valid = changes.where("op IN (0, 1, 2)")
    out = apply_changes(target, valid, "key", "seq", ["value"], mode)
    assert sorted(map(tuple, out.collect())) == sorted(expected)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    a = p.changes_update_else_insert(spark, sf001).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = p.changes_update_else_insert(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_change_tracking(spark):
    state = spark.createDataFrame([(1, "a")], "key long, value string")
    rows = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 2, "x"), (4, 2, "x"), (5, 1, "a")],
                                 "seq long, key long, value string")
    got = [r.kind for r in track_changes(rows, state, "key", "seq", ["value"]).orderBy("seq").collect()]
    assert got == ["unchanged", "update", "insert", "unchanged", "update"]


def test_commit_groups(spark):
    markers = ["CONTINUE", "COMMIT_AFTER", "CONTINUE", "ROLLBACK_BEFORE", "COMMIT_BEFORE", "ROLLBACK_AFTER", "CONTINUE"]
    df = spark.createDataFrame([(1, i + 1, m) for i, m in enumerate(markers)], "batch long, seq long, marker string")
    kept = [r.seq for r in commit_groups(df, "batch", "seq").orderBy("seq").collect()]
    assert kept == [1, 2, 4, 7]


@pytest.mark.parametrize("width", [1, 2, 3, 1000])
def test_bucketed_windows_cross_bucket_edges(spark, width):
    markers = ["CONTINUE", "COMMIT_AFTER", "CONTINUE", "ROLLBACK_BEFORE", "COMMIT_BEFORE", "ROLLBACK_AFTER", "CONTINUE"]
    df = spark.createDataFrame([(1, i + 1, m) for i, m in enumerate(markers)], "batch long, seq long, marker string")
    kept = [r.seq for r in commit_groups(df, "batch", "seq", width=width).orderBy("seq").collect()]
    assert kept == [1, 2, 4, 7]
    state = spark.createDataFrame([(1, "a")], "key long, value string")
    rows = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 2, "x"), (4, 2, "x"), (5, 1, "a")],
                                 "seq long, key long, value string")
    got = [r.kind for r in track_changes(rows, state, "key", "seq", ["value"], width=width).orderBy("seq").collect()]
    assert got == ["unchanged", "update", "insert", "unchanged", "update"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_small_buckets_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    changes = spark.read.parquet(f"{root}/position_changes.parquet")
    positions = spark.read.parquet(f"{root}/positions.parquet")
    lo = changes.agg(F.min("change_seq")).first()[0]
    shifted = changes.withColumn("change_seq", F.col("change_seq") - lo)
    kept = commit_groups(shifted, "batch_id", "change_seq", width=7).select(
        (F.col("change_seq") + lo).alias("change_seq"), "batch_id", "position_id", "op")
    assert_same_rows(kept, p.COMMITTED_CHANGE_GROUPS_SQL, root)
    kinds = track_changes(shifted.where("op IN (0, 1)"), positions, "position_id", "change_seq",
                          p.CHANGE_VALUES, width=5).select(
        (F.col("change_seq") + lo).alias("change_seq"), "position_id", "kind")
    assert_same_rows(kinds, p.TRACK_POSITION_CHANGE_KINDS_SQL, root)
