"""Position jobs: repayment schedules and the position change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import whole_months
from ..operators import schedules as sch
from ..operators.changes import (apply_changes, commit_groups, split_rejects, tag_operations,
                                 track_changes)
from ..session import new_location
from ..sources.sinks import append_rows, read_back, write_error_log, write_table
from ..sources.tables import SCHEMAS, read_table

POSITION_KEYS = ["position_id", "actual_date", "instrument_isin_key", "custody_account_key"]
CHANGE_VALUES = ["nominal_eur_val", "interval_type", "amortization_type_tr"]

SCHEDULE_SCHEMA = T.StructType([
    T.StructField("position_id", T.LongType()), T.StructField("actual_date", T.DateType()),
    T.StructField("instrument_isin_key", T.LongType()), T.StructField("custody_account_key", T.LongType()),
    T.StructField("period", T.IntegerType()), T.StructField("payment_date", T.DateType()),
    T.StructField("nominal_eur_val", T.DecimalType(17, 2)), T.StructField("amount_eur_val", T.DecimalType(17, 2)),
    T.StructField("year", T.IntegerType()), T.StructField("quarter", T.IntegerType()),
    T.StructField("month", T.IntegerType())])

REJECT_SCHEMA = T.StructType([T.StructField("position_id", T.LongType()),
                              T.StructField("reason", T.StringType())])


def _periods(positions: DataFrame) -> DataFrame:
    s, e, k = F.col("last_payment_date"), F.col("first_payment_date"), F.col("interval_type")
    return (positions.where(sch.schedulable(s, e) & (k > 0))
            .withColumn("months", whole_months(s, e))
            .withColumn("periods", sch.period_count(s, e, k)))


def position_period_counts(spark: SparkSession, root: str) -> DataFrame:
    """Whole months, payment periods and equal instalment of each expandable position."""
    p = _periods(read_table(spark, root, "positions"))
    return p.select("position_id", "months", "periods",
                    sch.instalment(F.col("nominal_eur_val"), F.col("periods"),
                                   F.col("amortization_type_tr")).alias("instalment"))


_SQL_MONTHS = """(12 * (year(first_payment_date) - year(last_payment_date)) + month(first_payment_date)
   - month(last_payment_date) - CASE WHEN day(first_payment_date) >= day(last_payment_date)
   OR (first_payment_date = last_day(first_payment_date) AND last_payment_date = last_day(last_payment_date))
   THEN 0 ELSE 1 END)"""

_SQL_PERIODS = f"""
SELECT *, CAST({_SQL_MONTHS} AS INTEGER) AS months, CAST({_SQL_MONTHS} // interval_type AS INTEGER) AS periods
FROM positions WHERE last_payment_date IS NOT NULL AND first_payment_date IS NOT NULL
  AND first_payment_date > last_payment_date AND interval_type > 0
"""

_SQL_INSTALMENT = """CASE WHEN nominal_eur_val IS NULL THEN NULL
  WHEN amortization_type_tr IN (3, 4) AND periods > 0 THEN
    CAST(sign(CAST(nominal_eur_val * 100 AS BIGINT)) * ((abs(CAST(nominal_eur_val * 100 AS BIGINT)) * 2 + periods)
         // (2 * periods)) AS DECIMAL(18, 0)) * 0.01
  WHEN amortization_type_tr IN (3, 4) THEN NULL ELSE 0 END"""

POSITION_PERIOD_COUNTS_SQL = f"""
SELECT position_id, months, periods, CAST({_SQL_INSTALMENT} AS DECIMAL(17, 2)) AS instalment
FROM ({_SQL_PERIODS})
"""


def payment_date_series(spark: SparkSession, root: str) -> DataFrame:
    """Payment dates (periods 0..n, the last moved to the end date) with calendar parts."""
    positions = read_table(spark, root, "positions").where(F.col("interval_type") > 0)
    out = sch.payment_dates(positions, "last_payment_date", "first_payment_date", "interval_type")
    return out.select("position_id", "period", "payment_date",
                      F.year("payment_date").alias("year"), F.quarter("payment_date").alias("quarter"),
                      F.month("payment_date").alias("month"))


_SQL_STEPS = f"""
WITH RECURSIVE p AS ({_SQL_PERIODS}),
s AS (SELECT position_id, 0 AS i, last_payment_date AS d FROM p WHERE periods >= 1
      UNION ALL
      SELECT s.position_id, s.i + 1,
             CAST(CASE WHEN s.d = last_day(s.d) THEN last_day(CAST(s.d + to_months(p.interval_type) AS DATE))
                       ELSE s.d + to_months(p.interval_type) END AS DATE)
      FROM s JOIN p ON p.position_id = s.position_id WHERE s.i + 1 < p.periods)
"""

PAYMENT_DATE_SERIES_SQL = f"""
{_SQL_STEPS}
SELECT position_id, CAST(period AS INTEGER) AS period, payment_date, CAST(year(payment_date) AS INTEGER) AS year,
       CAST(quarter(payment_date) AS INTEGER) AS quarter, CAST(month(payment_date) AS INTEGER) AS month
FROM (SELECT position_id, i AS period, d AS payment_date FROM s
      UNION ALL SELECT position_id, periods, first_payment_date FROM p WHERE periods >= 1)
"""


def schedule_and_rejects(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return sch.repayment_schedule(read_table(spark, root, "positions"), POSITION_KEYS)


def repayment_schedule(spark: SparkSession, root: str, target: str | None = None,
                       rejects: str | None = None) -> DataFrame:
    """Expand positions into schedule rows appended to the schedule table; rejects aside."""
    target = target or new_location(spark, "schedules", "repayment_schedule")
    rejects = rejects or new_location(spark, "schedules", "rejected_positions")
    rows, bad = schedule_and_rejects(spark, root)
    append_rows(rows, target)
    write_error_log(bad, rejects)
    return read_back(spark, target, SCHEDULE_SCHEMA)


_SQL_SCHEDULE = f"""
WITH RECURSIVE p AS (
  SELECT *, {_SQL_INSTALMENT} AS a FROM ({_SQL_PERIODS})
  WHERE nominal_eur_val IS NOT NULL AND NOT (periods = 0 AND coalesce(amortization_type_tr IN (3, 4), false))),
s AS (SELECT position_id, 0 AS i, last_payment_date AS d FROM p
      UNION ALL
      SELECT s.position_id, s.i + 1,
             CAST(CASE WHEN s.d = last_day(s.d) THEN last_day(CAST(s.d + to_months(p.interval_type) AS DATE))
                       ELSE s.d + to_months(p.interval_type) END AS DATE)
      FROM s JOIN p ON p.position_id = s.position_id WHERE s.i + 1 < greatest(p.periods, 2)),
r AS (SELECT p.*, s.i AS period, s.d AS payment_date,
             CASE WHEN p.periods >= 1 THEN p.nominal_eur_val - s.i * p.a ELSE p.nominal_eur_val END AS nom,
             CASE WHEN p.periods >= 1 THEN p.a ELSE 0 END AS amt
      FROM p JOIN s ON s.position_id = p.position_id
      WHERE (p.periods >= 1 AND s.i < p.periods) OR (p.periods = 0 AND s.d <= p.first_payment_date)
      UNION ALL
      SELECT p.*, p.periods, p.first_payment_date, 0, p.nominal_eur_val - (p.periods - 1) * p.a
      FROM p WHERE p.periods >= 1)
SELECT position_id, actual_date, instrument_isin_key, custody_account_key, CAST(period AS INTEGER) AS period,
       payment_date, CAST(nom AS DECIMAL(17, 2)) AS nominal_eur_val, CAST(amt AS DECIMAL(17, 2)) AS amount_eur_val,
       CAST(year(payment_date) AS INTEGER) AS year, CAST(quarter(payment_date) AS INTEGER) AS quarter,
       CAST(month(payment_date) AS INTEGER) AS month
FROM r
"""

REPAYMENT_SCHEDULE_SQL = _SQL_SCHEDULE


def schedule_rejected_positions(spark: SparkSession, root: str) -> DataFrame:
    """Positions that cannot be expanded into a schedule, with the first reason that applies."""
    _, bad = schedule_and_rejects(spark, root)
    return bad.select("position_id", "reason")


SCHEDULE_REJECTED_POSITIONS_SQL = """
SELECT position_id, CASE WHEN interval_type IS NULL THEN 'interval_null'
                         WHEN interval_type <= 0 THEN 'interval_not_positive'
                         WHEN nominal_eur_val IS NULL THEN 'nominal_null'
                         ELSE 'no_whole_period' END AS reason
FROM positions
WHERE last_payment_date IS NOT NULL AND first_payment_date IS NOT NULL AND first_payment_date > last_payment_date
  AND (interval_type IS NULL OR interval_type <= 0 OR nominal_eur_val IS NULL
       OR (amortization_type_tr IN (3, 4) AND (12 * (year(first_payment_date) - year(last_payment_date))
           + month(first_payment_date) - month(last_payment_date)
           - CASE WHEN day(first_payment_date) >= day(last_payment_date)
                  OR (first_payment_date = last_day(first_payment_date)
                      AND last_payment_date = last_day(last_payment_date)) THEN 0 ELSE 1 END)
           // interval_type = 0))
"""


def repayment_cashflow_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled repayments (periods >= 1) per calendar quarter across all positions."""
    rows, _ = schedule_and_rejects(spark, root)
    return (rows.where(F.col("period") >= 1).groupBy("year", "quarter")
            .agg(F.count_distinct("position_id").alias("positions"),
                 F.sum("amount_eur_val").cast("decimal(27,2)").alias("total_amount")))


REPAYMENT_CASHFLOW_BY_QUARTER_SQL = f"""
SELECT year, quarter, count(DISTINCT position_id) AS positions, CAST(sum(amount_eur_val) AS DECIMAL(27, 2)) AS total_amount
FROM ({_SQL_SCHEDULE}) WHERE period >= 1 GROUP BY year, quarter
"""

POSITIONS_SCHEMA = SCHEMAS["positions"]
CHANGES_SCHEMA = SCHEMAS["position_changes"]


def _apply(spark: SparkSession, root: str, mode: str, out: str | None) -> DataFrame:
    out = out or new_location(spark, "positions", mode)
    positions = read_table(spark, root, "positions")
    forwarded, rejected = split_rejects(read_table(spark, root, "position_changes"))
    write_error_log(rejected, f"{out}/rejected_changes")
    state = apply_changes(positions, forwarded, "position_id", "change_seq", CHANGE_VALUES, mode)
    path = write_table(state, f"{out}/positions")
    return read_back(spark, path, POSITIONS_SCHEMA)


def apply_position_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Positions after their latest valid change: insert appends, update replaces, delete removes."""
    return _apply(spark, root, "update", out)


def changes_update_as_insert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Positions after their latest valid change, updates appended as new rows."""
    return _apply(spark, root, "update_as_insert", out)


def changes_update_else_insert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Positions upserted with their latest valid change; deletes remove the key."""
    return _apply(spark, root, "update_else_insert", out)


_SQL_LATEST_CHANGE = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY position_id ORDER BY change_seq DESC) AS rn
                          FROM position_changes WHERE op IN (0, 1, 2)) WHERE rn = 1)
"""
_P_COLS = "position_id, actual_date, instrument_isin_key, custody_account_key, nominal_eur_val, interval_type, first_payment_date, last_payment_date, amortization_type_tr"
_NEW_ROW = ("c.position_id, NULL::DATE, NULL::BIGINT, NULL::BIGINT, c.nominal_eur_val, c.interval_type, "
            "NULL::DATE, NULL::DATE, c.amortization_type_tr")
_REPLACED = ("p.position_id, p.actual_date, p.instrument_isin_key, p.custody_account_key, c.nominal_eur_val, "
             "c.interval_type, p.first_payment_date, p.last_payment_date, c.amortization_type_tr")

APPLY_POSITION_CHANGES_SQL = f"""
{_SQL_LATEST_CHANGE}
SELECT {", ".join("p." + x for x in _P_COLS.split(", "))} FROM positions p LEFT JOIN c USING (position_id)
WHERE c.op IS NULL OR c.op = 0
UNION ALL SELECT {_REPLACED} FROM positions p JOIN c USING (position_id) WHERE c.op = 1
UNION ALL SELECT {_NEW_ROW} FROM c WHERE c.op = 0
"""

CHANGES_UPDATE_AS_INSERT_SQL = f"""
{_SQL_LATEST_CHANGE}
SELECT {", ".join("p." + x for x in _P_COLS.split(", "))} FROM positions p LEFT JOIN c USING (position_id)
WHERE c.op IS NULL OR c.op <> 2
UNION ALL SELECT {_NEW_ROW} FROM c WHERE c.op IN (0, 1)
"""

CHANGES_UPDATE_ELSE_INSERT_SQL = f"""
{_SQL_LATEST_CHANGE}
SELECT {", ".join("p." + x for x in _P_COLS.split(", "))} FROM positions p LEFT JOIN c USING (position_id)
WHERE c.op IS NULL
UNION ALL SELECT {_REPLACED} FROM positions p JOIN c USING (position_id) WHERE c.op IN (0, 1)
UNION ALL SELECT {_NEW_ROW} FROM c WHERE c.op IN (0, 1) AND c.position_id NOT IN (SELECT position_id FROM positions)
"""


def committed_change_groups(spark: SparkSession, root: str) -> DataFrame:
    """Changes of committed transaction groups, per batch in sequence order."""
    changes = read_table(spark, root, "position_changes")
    return commit_groups(changes, "batch_id", "change_seq").select("change_seq", "batch_id", "position_id", "op")


def track_position_change_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Each insert or update change marked insert, update or unchanged against the evolving state."""
    changes = read_table(spark, root, "position_changes").where(F.col("op").isin(0, 1))
    positions = read_table(spark, root, "positions")
    return track_changes(changes, positions, "position_id", "change_seq", CHANGE_VALUES) \
        .select("change_seq", "position_id", "kind")


TRACK_POSITION_CHANGE_KINDS_SQL = """
WITH c AS (SELECT *, lag(struct_pack(nominal_eur_val, interval_type, amortization_type_tr))
                     OVER (PARTITION BY position_id ORDER BY change_seq) AS prev
           FROM position_changes WHERE op IN (0, 1))
SELECT c.change_seq, c.position_id,
       CASE WHEN c.prev IS NULL AND p.position_id IS NULL THEN 'insert'
            WHEN coalesce(c.prev, struct_pack(nominal_eur_val := p.nominal_eur_val, interval_type := p.interval_type,
                                              amortization_type_tr := p.amortization_type_tr))
                 IS NOT DISTINCT FROM struct_pack(nominal_eur_val := c.nominal_eur_val, interval_type := c.interval_type,
                                                  amortization_type_tr := c.amortization_type_tr)
            THEN 'unchanged' ELSE 'update' END AS kind
FROM c LEFT JOIN positions p ON p.position_id = c.position_id
"""


def tag_position_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each change tagged 0 insert, 1 update, 2 delete or 3 reject against the stored positions."""
    changes = read_table(spark, root, "position_changes")
    positions = read_table(spark, root, "positions")
    return tag_operations(changes, positions, "position_id").select("change_seq", "position_id", "op", "tag")


TAG_POSITION_CHANGES_SQL = """
SELECT c.change_seq, c.position_id, c.op,
       CAST(CASE WHEN c.op IS NULL OR c.op NOT IN (0, 1, 2) THEN 3
                 WHEN c.op = 0 AND e.position_id IS NOT NULL THEN 3
                 WHEN c.op IN (1, 2) AND e.position_id IS NULL THEN 3 ELSE c.op END AS INTEGER) AS tag
FROM position_changes c LEFT JOIN (SELECT DISTINCT position_id FROM positions) e ON e.position_id = c.position_id
"""


def quarantine_rejected_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rejected changes to the error log; the rest forwarded to be applied."""
    out = out or new_location(spark, "positions", "change_quarantine")
    forwarded, rejected = split_rejects(read_table(spark, root, "position_changes"))
    write_error_log(rejected, f"{out}/rejected")
    write_table(forwarded, f"{out}/forwarded")
    return read_back(spark, f"{out}/rejected", CHANGES_SCHEMA)


QUARANTINE_REJECTED_CHANGES_SQL = """
SELECT * FROM position_changes WHERE op IS NULL OR op NOT IN (0, 1, 2)
"""

COMMITTED_CHANGE_GROUPS_SQL = """
WITH m AS (SELECT *, coalesce(marker IN ('COMMIT_BEFORE', 'ROLLBACK_BEFORE'), false) AS bf,
                  coalesce(marker IN ('COMMIT_AFTER', 'ROLLBACK_AFTER'), false) AS af FROM position_changes),
     s AS (SELECT *, bf OR coalesce(lag(af) OVER (PARTITION BY batch_id ORDER BY change_seq), true) AS st FROM m),
     g AS (SELECT *, sum(CAST(st AS INTEGER)) OVER (PARTITION BY batch_id ORDER BY change_seq
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gid,
                  lead(st) OVER (PARTITION BY batch_id ORDER BY change_seq) AS nst,
                  lead(marker) OVER (PARTITION BY batch_id ORDER BY change_seq) AS nmk FROM s),
     o AS (SELECT batch_id, gid, CASE WHEN af THEN marker WHEN nmk IN ('COMMIT_BEFORE', 'ROLLBACK_BEFORE') THEN nmk
                                      ELSE 'COMMIT' END AS outcome
           FROM g WHERE nst IS NULL OR nst)
SELECT g.change_seq, g.batch_id, g.position_id, g.op FROM g JOIN o USING (batch_id, gid)
WHERE starts_with(o.outcome, 'COMMIT')
"""

PLAN_CHANGES_SCHEMA = T.StructType([
    T.StructField("position_id", T.LongType()), T.StructField("period", T.IntegerType()),
    T.StructField("change", T.StringType()),
    *[T.StructField(f"{side}_payment_date", T.DateType()) for side in ("old", "new")],
    *[T.StructField(f"{side}_{c}", T.DecimalType(17, 2)) for c in ("nominal", "amount") for side in ("old", "new")]])


def compare_plans(old: DataFrame, new: DataFrame) -> DataFrame:
    """Payments that only one of two repayment plans has, or that differ between them."""
    keys, values = ["position_id", "period"], ["payment_date", "nominal", "amount"]

    def side(plan: DataFrame, name: str) -> DataFrame:
        return plan.select(*keys, F.col("payment_date").alias(f"{name}_payment_date"),
                           F.col("nominal_eur_val").alias(f"{name}_nominal"),
                           F.col("amount_eur_val").alias(f"{name}_amount"), F.lit(True).alias(f"in_{name}"))

    both = side(old, "old").join(side(new, "new"), keys, "full")
    same = F.lit(True)
    for v in values:
        same = same & F.col(f"old_{v}").eqNullSafe(F.col(f"new_{v}"))
    change = (F.when(F.col("in_new").isNull(), "removed").when(F.col("in_old").isNull(), "added")
              .when(~same, "altered"))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*PLAN_CHANGES_SCHEMA.fieldNames()))


def repayment_plan_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the committed position changes and list every payment that they remove, add or alter.

    Writes the new positions, their repayment plan, the rejected changes and
    the positions that can't be scheduled.
    """
    out = out or new_location(spark, "schedules", "plan_changes")
    committed = commit_groups(read_table(spark, root, "position_changes"), "batch_id", "change_seq")
    forwarded, rejected = split_rejects(committed)
    write_error_log(rejected, f"{out}/rejected_changes")
    positions = read_table(spark, root, "positions")
    state = apply_changes(positions, forwarded, "position_id", "change_seq", CHANGE_VALUES, "update_else_insert")
    current = read_back(spark, write_table(state, f"{out}/positions"), POSITIONS_SCHEMA)
    plan, unscheduled = sch.repayment_schedule(current, POSITION_KEYS)
    write_error_log(unscheduled, f"{out}/rejected_positions")
    new = read_back(spark, write_table(plan, f"{out}/plan"), SCHEDULE_SCHEMA)
    old, _ = schedule_and_rejects(spark, root)
    path = write_table(compare_plans(old, new), f"{out}/changes")
    return read_back(spark, path, PLAN_CHANGES_SCHEMA)
