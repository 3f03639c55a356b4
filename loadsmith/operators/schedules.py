"""Repayment schedules in closed form: no loop, no UDF and no shuffle.

A position with start S, end E, interval k months and nominal P has
n = whole months from S to E div k periods.  Amortizing kinds repay
A = P / n rounded half up to cents each period; other kinds repay everything
at the end.  Rows i = 0..n-1 are dated S stepped i*k months (month ends stay
month ends), with balance P - i*A and amount A; row n is dated E with balance
0 and amount P - (n-1)*A.  Row 0 is the opening balance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import whole_months, with_stepped_dates

# Amortization kinds that repay in equal instalments; any other kind is a bullet.
AMORTIZING_KINDS = [3, 4]
MONEY = "decimal(17,2)"


def period_count(start: Column, end: Column, months: Column) -> Column:
    """Whole payment intervals between two dates."""
    return F.when(months > 0, F.floor(whole_months(start, end) / months)).cast("int")


def instalment(nominal: Column, periods: Column, kind: Column) -> Column:
    """Equal principal per period for amortizing kinds, 0 for bullets, NULL when impossible."""
    amortizing = kind.isin(*AMORTIZING_KINDS)
    return (F.when(nominal.isNull(), F.lit(None))
            .when(amortizing & (periods > 0), F.round(nominal / periods, 2))
            .when(amortizing, F.lit(None))
            .otherwise(F.lit(0))).cast(MONEY)


def schedulable(start: Column, end: Column) -> Column:
    """Positions with both dates and an end after the start get a schedule (or a reject)."""
    return start.isNotNull() & end.isNotNull() & (end > start)


def reject_reason(months: Column, nominal: Column, periods: Column, kind: Column) -> Column:
    """Why a schedulable position cannot be expanded, or NULL."""
    return (F.when(months.isNull(), F.lit("interval_null"))
            .when(months <= 0, F.lit("interval_not_positive"))
            .when(nominal.isNull(), F.lit("nominal_null"))
            .when((periods == 0) & kind.isin(*AMORTIZING_KINDS), F.lit("no_whole_period")))


def schedule_rows(dates: Column, end: Column, nominal: Column, periods: Column, amount: Column,
                  stepped_calendar: bool = False) -> Column:
    """Array of (period, payment_date, nominal_eur_val, amount_eur_val, calendar_date) structs.

    ``dates`` holds the stepped dates of periods 0..n (two dates for a bullet
    without a whole period).  ``calendar_date`` is the date that year, quarter
    and month come from: the emitted date, or with ``stepped_calendar`` the
    stepped date of the final period before it moves to the end date.
    """
    full = periods >= 1
    last = F.when(full, periods).otherwise(F.lit(1))

    def row(i: Column) -> Column:
        final = full & (i == periods)
        day = F.when(final, end).otherwise(F.try_element_at(dates, i + 1))
        balance = F.when(final, F.lit(0)).when(full, nominal - i * amount).otherwise(nominal)
        paid = F.when(final, nominal - (periods - 1) * amount).when(full, amount).otherwise(F.lit(0))
        calendar = F.try_element_at(dates, i + 1) if stepped_calendar else day
        return F.struct(i.alias("period"), day.alias("payment_date"),
                        balance.cast(MONEY).alias("nominal_eur_val"), paid.cast(MONEY).alias("amount_eur_val"),
                        calendar.alias("calendar_date"))

    rows = F.transform(F.sequence(F.lit(0), last), row)
    return F.filter(rows, lambda r: r["payment_date"] <= end)


def payment_dates(df: DataFrame, start: str, end: str, months: str) -> DataFrame:
    """One row per payment (period, payment_date): S stepped by the interval, the last moved to E.

    Positions without a whole period give no rows.
    """
    s, e, k = F.col(start), F.col(end), F.col(months)
    n = period_count(s, e, k)
    staged = with_stepped_dates(df.where(schedulable(s, e)).withColumn("_n", n).where(F.col("_n") >= 1),
                                s, k, F.col("_n"), "_dates")
    series = F.concat(F.col("_dates"), F.array(e))
    return staged.select("*", F.posexplode(series).alias("period", "payment_date")) \
        .withColumn("period", F.col("period").cast("int")).drop("_dates", "_n")


def repayment_schedule(positions: DataFrame, keep: list[str], start: str = "last_payment_date",
                       end: str = "first_payment_date", months: str = "interval_type",
                       nominal: str = "nominal_eur_val", kind: str = "amortization_type_tr",
                       stepped_calendar: bool = False) -> tuple[DataFrame, DataFrame]:
    """(schedule rows, rejected positions) for every position.

    Schedule columns: ``keep``, period, payment_date, nominal_eur_val,
    amount_eur_val, year, quarter, month (of the emitted date, or with
    ``stepped_calendar`` of the final period's stepped date).
    """
    s, e, k, p, kd = F.col(start), F.col(end), F.col(months), F.col(nominal), F.col(kind)
    base = positions.where(schedulable(s, e)).select(
        *keep, s.alias("_s"), e.alias("_e"), k.alias("_k"), p.alias("_p"), kd.alias("_kind"))
    n = period_count(F.col("_s"), F.col("_e"), F.col("_k"))
    base = base.withColumn("_n", n)
    reason = reject_reason(F.col("_k"), F.col("_p"), F.col("_n"), F.col("_kind"))
    staged = base.withColumn("_reason", reason)
    rejects = staged.where(F.col("_reason").isNotNull()).select(*keep, F.col("_reason").alias("reason"))
    good = staged.where(F.col("_reason").isNull())
    good = good.withColumn("_a", instalment(F.col("_p"), F.col("_n"), F.col("_kind")))
    good = with_stepped_dates(good, F.col("_s"), F.col("_k"),
                              F.when(F.col("_n") >= 1, F.col("_n") + 1).otherwise(F.lit(2)), "_dates")
    rows = good.select(*keep, F.inline(schedule_rows(F.col("_dates"), F.col("_e"), F.col("_p"),
                                                     F.col("_n"), F.col("_a"), stepped_calendar)))
    rows = rows.select(*keep, F.col("period").cast("int"), "payment_date", "nominal_eur_val", "amount_eur_val",
                       F.year("calendar_date").alias("year"), F.quarter("calendar_date").alias("quarter"),
                       F.month("calendar_date").alias("month"))
    return rows, rejects
