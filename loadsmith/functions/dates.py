"""Calendar rules: month stepping that keeps month ends, and encoded fixing times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Encoded time types of an instrument fixing, as the schema enumerates them.
TIME_TYPES = ["date", "datetime", "day", "month", "year",
              "endOfNextMonth", "endOfQuarter", "endOfYear"]

INTEGER_PATTERN = r"^[+-]?\d+\z"


def is_month_end(d: Column) -> Column:
    return d == F.last_day(d)


def whole_months(start: Column, end: Column) -> Column:
    """Whole months from start to end; two month ends count as a whole month apart."""
    m = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    full = (F.dayofmonth(end) >= F.dayofmonth(start)) | (is_month_end(start) & is_month_end(end))
    return F.when(full, m).otherwise(m - 1).cast("int")


def with_stepped_dates(df: DataFrame, start: Column, months: Column, count: Column,
                       name: str) -> DataFrame:
    """Adds array column ``name``: ``count`` dates, start stepped i*months months (i = 0..count-1).

    Each step clamps the day to the month's length, and once a date of the series
    is a month end every later date is the last day of its month (30 Jan, 28 Feb,
    31 Mar).  Closed form: the plain ``add_months`` series up to its first month
    end, then ``last_day`` of each later date.  The intermediate arrays are
    separate columns so that no lambda recomputes a whole array per element.
    """
    plain, first_end = f"{name}__plain", f"{name}__first_end"
    df = df.withColumn(plain, F.when(count > 0, F.transform(
        F.sequence(F.lit(0), count - 1), lambda i: F.add_months(start, i * months))))
    df = df.withColumn(first_end, F.array_position(F.transform(F.col(plain), is_month_end), True))
    fe = F.col(first_end)
    dates = F.transform(F.col(plain), lambda d, i: F.when((fe > 0) & (i + 1 >= fe), F.last_day(d)).otherwise(d))
    return df.withColumn(name, F.coalesce(dates, F.array().cast("array<date>"))).drop(plain, first_end)


def ntz_lit(value) -> Column:
    """A TIMESTAMP_NTZ literal that does not depend on the session or process time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _digits(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("int")


def is_known_zone(zone: Column) -> Column:
    """True for a time zone name Spark can resolve (an unknown name makes the probe NULL)."""
    probe = F.try_make_timestamp(F.lit(2000), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), zone)
    return probe.isNotNull()


def decode_time(value: Column, time_type: Column, zone: Column, anchor: Column) -> Column:
    """Turn an encoded time (value, type, zone) into a UTC wall-clock timestamp.

    ``date`` is yyyyMMdd and ``datetime`` yyyyMMddHHmmss; ``day``, ``month`` and
    ``year`` add an integer number of units to the anchor date; the three
    ``endOf`` types ignore the value.  The wall time is read in ``zone`` (blank
    means UTC); an unknown zone or an unparseable value gives NULL.  The result
    does not depend on the session time zone.
    """
    is_int = value.rlike(INTEGER_PATTERN)
    n = value.try_cast("int")
    seconds = F.substring(value, 13, 2).cast("decimal(16,6)")
    full = F.try_make_timestamp_ntz(_digits(value, 1, 4), _digits(value, 5, 2), _digits(value, 7, 2),
                                    _digits(value, 9, 2), _digits(value, 11, 2), seconds)
    day_only = F.try_make_timestamp_ntz(_digits(value, 1, 4), _digits(value, 5, 2), _digits(value, 7, 2),
                                        F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"))
    # Steps that leave the years 1 to 9999 in any case are NULL before any date is computed.
    within = lambda most: is_int & F.coalesce(n.between(-most, most), F.lit(False))
    local_day = (
        F.when((time_type == "day") & within(3_660_000), F.date_add(anchor, n))
        .when((time_type == "month") & within(120_000), F.add_months(anchor, n))
        .when((time_type == "year") & within(10_000), F.add_months(anchor, n * 12))
        .when(time_type == "endOfNextMonth", F.last_day(F.add_months(anchor, 1)))
        .when(time_type == "endOfQuarter", F.last_day(F.add_months(F.trunc(anchor, "quarter"), 2)))
        .when(time_type == "endOfYear", F.make_date(F.year(anchor), F.lit(12), F.lit(31)))
    )
    local = (F.when(time_type == "date", F.when(value.rlike(r"^\d{8}\z"), day_only))
             .when(time_type == "datetime", F.when(value.rlike(r"^\d{14}\z"), full))
             .otherwise(F.when(F.year(local_day).between(1, 9999), local_day).cast("timestamp_ntz")))
    tz = F.when(zone.isNull() | (F.trim(zone) == ""), F.lit("UTC")).otherwise(zone)
    return F.when(local.isNotNull() & is_known_zone(tz), F.convert_timezone(tz, F.lit("UTC"), local))
