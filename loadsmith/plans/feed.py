"""Validation and monitoring jobs over the raw trade feed."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.sql_functions import register_functions
from ..functions.validation import Rule, error_rows, validate_table
from ..session import new_location
from ..sources.sinks import read_back, write_error_log, write_table
from ..sources.tables import read_table

# Field rules of the trade feed in field order: kind and length (characters for
# text, integer digits for numbers), scale for numbers.
FEED_RULES = [
    Rule("trans_code", "string", 20),
    Rule("trade_date", "date", fmt="yyyyMMdd"),
    Rule("trade_price", "number", 15, 2),
    Rule("trade_qty", "number", 7, 0),
    Rule("net_amount", "number", 15, 2),
    Rule("product_type", "string", 5),
    Rule("counterparty_code", "string", 30),
    Rule("cpty_code_type", "string", 3),
    Rule("isin", "string", 12),
    Rule("remarks", "string", 250),
]
FEED_FIELDS = [r.field for r in FEED_RULES]
STRING_RULES = [r for r in FEED_RULES if r.kind == "string"]
NUMBER_RULES = [r for r in FEED_RULES if r.kind == "number"]
DATE_RULE = next(r for r in FEED_RULES if r.kind == "date")

# Content of a feed row: everything but its id, arrival time and file.
CONTENT_COLUMNS = FEED_FIELDS

CLEAN_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("trans_code", T.StringType()),
    T.StructField("trade_date", T.DateType()), T.StructField("trade_price", T.DecimalType(18, 2)),
    T.StructField("trade_qty", T.DecimalType(8, 0)), T.StructField("net_amount", T.DecimalType(18, 2)),
    *[T.StructField(f, T.StringType()) for f in
      ["product_type", "counterparty_code", "cpty_code_type", "isin", "remarks",
       "error_message", "error_flag"]]])

ERROR_LOG_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    *[T.StructField(f, T.StringType()) for f in FEED_FIELDS],
    T.StructField("error_flag", T.StringType()), T.StructField("error_message", T.StringType())])


def validated_feed(feed: DataFrame, keep: list[str] | None = None, keep_raw: bool = False) -> DataFrame:
    """The feed checked and converted field by field (one projection, no shuffle)."""
    return validate_table(feed, FEED_RULES, keep or ["row_id"], keep_raw=keep_raw)


def clean_columns(validated: DataFrame) -> DataFrame:
    return validated.select(*CLEAN_SCHEMA.fieldNames())


def validate_trade_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate every feed field; write the typed clean table and the error log.

    Both outputs derive from one narrow plan: the clean table keeps every row
    with failing fields NULL, and the error log holds failing rows with their
    raw values, flag and message.  Returns the clean table as written.
    """
    out = out or new_location(spark, "feed")
    # Both outputs read the same validated rows: keep them (memory, then disk)
    # for the second write instead of scanning and validating the feed twice.
    checked = validated_feed(read_table(spark, root, "trade_feed"), keep_raw=True).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        clean_path = write_table(clean_columns(checked), f"{out}/clean")
        write_error_log(error_rows(checked, FEED_RULES, ["row_id"]), f"{out}/errors")
    finally:
        checked.unpersist()
    return read_back(spark, clean_path, CLEAN_SCHEMA)


def _sql_blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}, ' ') = '')"


def _sql_string_error(r: Rule) -> str:
    return (f"CASE WHEN NOT {_sql_blank(r.field)} AND length({r.field}) > {r.length} "
            f"THEN '8 STRING LENGTH ERROR {r.field}: ' || {r.field} END")


_SQL_NUM = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$"


def _sql_number_error(r: Rule) -> str:
    b = f"trim({r.field}, ' ')"
    sig = f"regexp_replace(regexp_extract({b}, '^[+-]?([0-9]*)', 1), '^0+', '')"
    frac = f"regexp_extract({b}, '^[+-]?[0-9]*\\.([0-9]*)', 1)"
    exp_text = f"regexp_extract({b}, '[eE]([+-]?[0-9]+)$', 1)"
    order = (f"CASE WHEN {sig} <> '' THEN length({sig}) - 1 "
             f"ELSE -(length(regexp_extract({frac}, '^(0*)', 1)) + 1) END")
    exponent = f"CASE WHEN {exp_text} = '' THEN 0 ELSE TRY_CAST({exp_text} AS HUGEINT) END"
    nonzero = f"({sig} <> '' OR replace({frac}, '0', '') <> '')"
    big = (f"({nonzero} AND CASE WHEN {exp_text} <> '' AND TRY_CAST({exp_text} AS HUGEINT) IS NULL "
           f"THEN NOT starts_with({exp_text}, '-') ELSE {order} + {exponent} >= {r.length} END)")
    return (f"CASE WHEN {_sql_blank(r.field)} THEN NULL "
            f"WHEN NOT regexp_full_match({r.field}, '{_SQL_NUM[1:-1]}') "
            f"THEN '2 NUMERIC FORMAT ERROR {r.field}: ' || {r.field} "
            f"WHEN {big} THEN '5 NUMERIC LENGTH ERROR {r.field}: ' || {r.field} END")


def _sql_date_error(r: Rule) -> str:
    return (f"CASE WHEN NOT {_sql_blank(r.field)} AND (NOT regexp_full_match({r.field}, '[0-9]{{8}}') "
            f"OR try_strptime({r.field}, '%Y%m%d') IS NULL) "
            f"THEN '1 DATE FORMAT ERROR {r.field}: ' || {r.field} END")


def _sql_error(r: Rule) -> str:
    return {"string": _sql_string_error, "number": _sql_number_error, "date": _sql_date_error}[r.kind](r)


def _sql_clean(r: Rule) -> str:
    e = f"{r.field}__error"
    if r.kind == "string":
        return f"CASE WHEN NOT {_sql_blank(r.field)} AND {e} IS NULL THEN {r.field} END AS {r.field}"
    if r.kind == "number":
        return (f"CASE WHEN NOT {_sql_blank(r.field)} AND {e} IS NULL THEN "
                f"TRY_CAST(trim({r.field}, ' ') AS DECIMAL({r.length + r.scale + 1}, {r.scale})) "
                f"END AS {r.field}")
    return (f"CASE WHEN NOT {_sql_blank(r.field)} AND {e} IS NULL THEN "
            f"CAST(strptime({r.field}, '%Y%m%d') AS DATE) END AS {r.field}")


_ERRORS = ", ".join(f"{_sql_error(r)} AS {r.field}__error" for r in FEED_RULES)
_MESSAGE = "concat_ws(' | ', " + ", ".join(f"{r.field}__error" for r in FEED_RULES) + ")"

VALIDATED_FEED_SQL = f"""
SELECT *, {_MESSAGE} AS error_message,
       CASE WHEN {_MESSAGE} <> '' THEN 'E' END AS error_flag
FROM (SELECT *, {_ERRORS} FROM trade_feed)
"""

VALIDATE_TRADE_FEED_SQL = f"""
SELECT row_id, {", ".join(_sql_clean(r) for r in FEED_RULES)}, error_message, error_flag
FROM ({VALIDATED_FEED_SQL})
"""


def feed_error_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Failing feed rows with raw values, flag and message, appended to the error log."""
    path = out or new_location(spark, "feed", "error_log")
    checked = validated_feed(read_table(spark, root, "trade_feed"), keep_raw=True)
    write_error_log(error_rows(checked, FEED_RULES, ["row_id"]), path)
    return read_back(spark, path, ERROR_LOG_SCHEMA)


FEED_ERROR_ROWS_SQL = f"""
SELECT row_id, {", ".join(FEED_FIELDS)}, error_flag, error_message
FROM ({VALIDATED_FEED_SQL}) WHERE error_flag = 'E'
"""


def _per_field(df: DataFrame, rules: list[Rule], clean_type: T.DataType) -> DataFrame:
    entries = [F.struct(F.lit(r.field).alias("field"), F.col(r.field).alias("raw_value"),
                        r.check(F.col(r.field)).alias("error")) for r in rules]
    long = df.select("row_id", F.inline(F.array(*entries)))
    by_field = {r.field: r for r in rules}
    clean = None
    for name, r in by_field.items():
        value = r.convert(F.col("raw_value"), F.col("error")).cast(clean_type)
        clean = (F.when(F.col("field") == name, value) if clean is None
                 else clean.when(F.col("field") == name, value))
    return long.select("row_id", "field", "raw_value", "error", clean.alias("clean_value"))


def feed_string_checks(spark: SparkSession, root: str) -> DataFrame:
    """Length check and clean value of every text field, one row per feed row and field."""
    feed = read_table(spark, root, "trade_feed")
    return _per_field(feed, STRING_RULES, T.StringType())


def feed_number_checks(spark: SparkSession, root: str) -> DataFrame:
    """Format and magnitude check with safe conversion of every number field."""
    feed = read_table(spark, root, "trade_feed")
    return _per_field(feed, NUMBER_RULES, T.DecimalType(18, 2))


def feed_date_checks(spark: SparkSession, root: str) -> DataFrame:
    """Date format check and conversion of the trade date."""
    feed = read_table(spark, root, "trade_feed")
    r = DATE_RULE
    err = r.check(F.col(r.field))
    return feed.select("row_id", F.col(r.field).alias("raw_value"), err.alias("error"),
                       r.convert(F.col(r.field), err).alias("clean_value"))


def _sql_checks(rules: list[Rule], clean_type: str) -> str:
    parts = []
    for r in rules:
        err = _sql_error(r)
        clean = _sql_clean(r).replace(f"{r.field}__error", "err").rsplit(" AS ", 1)[0]
        parts.append(f"SELECT row_id, '{r.field}' AS field, {r.field} AS raw_value, err AS error, "
                     f"CAST({clean} AS {clean_type}) AS clean_value "
                     f"FROM (SELECT *, {err} AS err FROM trade_feed)")
    return "\nUNION ALL\n".join(parts)


FEED_STRING_CHECKS_SQL = _sql_checks(STRING_RULES, "VARCHAR")
FEED_NUMBER_CHECKS_SQL = _sql_checks(NUMBER_RULES, "DECIMAL(18,2)")
FEED_DATE_CHECKS_SQL = _sql_checks([DATE_RULE], "DATE").replace("'trade_date' AS field, ", "")


def feed_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failures per arrival day, field and error code, with distinct failing texts."""
    feed = read_table(spark, root, "trade_feed")
    entries = [F.struct(F.lit(r.field).alias("field"), F.col(r.field).alias("raw"),
                        r.check(F.col(r.field)).alias("error")) for r in FEED_RULES]
    errors = (feed.select(F.to_date("received_at").alias("received_day"), F.inline(F.array(*entries)))
              .where(F.col("error").isNotNull()))
    return (errors.groupBy("received_day", "field",
                           F.split_part(F.col("error"), F.lit(" "), F.lit(1)).cast("int").alias("error_code"))
            .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("raw").alias("distinct_values")))


FEED_ERROR_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST(received_at AS DATE) AS received_day, '{r.field}' AS field, "
    f"CAST(split_part(err, ' ', 1) AS INTEGER) AS error_code, count(*) AS failures, "
    f"count(DISTINCT {r.field}) AS distinct_values "
    f"FROM (SELECT *, {_sql_error(r)} AS err FROM trade_feed) WHERE err IS NOT NULL GROUP BY 1, 2, 3"
    for r in FEED_RULES)


def feed_late_rows(spark: SparkSession, root: str, max_days: int = 2) -> DataFrame:
    """Rows that arrived more than ``max_days`` days after their (valid) trade date."""
    feed = read_table(spark, root, "trade_feed")
    err = DATE_RULE.check(F.col("trade_date"))
    day = DATE_RULE.convert(F.col("trade_date"), err)
    rows = feed.select("row_id", "trans_code", day.alias("trade_day"), "received_at",
                       F.datediff(F.to_date("received_at"), day).alias("days_late"))
    return rows.where(F.col("days_late") > max_days)


FEED_LATE_ROWS_SQL = f"""
SELECT row_id, trans_code, trade_date AS trade_day, received_at,
       CAST(date_diff('day', trade_date, CAST(received_at AS DATE)) AS INTEGER) AS days_late
FROM ({VALIDATE_TRADE_FEED_SQL.replace("SELECT row_id,", "SELECT row_id, received_at,", 1)})
WHERE trade_date IS NOT NULL AND date_diff('day', trade_date, CAST(received_at AS DATE)) > 2
"""


def mark_resent(feed: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Adds ``original_row_id``: the first arrival of the row's content (itself for originals).

    The original of each content group (NULLs equal) is found with a map-side
    combined ``min(struct(received_at, row_id))`` aggregation and joined back
    on the content with NULL-safe equality, so even one group of copies holding
    a large share of the feed is split by adaptive skew handling instead of
    being sorted in one task.  ``known`` holds the rows that count as arrived
    (default: ``feed`` itself) when only some of them are to be marked.
    """
    firsts = (known if known is not None else feed).groupBy(*[F.col(c).alias(f"_k_{c}") for c in CONTENT_COLUMNS]).agg(
        F.min(F.struct("received_at", "row_id"))["row_id"].alias("original_row_id"))
    same = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in CONTENT_COLUMNS]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    return feed.join(firsts, cond, "inner").drop(*[f"_k_{c}" for c in CONTENT_COLUMNS])


def feed_resent_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows repeating an earlier row's content under a new row id."""
    marked = mark_resent(read_table(spark, root, "trade_feed"))
    return (marked.where(F.col("row_id") != F.col("original_row_id"))
            .select("row_id", "original_row_id", "received_at"))


_CONTENT = ", ".join(CONTENT_COLUMNS)
RESENT_MARKED_SQL = f"""
SELECT *, first_value(row_id) OVER (PARTITION BY {_CONTENT} ORDER BY received_at, row_id) AS original_row_id
FROM trade_feed
"""

FEED_RESENT_ROWS_SQL = f"""
SELECT row_id, original_row_id, received_at FROM ({RESENT_MARKED_SQL}) WHERE row_id <> original_row_id
"""


def not_resent(feed: DataFrame) -> DataFrame:
    return mark_resent(feed).where(F.col("row_id") == F.col("original_row_id")).drop("original_row_id")


def feed_trade_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows versus stored distinct trades per code and trade day, where they differ."""
    feed = not_resent(read_table(spark, root, "trade_feed"))
    err = DATE_RULE.check(F.col("trade_date"))
    feed_counts = (feed.select(F.col("trans_code").alias("code"),
                               DATE_RULE.convert(F.col("trade_date"), err).alias("trade_day"))
                   .where(F.col("code").isNotNull() & F.col("trade_day").isNotNull())
                   .groupBy("code", "trade_day").agg(F.count(F.lit(1)).alias("feed_rows")))
    stored = (read_table(spark, root, "trades").where(F.col("trade_time").isNotNull())
              .select(F.col("sor_trans_code").alias("code"),
                      F.to_date("trade_time").alias("trade_day"), "sor_trans_id")
              .groupBy("code", "trade_day").agg(F.count_distinct("sor_trans_id").alias("stored_rows")))
    both = feed_counts.join(stored, ["code", "trade_day"], "full_outer").select(
        "code", "trade_day", F.coalesce("feed_rows", F.lit(0)).alias("feed_rows"),
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"))
    return both.where(F.col("feed_rows") != F.col("stored_rows"))


FEED_TRADE_RECONCILIATION_SQL = f"""
WITH f AS (SELECT trans_code AS code, trade_date AS trade_day, count(*) AS feed_rows
           FROM ({VALIDATE_TRADE_FEED_SQL}) v
           WHERE row_id IN (SELECT row_id FROM ({RESENT_MARKED_SQL}) WHERE row_id = original_row_id)
             AND trans_code IS NOT NULL AND trade_date IS NOT NULL GROUP BY 1, 2),
     s AS (SELECT sor_trans_code AS code, CAST(trade_time AS DATE) AS trade_day,
                  count(DISTINCT sor_trans_id) AS stored_rows
           FROM trades WHERE trade_time IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(f.code, s.code) AS code, coalesce(f.trade_day, s.trade_day) AS trade_day,
       coalesce(feed_rows, 0) AS feed_rows, coalesce(stored_rows, 0) AS stored_rows
FROM f FULL OUTER JOIN s ON f.code = s.code AND f.trade_day = s.trade_day
WHERE coalesce(feed_rows, 0) <> coalesce(stored_rows, 0)
"""


# Incoming turnover as a report writer states it, with the field checks and conversions called by name.
FEED_TURNOVER_SPARK_SQL = """
SELECT out_date(trade_date, 'yyyyMMdd', test_date(trade_date, 'yyyyMMdd', 'trade_date')) AS trade_date,
       out_string(product_type, test_string(product_type, 5, 'product_type')) AS product_type,
       count(*) AS feed_rows,
       count_if(test_number(net_amount, 15, 'net_amount') IS NOT NULL) AS failed_amounts,
       CAST(sum(out_integer(trade_qty, test_number(trade_qty, 7, 'trade_qty'))) AS DECIMAL(18,0)) AS quantity_total,
       sum(out_decimal(net_amount, test_number(net_amount, 15, 'net_amount'))) AS net_amount_total
FROM {feed} GROUP BY 1, 2
"""


def feed_turnover_in_sql(spark: SparkSession, root: str) -> DataFrame:
    """Turnover per trade date and product type of the raw feed, re-sent rows once."""
    register_functions(spark)
    return spark.sql(FEED_TURNOVER_SPARK_SQL, feed=not_resent(read_table(spark, root, "trade_feed")))


FEED_TURNOVER_SQL = f"""
SELECT v.trade_date, v.product_type, count(*) AS feed_rows,
       count(*) FILTER (WHERE v.error_message LIKE '%ERROR net_amount: %') AS failed_amounts,
       CAST(sum(v.trade_qty) AS DECIMAL(18, 0)) AS quantity_total, CAST(sum(v.net_amount) AS DECIMAL(28, 2)) AS net_amount_total
FROM ({VALIDATE_TRADE_FEED_SQL}) v JOIN ({RESENT_MARKED_SQL}) m ON m.row_id = v.row_id AND m.row_id = m.original_row_id
GROUP BY ALL
"""
