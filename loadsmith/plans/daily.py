"""Loads by business day and by file: validate, resolve, enrich, append and publish together."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import ntz_lit
from ..functions.validation import error_rows
from ..session import new_location
from ..sources.sinks import (LOAD_COLUMN, publish_load, publish_loads, published_loads, read_back, read_published,
                             write_table)
from ..sources.tables import read_table
from .counterparties import RESOLVED_FEED_SQL, resolved_feed
from .feed import (CLEAN_SCHEMA, FEED_RULES, RESENT_MARKED_SQL, VALIDATE_TRADE_FEED_SQL, mark_resent,
                   validated_feed)
from .trades import (LAST_TRADE_PER_CODE_SQL, LAST_TRADE_PRODUCT_TYPES, LAST_TRADE_QUANTITIES,
                     qualifying_last_trades)

NEW_TRADE_SCHEMA = T.StructType([
    T.StructField("sor_trans_id", T.LongType()), T.StructField("sor_trans_code", T.StringType()),
    T.StructField("product_type", T.StringType()), T.StructField("trade_time", T.TimestampNTZType()),
    T.StructField("trade_price", T.DecimalType(18, 2)), T.StructField("trans_netamount", T.DecimalType(18, 2)),
    T.StructField("trade_qty", T.DecimalType(8, 0)), T.StructField("isin", T.StringType()),
    T.StructField("counterparty_code", T.StringType()), T.StructField("source_file", T.StringType()),
    T.StructField("last_sor_trans_id", T.LongType())])


def received_rows(spark: SparkSession, root: str, day: dt.date | None) -> tuple[DataFrame, DataFrame]:
    """The feed rows received on ``day`` (None: on any day), and all rows received until its end."""
    feed = read_table(spark, root, "trade_feed")
    if day is None:
        return feed, feed
    start = dt.datetime(day.year, day.month, day.day)
    until = feed.where(F.col("received_at") < ntz_lit(start + dt.timedelta(days=1)))
    return until.where(F.col("received_at") >= ntz_lit(start)), until


def checked_rows(spark: SparkSession, root: str, day: dt.date | None) -> DataFrame:
    """Validated feed rows of a day with their load (the day), account and first arrival."""
    rows, known = received_rows(spark, root, day)
    resolved = resolved_feed(spark, root, mark_resent(rows, known)).withColumn(
        LOAD_COLUMN, F.to_date("received_at").cast("string"))
    return validated_feed(resolved, keep=["row_id", "source_file", "original_row_id", "resolved_ndg", LOAD_COLUMN],
                          keep_raw=True)


def day_outputs(spark: SparkSession, root: str, checked: DataFrame) -> dict[str, DataFrame]:
    """The outputs of the checked rows.

    * ``clean_feed``: every feed row with typed values, message and flag;
    * ``feed_errors``: failing rows with raw values;
    * ``new_trades``: clean rows that are not re-sends, with the resolved
      account as counterparty and the last stored trade of their code group.
    """
    last = qualifying_last_trades(read_table(spark, root, "trades")).select(
        F.col("sor_trans_code").alias("trans_code"), F.col("sor_trans_id").alias("last_sor_trans_id"))
    fresh = checked.where(F.col("error_flag").isNull() & (F.col("row_id") == F.col("original_row_id")))
    new_trades = fresh.join(last, "trans_code", "left").select(
        F.col("row_id").alias("sor_trans_id"), F.col("trans_code").alias("sor_trans_code"), "product_type",
        F.col("trade_date").cast("timestamp_ntz").alias("trade_time"), "trade_price",
        F.col("net_amount").alias("trans_netamount"), "trade_qty", "isin",
        F.col("resolved_ndg").alias("counterparty_code"), "source_file", "last_sor_trans_id", LOAD_COLUMN)
    return {"clean_feed": checked.select(*CLEAN_SCHEMA.fieldNames(), LOAD_COLUMN),
            "feed_errors": error_rows(checked, FEED_RULES, ["row_id", LOAD_COLUMN]),
            "new_trades": new_trades}


def _checks(feed_rows: int):
    def all_rows_validated(staged: dict[str, DataFrame]) -> bool:
        return staged["clean_feed"].count() == feed_rows

    def errors_match_flags(staged: dict[str, DataFrame]) -> bool:
        return staged["feed_errors"].count() == staged["clean_feed"].where(F.col("error_flag") == "E").count()

    def unique_trade_ids(staged: dict[str, DataFrame]) -> bool:
        trades = staged["new_trades"]
        return trades.count() == trades.select("sor_trans_id").distinct().count()

    return {"all_rows_validated": all_rows_validated, "errors_match_flags": errors_match_flags,
            "unique_trade_ids": unique_trade_ids}


def wanted_loads(spark: SparkSession, rows: DataFrame, out: str, day: dt.date | None) -> DataFrame:
    """The loads a run replaces: the chosen day, or every day of the feed and every day published before."""
    if day is not None:
        return spark.createDataFrame([(day.isoformat(),)], f"{LOAD_COLUMN} string")
    days = rows.select(F.to_date("received_at").cast("string").alias(LOAD_COLUMN))
    return days.unionByName(published_loads(spark, out).select(LOAD_COLUMN)).distinct()


def daily_trade_load(spark: SparkSession, root: str, out: str | None = None, day: dt.date | None = None) -> DataFrame:
    """Load a business day and publish its outputs together; returns all published new trades.

    A day's load takes the feed rows received on it; without ``day`` every day
    of the feed is loaded in one pass.  Each day is published as a load of its
    own, so running a day again replaces it instead of adding its trades twice.
    """
    out = out or new_location(spark, "daily")
    rows, _ = received_rows(spark, root, day)
    # All three outputs read the validated rows; keep them rather than validate three times.
    checked = checked_rows(spark, root, day).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish_loads(spark, out, wanted_loads(spark, rows, out, day), day_outputs(spark, root, checked),
                      _checks(rows.count()))
    finally:
        checked.unpersist()
    return read_published(spark, out, "new_trades", NEW_TRADE_SCHEMA)


def publish_load_atomically(spark: SparkSession, root: str, out: str | None = None,
                            load_id: str = "1") -> DataFrame:
    """Publish the feed's outputs as one unit and report the rows readers now see per output.

    The outputs are written under the load id and checked first; only then is
    the load id added to the registry that readers semi-join, so readers see
    all outputs of the load or none of them.
    """
    out = out or new_location(spark, "published")
    feed_rows = read_table(spark, root, "trade_feed").count()
    checked = checked_rows(spark, root, None).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish_load(spark, out, load_id, day_outputs(spark, root, checked), _checks(feed_rows))
    finally:
        checked.unpersist()
    schemas = {"clean_feed": CLEAN_SCHEMA, "new_trades": NEW_TRADE_SCHEMA,
               "feed_errors": T.StructType([T.StructField("row_id", T.LongType())])}
    counts = [read_published(spark, out, name, schema).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("output"), "rows") for name, schema in schemas.items()]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


CAUGHT_UP_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("load_day", T.DateType()),
    T.StructField("trans_code", T.StringType()), T.StructField("resolved_ndg", T.StringType()),
    T.StructField("last_origin", T.StringType()), T.StructField("last_id", T.LongType()),
    T.StructField("last_trade_day", T.DateType()), T.StructField("last_trade_price", T.DecimalType(18, 2)),
    T.StructField("last_net_amount", T.DecimalType(18, 2))])

# What a loaded row offers to the loads after it as their last trade.
OFFER_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("load_day", T.DateType()),
    T.StructField("trans_code", T.StringType()), T.StructField("product_type", T.StringType()),
    T.StructField("trade_qty", T.DecimalType(8, 0)), T.StructField("trade_date", T.DateType()),
    T.StructField("trade_price", T.DecimalType(18, 2)), T.StructField("net_amount", T.DecimalType(18, 2))])


def with_last_known(rows: DataFrame, history: DataFrame, stored: DataFrame) -> DataFrame:
    """Each row with the last qualifying trade of its code before its load day.

    ``history`` holds loaded rows (the rows themselves included) and beats
    ``stored``, one last trade per code.  Every code and day keeps only its
    highest row, so the search for earlier days runs over days, not rows.
    """
    offers = history.where(F.col("product_type").isin(*LAST_TRADE_PRODUCT_TYPES)
                           & F.col("trade_qty").isin(*LAST_TRADE_QUANTITIES))
    offer = F.struct(F.col("row_id").alias("id"), F.col("trade_date").alias("day"), F.col("trade_price").alias("price"),
                     F.col("net_amount").alias("amount"))
    days = (offers.select("trans_code", "load_day", offer.alias("offer"))
            .unionByName(rows.select("trans_code", "load_day"), allowMissingColumns=True)
            .where(F.col("trans_code").isNotNull()).groupBy("trans_code", "load_day").agg(F.max("offer").alias("offer")))
    earlier = Window.partitionBy("trans_code").orderBy("load_day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select("trans_code", "load_day", F.last("offer", ignorenulls=True).over(earlier).alias("fed"))
    kept = stored.select(F.col("sor_trans_code").alias("trans_code"), F.struct(
        F.col("sor_trans_id").alias("id"), F.col("trade_day").alias("day"), F.col("trade_price").alias("price"),
        F.col("trans_netamount").alias("amount")).alias("kept"))
    last = F.coalesce("fed", "kept")
    return (rows.join(known, ["trans_code", "load_day"], "left").join(kept, "trans_code", "left")
            .withColumn("last_origin", F.when(F.col("fed").isNotNull(), "feed").when(F.col("kept").isNotNull(), "stored"))
            .withColumns({"last_id": last["id"], "last_trade_day": last["day"],
                          "last_trade_price": last["price"].cast("decimal(18,2)"),
                          "last_net_amount": last["amount"].cast("decimal(18,2)")}).drop("fed", "kept"))


def trade_history_catch_up(spark: SparkSession, root: str, out: str | None = None,
                           day: dt.date | None = None) -> DataFrame:
    """Add business days of the feed to the trade history, each row with the last trade known before its day.

    A day's load takes the rows received on it that don't repeat an earlier
    row.  The last trade comes from the days loaded before, or else from the
    stored trades.  Without ``day`` every day of the feed is loaded, all in one
    pass with the result of loading them in turn; a day loaded again is
    replaced.  Failing rows also go to the output ``feed_errors``.
    """
    out = out or new_location(spark, "trade_history")
    checked = checked_rows(spark, root, day).where(F.col("row_id") == F.col("original_row_id")).withColumn(
        "load_day", F.col(LOAD_COLUMN).cast("date"))
    # The rows are searched, linked and logged: validate them once.
    taken = read_back(spark, write_table(checked, new_location(spark, "trade_history_rows")), checked.schema)
    loads = wanted_loads(spark, received_rows(spark, root, day)[0], out, day)
    offers = taken.select(*OFFER_SCHEMA.fieldNames())
    if day is not None:
        before = read_published(spark, out, "history", OFFER_SCHEMA).where(F.col("load_day") < F.lit(day))
        offers = offers.unionByName(before)
    linked = with_last_known(taken, offers, qualifying_last_trades(read_table(spark, root, "trades")))
    columns = dict.fromkeys([*CAUGHT_UP_SCHEMA.fieldNames(), *OFFER_SCHEMA.fieldNames(), LOAD_COLUMN])
    publish_loads(spark, out, loads, {"history": linked.select(*columns),
                                      "feed_errors": error_rows(taken, FEED_RULES, ["row_id", LOAD_COLUMN])})
    return read_published(spark, out, "history", CAUGHT_UP_SCHEMA)


TRADE_HISTORY_CATCH_UP_SQL = f"""
WITH t AS (SELECT v.*, CAST(r.received_at AS DATE) AS load_day, r.resolved_ndg
           FROM ({VALIDATE_TRADE_FEED_SQL}) v JOIN ({RESOLVED_FEED_SQL}) r USING (row_id)
           WHERE row_id IN (SELECT row_id FROM ({RESENT_MARKED_SQL}) WHERE row_id = original_row_id)),
     c AS (SELECT a.row_id, b.row_id AS id, b.trade_date, b.trade_price, b.net_amount,
                  row_number() OVER (PARTITION BY a.row_id ORDER BY b.load_day DESC, b.row_id DESC) AS rn
           FROM t a JOIN t b ON a.trans_code = b.trans_code AND b.load_day < a.load_day
           WHERE b.product_type IN ('ABCD', 'EFG') AND b.trade_qty IN (1, -1))
SELECT t.row_id, t.load_day, t.trans_code, t.resolved_ndg,
       CASE WHEN c.id IS NOT NULL THEN 'feed' WHEN s.sor_trans_id IS NOT NULL THEN 'stored' END AS last_origin,
       coalesce(c.id, s.sor_trans_id) AS last_id,
       CASE WHEN c.id IS NOT NULL THEN c.trade_date ELSE s.trade_day END AS last_trade_day,
       CASE WHEN c.id IS NOT NULL THEN c.trade_price ELSE s.trade_price END AS last_trade_price,
       CASE WHEN c.id IS NOT NULL THEN c.net_amount ELSE s.trans_netamount END AS last_net_amount
FROM t LEFT JOIN (SELECT * FROM c WHERE rn = 1) c USING (row_id)
LEFT JOIN ({LAST_TRADE_PER_CODE_SQL}) s ON s.sor_trans_code = t.trans_code
"""


def load_feed_files(spark: SparkSession, root: str, table: str, files: list[str] | None = None) -> None:
    """Load the chosen source files into the clean table at ``table`` (default: all, also those loaded before).

    Each file is a load of its own: loading it again replaces its rows, also
    when it has none any more, and a run stopped midway is never seen.
    """
    feed = read_table(spark, root, "trade_feed").withColumn(LOAD_COLUMN, F.col("source_file"))
    if files is None:
        loads = feed.select(LOAD_COLUMN).unionByName(published_loads(spark, table).select(LOAD_COLUMN)).distinct()
    else:
        feed = feed.where(F.col("source_file").isin(*files))
        loads = spark.createDataFrame([(name,) for name in files], f"{LOAD_COLUMN} string").distinct()
    clean = validated_feed(feed, keep=["row_id", LOAD_COLUMN]).select(*CLEAN_SCHEMA.fieldNames(), LOAD_COLUMN)
    publish_loads(spark, table, loads, {"clean": clean})


def read_loaded_feed(spark: SparkSession, table: str) -> DataFrame:
    """The clean table: the rows of every loaded file from the latest run that loaded it."""
    return read_published(spark, table, "clean", CLEAN_SCHEMA)


def load_feed_files_idempotent(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Load every feed file into the clean table (reruns replace files) and return the table."""
    table = table or new_location(spark, "feed", "file_loads")
    load_feed_files(spark, root, table)
    return read_loaded_feed(spark, table)
