"""Trades of deals staged as pending, found while trades and staging flags both stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_location
from .common import run_available, stream_table

TRADE_COLUMNS = ["sor_trans_id", "dealid", "product_type", "tv_tstamp"]
MATCH_SCHEMA = T.StructType([
    T.StructField("sor_trans_id", T.LongType()), T.StructField("dealid", T.LongType()),
    T.StructField("product_type", T.StringType()), T.StructField("tv_tstamp", T.TimestampNTZType()),
    T.StructField("staged_at", T.TimestampNTZType())])
DAY = 24 * 60 * 60


def stream_pending_trades(spark: SparkSession, root: str, days: int = 30, slack: str = "30 days", out: str | None = None,
                          source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Trades with a pending staging row of their deal and product type at most ``days`` away.

    Either side may arrive first.  Spark's join state keeps a row until the
    watermark, ``slack`` behind the newest row of the slower stream, shows that no
    partner can come any more; a row that arrives later than that is dropped.
    By default a micro-batch takes all files there are, so that a backlog in any
    order loses nothing.  Both sides are also joined on stretches of time, which
    spreads a deal with very many rows over several tasks.

    Matches are appended once to ``<out>/matches``, also after a stop, and
    reading them keeps each trade's earliest staging time.
    """
    out = out or new_location(spark, "streams", "pending_trades")
    stretch = max(days, 1) * DAY
    place = lambda at: F.floor(F.unix_seconds(at) / stretch)
    trades = (stream_table(spark, source or root, "trades", max_files=max_files)
              .select(*TRADE_COLUMNS, F.col("tv_tstamp").cast("timestamp").alias("traded"))
              .where(F.col("traded").isNotNull()).withWatermark("traded", slack)
              .dropDuplicates(["sor_trans_id", "traded"]).withColumn("stretch", place(F.col("traded"))))
    staged = (stream_table(spark, source or root, "deal_status", max_files=max_files)
              .where(F.col("status_flag") == "N")
              .select(F.col("dealid").alias("_deal"), F.col("product_type").alias("_product"), "staged_at",
                      F.col("staged_at").cast("timestamp").alias("staged")).withWatermark("staged", slack)
              .dropDuplicates(["_deal", "_product", "staged"])
              .withColumn("_stretch", F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda n: place(F.col("staged")) + n))))
    # The bounds on the event times tell Spark how long to keep rows. They are wider by two hours than
    # the exact ones, as a session's time zone may change its clocks in between.
    reach = F.expr(f"staged >= traded - INTERVAL {24 * days + 2} HOURS AND staged <= traded + INTERVAL {24 * days + 2} HOURS")
    exact = F.expr(f"staged_at >= tv_tstamp - INTERVAL {days} DAYS AND staged_at <= tv_tstamp + INTERVAL {days} DAYS")
    matches = trades.join(staged, (F.col("dealid") == F.col("_deal")) & (F.col("product_type") == F.col("_product"))
                          & (F.col("stretch") == F.col("_stretch")) & reach & exact).select(*MATCH_SCHEMA.fieldNames())
    run_available(matches.writeStream.outputMode("append").format("parquet")
                  .option("path", f"{out}/matches").option("checkpointLocation", f"{out}/_checkpoint"))
    first = F.min("staged_at").alias("first_staged_at")
    found = spark.read.schema(MATCH_SCHEMA).parquet(f"{out}/matches").groupBy("sor_trans_id").agg(
        *[F.any_value(c).alias(c) for c in TRADE_COLUMNS[1:]], first)
    return found.withColumn("known_at", F.greatest("tv_tstamp", "first_staged_at"))


STREAM_PENDING_TRADES_SQL = """
SELECT *, greatest(tv_tstamp, first_staged_at) AS known_at FROM (
SELECT t.sor_trans_id, t.dealid, t.product_type, t.tv_tstamp, min(s.staged_at) AS first_staged_at
FROM (SELECT DISTINCT sor_trans_id, dealid, product_type, tv_tstamp FROM trades) t
JOIN deal_status s ON s.dealid = t.dealid AND s.product_type = t.product_type AND s.status_flag = 'N'
 AND s.staged_at BETWEEN t.tv_tstamp - INTERVAL 30 DAYS AND t.tv_tstamp + INTERVAL 30 DAYS
GROUP BY ALL)
"""
