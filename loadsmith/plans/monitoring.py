"""Data-quality and exposure reports built on the feed validation and resolution jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .counterparties import RESOLVED_FEED_SQL, resolved_feed
from .feed import RESENT_MARKED_SQL, VALIDATE_TRADE_FEED_SQL, mark_resent, not_resent, validated_feed


def feed_file_quality(spark: SparkSession, root: str, max_days: int = 2) -> DataFrame:
    """Per source file: rows, failing rows, re-sent rows and rows later than ``max_days``.

    Tells which delivered files to reload or chase before a file-by-file load.
    """
    feed = mark_resent(read_table(spark, root, "trade_feed"))
    checked = validated_feed(feed, keep=["row_id", "source_file", "received_at", "original_row_id"])
    late = F.datediff(F.to_date("received_at"), F.col("trade_date")) > max_days
    return checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("error_flag") == "E").alias("error_rows"),
        F.count_if(F.col("row_id") != F.col("original_row_id")).alias("resent_rows"),
        F.count_if(late).alias("late_rows"))


FEED_FILE_QUALITY_SQL = f"""
WITH v AS ({VALIDATE_TRADE_FEED_SQL.replace("SELECT row_id,", "SELECT row_id, source_file, received_at,", 1)}),
     o AS (SELECT row_id, original_row_id FROM ({RESENT_MARKED_SQL}))
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE error_flag = 'E') AS error_rows,
       count(*) FILTER (WHERE row_id <> original_row_id) AS resent_rows,
       count(*) FILTER (WHERE date_diff('day', trade_date, CAST(received_at AS DATE)) > 2) AS late_rows
FROM v JOIN o USING (row_id) GROUP BY source_file
"""


def unresolved_counterparty_codes(spark: SparkSession, root: str) -> DataFrame:
    """Counterparty codes that no resolution step maps to an account, with how often they arrive.

    The work list for maintaining the match-code cross-reference.
    """
    unresolved = resolved_feed(spark, root).where(
        (F.col("resolved_by") == "none") & F.col("counterparty_code").isNotNull())
    return (unresolved.groupBy("counterparty_code")
            .agg(F.count(F.lit(1)).alias("feed_rows"),
                 F.count_distinct("cpty_code_type").alias("code_types"),
                 F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen")))


UNRESOLVED_COUNTERPARTY_CODES_SQL = f"""
SELECT r.counterparty_code, count(*) AS feed_rows, count(DISTINCT f.cpty_code_type) AS code_types,
       min(f.received_at) AS first_seen, max(f.received_at) AS last_seen
FROM ({RESOLVED_FEED_SQL}) r JOIN trade_feed f USING (row_id)
WHERE r.resolved_by = 'none' AND r.counterparty_code IS NOT NULL GROUP BY r.counterparty_code
"""


def counterparty_segment_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Net amount of incoming trades per account segment and country, re-sent rows once.

    Feed rows without a resolved account fall in the NULL segment and country.
    """
    resolved = resolved_feed(spark, root, not_resent(read_table(spark, root, "trade_feed")))
    amounts = validated_feed(resolved, keep=["resolved_ndg"]).select("resolved_ndg", "net_amount")
    accounts = read_table(spark, root, "accounts").select(
        F.col("ucndg").alias("resolved_ndg"), "segment", "country_code")
    rows = amounts.join(accounts, "resolved_ndg", "left")
    return rows.groupBy("segment", "country_code").agg(
        F.count(F.lit(1)).alias("feed_rows"), F.count("resolved_ndg").alias("resolved_rows"),
        F.sum("net_amount").cast("decimal(28,2)").alias("net_amount_total"))


COUNTERPARTY_SEGMENT_EXPOSURE_SQL = f"""
WITH o AS (SELECT row_id FROM ({RESENT_MARKED_SQL}) WHERE row_id = original_row_id),
     v AS (SELECT row_id, net_amount FROM ({VALIDATE_TRADE_FEED_SQL}))
SELECT a.segment, a.country_code, count(*) AS feed_rows, count(r.resolved_ndg) AS resolved_rows,
       CAST(sum(v.net_amount) AS DECIMAL(28, 2)) AS net_amount_total
FROM ({RESOLVED_FEED_SQL}) r JOIN o USING (row_id) JOIN v USING (row_id)
LEFT JOIN accounts a ON a.ucndg = r.resolved_ndg
GROUP BY a.segment, a.country_code
"""
