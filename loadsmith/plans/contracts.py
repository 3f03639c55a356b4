"""Jobs over futures and other contracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.selection import active_contracts, group_max
from ..sources.tables import read_table

DEFAULT_AS_OF = dt.date(2024, 6, 30)


def unexpired(contracts: DataFrame, as_of: dt.date, sec_type: str) -> DataFrame:
    """Contracts of ``sec_type`` whose expiry date is later than ``as_of`` (NULL fails)."""
    return contracts.where((F.col("sec_type") == sec_type)
                           & (F.to_date("con_expiry") > F.lit(as_of))
                           & F.col("isin").isNotNull())


def active_futures_per_isin(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                            sec_type: str = "FUTR") -> DataFrame:
    """Per ISIN as stored, the unexpired contract holding both the highest id and latest expiry.

    Both maxima and the highest-id row come out of one map-side combined
    aggregation; an ISIN whose highest id is not on its latest expiry gives no row.
    """
    found = active_contracts(read_table(spark, root, "contracts"), as_of, sec_type)
    return found.select("id", F.upper("isin").alias("isin"), "position_maturity")


ACTIVE_FUTURES_PER_ISIN_SQL = """
WITH q AS (SELECT * FROM contracts WHERE sec_type = 'FUTR'
           AND CAST(con_expiry AS DATE) > DATE '2024-06-30' AND isin IS NOT NULL),
     m AS (SELECT isin, max(id) AS max_id, max(con_expiry) AS max_expiry FROM q GROUP BY isin)
SELECT q.id, upper(q.isin) AS isin, q.position_maturity
FROM q JOIN m ON q.isin = m.isin AND q.id = m.max_id AND q.con_expiry = m.max_expiry
"""


def contract_max_per_isin(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                          sec_type: str = "FUTR") -> DataFrame:
    """Independent maxima of id and expiry per ISIN among unexpired contracts."""
    live = unexpired(read_table(spark, root, "contracts"), as_of, sec_type)
    return group_max(live, ["isin"], ["id", "con_expiry"], ["max_id", "max_expiry"])


CONTRACT_MAX_PER_ISIN_SQL = """
SELECT isin, max(id) AS max_id, max(con_expiry) AS max_expiry FROM contracts
WHERE sec_type = 'FUTR' AND CAST(con_expiry AS DATE) > DATE '2024-06-30' AND isin IS NOT NULL
GROUP BY isin
"""


def trade_active_future(spark: SparkSession, root: str, sec_type: str = "FUTR") -> DataFrame:
    """Every distinct trade with the futures contract that was active on its ISIN on its trade day.

    The active contract of an ISIN is the one on the latest expiry with the
    highest id, from the day on which no contract with a higher id is left until
    it expires.  So each stored ISIN has one range of days, and a trade meets a
    short list of them: one per spelling of its ISIN.  Of several the highest id wins.
    """
    futures = read_table(spark, root, "contracts").where(
        (F.col("sec_type") == sec_type) & F.col("isin").isNotNull() & F.col("con_expiry").isNotNull())
    top = futures.groupBy("isin").agg(F.max(F.struct("con_expiry", "id", "position_maturity")).alias("top"))
    higher = F.max(F.when(F.col("id") > F.col("top.id"), F.to_date("con_expiry")))
    ranges = futures.join(top, "isin").groupBy("isin", "top").agg(higher.alias("since"))
    found = F.struct("top.id", "top.position_maturity", "since", F.to_date("top.con_expiry").alias("until"))
    per_isin = ranges.groupBy(F.upper("isin").alias("_isin")).agg(F.collect_list(found).alias("_ranges"))
    trades = read_table(spark, root, "trades").dropDuplicates(["sor_trans_id"]).select(
        "sor_trans_id", "isin", F.to_date("trade_time").alias("trade_day"))
    day = F.col("trade_day")
    active = F.array_max(F.filter("_ranges", lambda r: (r.since.isNull() | (r.since <= day)) & (r.until > day)))
    joined = trades.join(per_isin, F.upper("isin") == F.col("_isin"), "left").withColumn("_active", active)
    return joined.select("sor_trans_id", "isin", "trade_day", F.col("_active.id").alias("contract_id"), "_active.position_maturity")


TRADE_ACTIVE_FUTURE_SQL = """
WITH t AS (SELECT DISTINCT sor_trans_id, isin, CAST(trade_time AS DATE) AS trade_day FROM trades),
     d AS (SELECT DISTINCT upper(isin) AS u, trade_day FROM t WHERE isin IS NOT NULL AND trade_day IS NOT NULL),
     q AS (SELECT d.u, d.trade_day, c.* FROM d JOIN contracts c ON upper(c.isin) = d.u
           WHERE c.sec_type = 'FUTR' AND CAST(c.con_expiry AS DATE) > d.trade_day),
     m AS (SELECT u, trade_day, isin, max(id) AS id, max(con_expiry) AS con_expiry FROM q GROUP BY ALL),
     a AS (SELECT u, trade_day, max(q.id) AS contract_id, arg_max({'m': q.position_maturity}, q.id).m AS position_maturity
           FROM q JOIN m USING (u, trade_day, isin, id, con_expiry) GROUP BY ALL)
SELECT sor_trans_id, isin, t.trade_day, contract_id, position_maturity
FROM t LEFT JOIN a ON a.u = upper(t.isin) AND a.trade_day = t.trade_day
"""
