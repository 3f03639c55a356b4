"""Jobs over the stored trade history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.keys import assign_surrogate_keys
from ..operators.lookups import lookup_columns
from ..operators.ordered import with_running_sum
from ..operators.selection import keep_group_max, latest_pending, latest_per_key, top_n_per_group
from ..session import new_location
from ..sources.sinks import read_back, write_split, write_table
from ..sources.tables import SCHEMAS, read_table

# Product types and quantities whose trades qualify as the "last trade" of a code group.
LAST_TRADE_PRODUCT_TYPES = ["ABCD", "EFG"]
LAST_TRADE_QUANTITIES = [1, -1]

LAST_TRADE_SCHEMA = T.StructType([
    T.StructField("sor_trans_code", T.StringType()), T.StructField("sor_trans_id", T.LongType()),
    T.StructField("trade_day", T.DateType()), T.StructField("trade_price", T.DecimalType(17, 2)),
    T.StructField("trans_netamount", T.DecimalType(17, 2))])


def qualifying_last_trades(trades: DataFrame) -> DataFrame:
    """Highest-id qualifying trade per code group, filtered before ranking."""
    keep = (F.col("product_type").isin(*LAST_TRADE_PRODUCT_TYPES)
            & F.col("trade_qty").isin(*LAST_TRADE_QUANTITIES))
    latest = latest_per_key(trades, ["sor_trans_code"], ["sor_trans_id"],
                            ["trade_time", "trade_price", "trans_netamount"], where=keep)
    return latest.select("sor_trans_code", "sor_trans_id",
                         F.to_date("trade_time").alias("trade_day"),
                         "trade_price", "trans_netamount")


def last_trade_per_code(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Last qualifying trade per code group, written as a lookup table and read back."""
    path = out or new_location(spark, "lookups", "last_trade_per_code")
    write_table(qualifying_last_trades(read_table(spark, root, "trades")), path)
    return read_back(spark, path, LAST_TRADE_SCHEMA)


LAST_TRADE_PER_CODE_SQL = """
SELECT sor_trans_code, sor_trans_id, CAST(trade_time AS DATE) AS trade_day, trade_price, trans_netamount
FROM (SELECT *, row_number() OVER (PARTITION BY sor_trans_code ORDER BY sor_trans_id DESC) AS rn
      FROM trades WHERE product_type IN ('ABCD', 'EFG') AND trade_qty IN (1, -1))
WHERE rn = 1
"""


def enrich_feed_with_last_trade(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row with the last stored qualifying trade of its code group (or NULLs)."""
    feed = read_table(spark, root, "trade_feed").select("row_id", "trans_code")
    last = qualifying_last_trades(read_table(spark, root, "trades"))
    joined = lookup_columns(feed, last, "trans_code", "sor_trans_code",
                            ["sor_trans_id", "trade_day", "trade_price", "trans_netamount"])
    return joined.select("row_id", "trans_code",
                         F.col("sor_trans_id").alias("last_sor_trans_id"),
                         F.col("trade_day").alias("last_trade_day"),
                         F.col("trade_price").alias("last_trade_price"),
                         F.col("trans_netamount").alias("last_trans_netamount"))


ENRICH_FEED_WITH_LAST_TRADE_SQL = f"""
WITH last AS ({LAST_TRADE_PER_CODE_SQL})
SELECT f.row_id, f.trans_code, l.sor_trans_id AS last_sor_trans_id, l.trade_day AS last_trade_day,
       l.trade_price AS last_trade_price, l.trans_netamount AS last_trans_netamount
FROM trade_feed f LEFT JOIN last l ON f.trans_code = l.sor_trans_code
"""


def dedupe_trades(spark: SparkSession, root: str) -> DataFrame:
    """One row per trade id with the number of stored copies."""
    trades = read_table(spark, root, "trades")
    others = [c for c in trades.columns if c != "sor_trans_id"]
    return (trades.groupBy("sor_trans_id")
            .agg(*[F.any_value(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies"))
            .select(*trades.columns, "copies"))


DEDUPE_TRADES_SQL = """
SELECT sor_trans_id, any_value(sor_trans_code) AS sor_trans_code, any_value(dealid) AS dealid,
       any_value(kg1_t_trades_id) AS kg1_t_trades_id, any_value(product_type) AS product_type,
       any_value(trade_time) AS trade_time, any_value(trade_price) AS trade_price,
       any_value(trans_netamount) AS trans_netamount, any_value(trade_qty) AS trade_qty,
       any_value(isin) AS isin, any_value(trade_structured) AS trade_structured,
       any_value(tv_tstamp) AS tv_tstamp, any_value(counterparty_code) AS counterparty_code,
       any_value(msg_id) AS msg_id, count(*) AS copies
FROM trades GROUP BY sor_trans_id
"""


def deal_max_version_rows(spark: SparkSession, root: str) -> DataFrame:
    """Trade rows carrying their (deal, product type)'s highest version id; ties kept."""
    trades = read_table(spark, root, "trades").select(
        "sor_trans_id", "dealid", "product_type", "kg1_t_trades_id")
    return keep_group_max(trades, ["dealid", "product_type"], "kg1_t_trades_id").distinct()


DEAL_MAX_VERSION_ROWS_SQL = """
SELECT DISTINCT sor_trans_id, dealid, product_type, kg1_t_trades_id
FROM (SELECT *, max(kg1_t_trades_id) OVER (PARTITION BY dealid, product_type) AS mx FROM trades)
WHERE kg1_t_trades_id = mx
"""


def pending_pairs(deal_status: DataFrame) -> DataFrame:
    """(dealid, product_type) pairs staged with status exactly 'N'."""
    return (deal_status.where(F.col("status_flag") == "N")
            .select("dealid", "product_type").distinct())


def pending_deal_history_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every stored version row of pending deals, each distinct row once."""
    trades = read_table(spark, root, "trades")
    pending = pending_pairs(read_table(spark, root, "deal_status"))
    return (trades.join(pending, ["dealid", "product_type"], "left_semi")
            .select("sor_trans_id", "dealid", "product_type", "kg1_t_trades_id", "trade_time")
            .distinct())


PENDING_DEAL_HISTORY_ROWS_SQL = """
SELECT DISTINCT t.sor_trans_id, t.dealid, t.product_type, t.kg1_t_trades_id, t.trade_time
FROM trades t
WHERE EXISTS (SELECT 1 FROM deal_status s WHERE s.dealid = t.dealid
              AND s.product_type = t.product_type AND s.status_flag = 'N')
"""


def latest_pending_deal_versions(spark: SparkSession, root: str) -> DataFrame:
    """Newest version rows of each pending (deal, product type); ties kept, copies once."""
    trades = read_table(spark, root, "trades").select(
        "sor_trans_id", "dealid", "product_type", "kg1_t_trades_id", "isin",
        "trade_structured", "tv_tstamp")
    staging = read_table(spark, root, "deal_status")
    return latest_pending(trades, staging, ["dealid", "product_type"], "kg1_t_trades_id",
                          F.col("status_flag") == "N",
                          ["sor_trans_id", "dealid", "product_type", "isin", "trade_structured", "tv_tstamp"])


LATEST_PENDING_DEAL_VERSIONS_SQL = """
WITH p AS (
  SELECT t.*, max(t.kg1_t_trades_id) OVER (PARTITION BY t.dealid, t.product_type) AS mx
  FROM trades t
  WHERE EXISTS (SELECT 1 FROM deal_status s WHERE s.dealid = t.dealid
                AND s.product_type = t.product_type AND s.status_flag = 'N'))
SELECT DISTINCT sor_trans_id, dealid, product_type, isin, trade_structured, tv_tstamp
FROM p WHERE kg1_t_trades_id = mx
"""


def top_trades_per_product(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` largest distinct trades by net amount per product type."""
    trades = (read_table(spark, root, "trades")
              .select("product_type", "sor_trans_id", "trans_netamount")
              .where(F.col("trans_netamount").isNotNull()))
    top = top_n_per_group(trades, ["product_type"],
                          [F.col("trans_netamount").desc(), F.col("sor_trans_id").desc()],
                          n, "sor_trans_id")
    return top.select("product_type", "rank", "sor_trans_id", "trans_netamount")


TOP_TRADES_PER_PRODUCT_SQL = """
SELECT product_type, CAST(rk AS INTEGER) AS rank, sor_trans_id, trans_netamount
FROM (SELECT *, row_number() OVER (PARTITION BY product_type
                                   ORDER BY trans_netamount DESC, sor_trans_id DESC) AS rk
      FROM (SELECT DISTINCT product_type, sor_trans_id, trans_netamount FROM trades
            WHERE trans_netamount IS NOT NULL))
WHERE rk <= 10
"""


def approx_top_trade_codes(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` code groups with the most distinct trades, to spot skew.

    Counts are exact: the distinct aggregation is planned as a map-side
    partial aggregate on (code, id), which is skew-safe, and its cost is one
    shuffle of distinct ids.
    """
    trades = read_table(spark, root, "trades")
    counts = trades.groupBy("sor_trans_code").agg(
        F.count_distinct("sor_trans_id").alias("trades"))
    return counts.orderBy(F.col("trades").desc(), F.col("sor_trans_code")).limit(k)


def approx_distinct_counterparties_per_day(spark: SparkSession, root: str,
                                           rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct counterparties trading each day."""
    trades = read_table(spark, root, "trades").where(F.col("trade_time").isNotNull())
    return (trades.groupBy(F.to_date("trade_time").alias("trade_day"))
            .agg(F.approx_count_distinct("counterparty_code", rsd).cast("double")
                 .alias("counterparties")))


def approx_price_quantiles_per_product(spark: SparkSession, root: str,
                                       accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of price per product type."""
    trades = (read_table(spark, root, "trades")
              .select("sor_trans_id", "product_type", "trade_price")
              .where(F.col("trade_price").isNotNull())
              .dropDuplicates(["sor_trans_id"]))
    q = F.percentile_approx("trade_price", [0.5, 0.9, 0.99], accuracy)
    return (trades.groupBy("product_type")
            .agg(F.count(F.lit(1)).alias("trades"), q.alias("_q"))
            .select("product_type", "trades",
                    *[F.col("_q")[i].cast("decimal(17,2)").alias(n)
                      for i, n in enumerate(["p50", "p90", "p99"])]))


def trade_surrogate_keys(spark: SparkSession, root: str, start: int = 0) -> DataFrame:
    """Dense sequence numbers start+1.. for distinct trade ids in id order."""
    ids = read_table(spark, root, "trades").select("sor_trans_id").distinct()
    return assign_surrogate_keys(ids, ["sor_trans_id"], start).select("sor_trans_id", "surrogate_key")


TRADE_SURROGATE_KEYS_SQL = """
SELECT sor_trans_id, row_number() OVER (ORDER BY sor_trans_id) AS surrogate_key
FROM (SELECT DISTINCT sor_trans_id FROM trades)
"""


def trade_account_segment(spark: SparkSession, root: str) -> DataFrame:
    """Segment of each distinct trade's counterparty account; the trade count is unchanged."""
    trades = (read_table(spark, root, "trades").select("sor_trans_id", "counterparty_code")
              .dropDuplicates(["sor_trans_id"]))
    accounts = read_table(spark, root, "accounts")
    return lookup_columns(trades, accounts, "counterparty_code", "ucndg", ["segment"])


TRADE_ACCOUNT_SEGMENT_SQL = """
SELECT t.sor_trans_id, t.counterparty_code, a.segment
FROM (SELECT DISTINCT sor_trans_id, counterparty_code FROM trades) t
LEFT JOIN accounts a ON a.ucndg = t.counterparty_code
"""

ACCOUNT_DIMENSION_SCHEMA = T.StructType([
    T.StructField("account_sk", T.LongType()), T.StructField("ucndg", T.StringType()),
    T.StructField("account_name", T.StringType()), T.StructField("segment", T.StringType()),
    T.StructField("country_code", T.StringType()), T.StructField("opened_on", T.DateType())])

TRADE_FACT_SCHEMA = T.StructType([
    T.StructField("sor_trans_id", T.LongType()), T.StructField("dealid", T.LongType()),
    T.StructField("sor_trans_code", T.StringType()), T.StructField("account_sk", T.LongType()),
    T.StructField("trade_day", T.DateType()), T.StructField("trade_qty", T.IntegerType()),
    T.StructField("trade_price", T.DecimalType(17, 2)),
    T.StructField("trans_netamount", T.DecimalType(17, 2))])


def trade_fact_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Star-schema trade fact: account surrogate key, deal and code as degenerate dimensions.

    The account dimension is keyed first and written, then the fact reads it
    back, so both tables agree on the keys.
    """
    out = out or new_location(spark, "star")
    accounts = read_table(spark, root, "accounts")
    dim = assign_surrogate_keys(accounts, ["ucndg"], 0, name="account_sk")
    dim_path = write_table(dim.select(*ACCOUNT_DIMENSION_SCHEMA.fieldNames()), f"{out}/dim_account")
    dim = read_back(spark, dim_path, ACCOUNT_DIMENSION_SCHEMA)
    trades = read_table(spark, root, "trades").dropDuplicates(["sor_trans_id"])
    fact = lookup_columns(trades, dim, "counterparty_code", "ucndg", ["account_sk"]).select(
        "sor_trans_id", "dealid", "sor_trans_code", "account_sk",
        F.to_date("trade_time").alias("trade_day"), "trade_qty", "trade_price", "trans_netamount")
    fact_path = write_table(fact, f"{out}/fact_trade")
    return read_back(spark, fact_path, TRADE_FACT_SCHEMA)


def split_trades_by_product(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write trades into one folder per product type, read them back and count per folder."""
    path = out or new_location(spark, "split", "trades_by_product")
    write_split(read_table(spark, root, "trades"), "product_type", path)
    back = read_back(spark, path, SCHEMAS["trades"])
    return back.groupBy("product_type").agg(F.count(F.lit(1)).alias("row_count"))


SPLIT_TRADES_BY_PRODUCT_SQL = """
SELECT product_type, count(*) AS row_count FROM trades GROUP BY product_type
"""


def trade_contract_lateral(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per distinct trade, the ``k`` earliest contracts on its ISIN expiring after the trade.

    The per-row subquery becomes a position search instead of pairing each
    trade with every contract of its ISIN.  With contracts ranked 1, 2, ... per
    ISIN by (expiry, id), a trade at time t on day d wants ranks c+1 .. c+k,
    where c counts the ISIN's contracts expiring at or before t:

    * contracts expiring before day d are a running count over the ISIN's
      distinct trade and expiry days (a window over days, not rows);
    * contracts expiring on day d itself are counted by a running count over
      that day's trades and expiries, partitioned by (ISIN, day), and only for
      days on which something expires.

    Every window is partitioned by ISIN and day or runs over distinct days, so
    an ISIN with a large share of the trades is still spread over many tasks.
    """
    trades = (read_table(spark, root, "trades")
              .where(F.col("trade_time").isNotNull() & F.col("isin").isNotNull())
              .select("sor_trans_id", F.upper("isin").alias("isin_key"), "trade_time")
              .dropDuplicates(["sor_trans_id"])
              .withColumn("day", F.to_date("trade_time")))
    contracts = (read_table(spark, root, "contracts")
                 .where(F.col("isin").isNotNull() & F.col("con_expiry").isNotNull())
                 .select(F.col("id").alias("contract_id"), F.upper("isin").alias("isin_key"), "con_expiry")
                 .withColumn("day", F.to_date("con_expiry")))
    order = ["con_expiry", "contract_id"]
    ranked = with_running_sum(contracts.withColumn("_one", F.lit(1)), ["isin_key"], order, "_one", "crank",
                              bucket=F.col("day")).drop("_one")
    expiring = contracts.groupBy("isin_key", "day").agg(F.count(F.lit(1)).alias("_n"))
    trade_days = trades.select("isin_key", "day").distinct().withColumn("_n", F.lit(0).cast("long"))
    days = expiring.unionByName(trade_days).groupBy("isin_key", "day").agg(F.sum("_n").alias("_n"))
    by_day = Window.partitionBy("isin_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("isin_key", "day", F.coalesce(F.sum("_n").over(by_day), F.lit(0)).alias("before_day"),
                       (F.col("_n") > 0).alias("has_expiry"))
    located = trades.join(days, ["isin_key", "day"], "inner")
    # Trades on a day with expiries: count that day's contracts expiring at or before the trade.
    busy = located.where("has_expiry").select("isin_key", "day", F.col("trade_time").alias("t"),
                                              F.lit(1).alias("kind"), "sor_trans_id")
    expiries = contracts.select("isin_key", "day", F.col("con_expiry").alias("t"), F.lit(0).alias("kind"),
                                F.lit(None).cast("long").alias("sor_trans_id"))
    within_day = Window.partitionBy("isin_key", "day").orderBy("t", "kind").rowsBetween(
        Window.unboundedPreceding, 0)
    counted = (busy.unionByName(expiries)
               .withColumn("within", F.sum(1 - F.col("kind")).over(within_day))
               .where(F.col("kind") == 1).select("sor_trans_id", "within"))
    located = located.join(counted, "sor_trans_id", "left").select(
        "sor_trans_id", "isin_key", (F.col("before_day") + F.coalesce("within", F.lit(0))).alias("c"))
    wanted = located.select("sor_trans_id", "isin_key", "c",
                            F.explode(F.sequence(F.col("c") + 1, F.col("c") + k)).alias("crank"))
    return (wanted.join(ranked.select("isin_key", "crank", "contract_id", "con_expiry"), ["isin_key", "crank"])
            .select("sor_trans_id", "contract_id", "con_expiry", (F.col("crank") - F.col("c")).cast("int").alias("rank")))


TRADE_CONTRACT_SCHEMA = T.StructType([
    T.StructField("sor_trans_id", T.LongType()), T.StructField("contract_id", T.LongType()),
    T.StructField("con_expiry", T.TimestampNTZType()), T.StructField("rank", T.IntegerType())])


# The same result as a per-row subquery in Spark SQL (over registered views);
# Spark plans it by pairing each trade with the contracts of its ISIN, so the
# job above uses day-level counts instead.
TRADE_CONTRACT_PER_ROW_SPARK_SQL = """
SELECT t.sor_trans_id, c.contract_id, c.con_expiry, CAST(c.rank AS INT) AS rank
FROM (SELECT DISTINCT sor_trans_id, isin, trade_time FROM trades WHERE trade_time IS NOT NULL AND isin IS NOT NULL) t,
LATERAL (SELECT id AS contract_id, con_expiry, row_number() OVER (ORDER BY con_expiry, id) AS rank
         FROM contracts WHERE upper(contracts.isin) = upper(t.isin) AND con_expiry > t.trade_time
         ORDER BY con_expiry, id LIMIT :k) c
"""

TRADE_CONTRACT_LATERAL_SQL = """
SELECT sor_trans_id, contract_id, con_expiry, CAST(rk AS INTEGER) AS rank
FROM (SELECT t.sor_trans_id, c.id AS contract_id, c.con_expiry,
             row_number() OVER (PARTITION BY t.sor_trans_id ORDER BY c.con_expiry, c.id) AS rk
      FROM (SELECT DISTINCT sor_trans_id, isin, trade_time FROM trades
            WHERE trade_time IS NOT NULL AND isin IS NOT NULL) t
      JOIN contracts c ON upper(c.isin) = upper(t.isin) AND c.con_expiry > t.trade_time)
WHERE rk <= 3
"""
