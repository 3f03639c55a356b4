"""Counterparty resolution: match-code preferences, account lookups and monitoring."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..operators.lookups import (account_lookup, lookup_all, lookup_columns, lookup_exists,
                                 preferred_rows, resolve_key)
from ..functions.dates import ntz_lit
from ..session import new_location, work_dir
from ..sources.sinks import materialize_lookup, read_back, write_table
from ..sources.tables import read_table
from .feed import NUMBER_RULES, RESENT_MARKED_SQL, VALIDATE_TRADE_FEED_SQL, not_resent


def preferred(spark: SparkSession, root: str) -> DataFrame:
    return preferred_rows(read_table(spark, root, "matchcodes"))


def preferred_matchcode(spark: SparkSession, root: str) -> DataFrame:
    """One preferred cross-reference row per match code, by source priority."""
    return preferred(spark, root).select("matchcode", "ndg", "source", "priority")


_PRIORITY = ("CASE WHEN source = 'DOMEROPL' THEN 1 WHEN starts_with(source, 'KAK') THEN 2 "
             "WHEN source = 'JARO' THEN 3 ELSE 4 END")

PREFERRED_MATCHCODE_SQL = f"""
SELECT matchcode, ndg, source, CAST(priority AS INTEGER) AS priority FROM (
  SELECT *, {_PRIORITY} AS priority,
         row_number() OVER (PARTITION BY matchcode ORDER BY {_PRIORITY}, loaded_at,
                            ndg ASC NULLS LAST, source ASC NULLS LAST) AS rn
  FROM matchcodes) WHERE rn = 1
"""


def matchcode_account_chain(spark: SparkSession, root: str) -> DataFrame:
    """Match code -> preferred row -> account, NULL when a hop misses (no fallback)."""
    accounts = read_table(spark, root, "accounts")
    chain = lookup_columns(preferred(spark, root).select("matchcode", "ndg"), accounts, "ndg", "ucndg",
                           ["ucndg", "account_name", "segment"])
    return chain.select("matchcode", "ucndg", "account_name", "segment")


MATCHCODE_ACCOUNT_CHAIN_SQL = f"""
SELECT p.matchcode, a.ucndg, a.account_name, a.segment
FROM ({PREFERRED_MATCHCODE_SQL}) p LEFT JOIN accounts a ON a.ucndg = p.ndg
"""


def feed_direct_account_check(spark: SparkSession, root: str) -> DataFrame:
    """Is each feed row's counterparty code itself a known account?"""
    feed = read_table(spark, root, "trade_feed").select("row_id", "counterparty_code")
    return lookup_exists(feed, read_table(spark, root, "accounts"), "counterparty_code", "ucndg",
                         "is_account")


FEED_DIRECT_ACCOUNT_CHECK_SQL = """
SELECT row_id, counterparty_code,
       counterparty_code IS NOT NULL AND counterparty_code IN (SELECT ucndg FROM accounts) AS is_account
FROM trade_feed
"""


def resolved_feed(spark: SparkSession, root: str, feed: DataFrame | None = None) -> DataFrame:
    """``feed`` (default: the whole feed) with each row's account ``resolved_ndg`` and the step ``resolved_by``."""
    whole = read_table(spark, root, "trade_feed")
    accounts = read_table(spark, root, "accounts")
    lookup = account_lookup(preferred(spark, root), accounts)
    return resolve_key(feed if feed is not None else whole, "counterparty_code", "cpty_code_type", lookup, accounts,
                       codes=whole)


def resolve_feed_counterparty(spark: SparkSession, root: str) -> DataFrame:
    """Each feed row's counterparty code resolved through the direct check and match codes."""
    return resolved_feed(spark, root).select("row_id", "counterparty_code", "resolved_ndg", "resolved_by")


RESOLVED_FEED_SQL = f"""
WITH lk AS (SELECT p.matchcode, p.ndg FROM ({PREFERRED_MATCHCODE_SQL}) p
            WHERE p.ndg IN (SELECT ucndg FROM accounts)),
     f AS (SELECT row_id, counterparty_code AS c, cpty_code_type, received_at,
                  instr(counterparty_code, '_') AS sep FROM trade_feed),
     r AS (SELECT f.*,
             CASE WHEN cpty_code_type = 'NDG' AND c IN (SELECT ucndg FROM accounts) THEN c END AS d,
             (SELECT ndg FROM lk WHERE lk.matchcode = f.c) AS w,
             CASE WHEN sep > 0 THEN (SELECT ndg FROM lk WHERE lk.matchcode = substr(f.c, f.sep + 1)) END AS a,
             CASE WHEN sep > 0 THEN (SELECT ndg FROM lk WHERE lk.matchcode = substr(f.c, 1, f.sep - 1)) END AS b
           FROM f)
SELECT row_id, c AS counterparty_code, received_at, coalesce(d, w, a, b) AS resolved_ndg,
       CASE WHEN d IS NOT NULL THEN 'direct' WHEN w IS NOT NULL THEN 'whole'
            WHEN a IS NOT NULL THEN 'after' WHEN b IS NOT NULL THEN 'before' ELSE 'none' END AS resolved_by
FROM r
"""

RESOLVE_FEED_COUNTERPARTY_SQL = f"""
SELECT row_id, counterparty_code, resolved_ndg, resolved_by FROM ({RESOLVED_FEED_SQL})
"""


def feed_account_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Account name, segment and country of every feed row's resolved counterparty."""
    resolved = resolved_feed(spark, root).select("row_id", "resolved_ndg")
    accounts = read_table(spark, root, "accounts")
    return lookup_columns(resolved, accounts, "resolved_ndg", "ucndg",
                          ["account_name", "segment", "country_code"])


FEED_ACCOUNT_ATTRIBUTES_SQL = f"""
SELECT r.row_id, r.resolved_ndg, a.account_name, a.segment, a.country_code
FROM ({RESOLVED_FEED_SQL}) r LEFT JOIN accounts a ON a.ucndg = r.resolved_ndg
"""


def matchcode_all_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Every cross-reference row matching each feed row's code; misses kept once."""
    feed = read_table(spark, root, "trade_feed").select("row_id", "counterparty_code")
    xref = read_table(spark, root, "matchcodes")
    return lookup_all(feed, xref, "counterparty_code", "matchcode", ["ndg", "source", "loaded_at"])


MATCHCODE_ALL_CANDIDATES_SQL = """
SELECT f.row_id, f.counterparty_code, m.ndg, m.source, m.loaded_at
FROM trade_feed f LEFT JOIN matchcodes m ON m.matchcode = f.counterparty_code
"""


def counterparty_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Net amount of incoming trades per resolved account, re-sent rows counted once."""
    feed = not_resent(read_table(spark, root, "trade_feed"))
    net_rule = next(r for r in NUMBER_RULES if r.field == "net_amount")
    err = net_rule.check(F.col("net_amount"))
    resolved = resolved_feed(spark, root, feed).where(F.col("resolved_ndg").isNotNull())
    amounts = resolved.select("resolved_ndg", net_rule.convert(F.col("net_amount"), err).alias("net_amount"))
    return amounts.groupBy("resolved_ndg").agg(
        F.count(F.lit(1)).alias("feed_rows"), F.count("net_amount").alias("priced_rows"),
        F.sum("net_amount").cast("decimal(28,2)").alias("net_amount_total"))


def counterparty_resolution_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of feed rows and distinct codes per resolution step."""
    return (resolved_feed(spark, root).groupBy(F.to_date("received_at").alias("received_day"), "resolved_by")
            .agg(F.count(F.lit(1)).alias("feed_rows"),
                 F.count_distinct("counterparty_code").alias("distinct_codes")))


COUNTERPARTY_RESOLUTION_STATS_SQL = f"""
SELECT CAST(received_at AS DATE) AS received_day, resolved_by, count(*) AS feed_rows,
       count(DISTINCT counterparty_code) AS distinct_codes
FROM ({RESOLVED_FEED_SQL}) GROUP BY 1, 2
"""


def materialize_preferred_matchcodes(spark: SparkSession, root: str, path: str | None = None,
                                     refresh: bool = False) -> DataFrame:
    """The preferred match-code lookup as a named table, reused across runs until refreshed.

    By default every folder of tables has its own lookup in the work folder.
    """
    source = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:24]
    path = path or f"{work_dir(spark)}/lookups/preferred_matchcodes/{source}"

    def build() -> DataFrame:
        return matchcode_account_chain(spark, root).select("matchcode", "ucndg")

    return materialize_lookup(spark, build, path, refresh)


MATERIALIZE_PREFERRED_MATCHCODES_SQL = f"""
SELECT matchcode, ucndg FROM ({MATCHCODE_ACCOUNT_CHAIN_SQL})
"""


def counterparty_match_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Accounts linked directly or through chains of shared match codes.

    Nodes are match codes and accounts (kept apart even when their texts are
    equal); every cross-reference row with an account is an edge.
    """
    xref = read_table(spark, root, "matchcodes").where(F.col("ndg").isNotNull())
    edges = xref.select(F.concat(F.lit("m"), F.col("matchcode")).alias("src"),
                        F.concat(F.lit("a"), F.col("ndg")).alias("dst")).distinct()
    components = connected_components(edges)
    accounts = (components.where(F.col("node").startswith("a"))
                .select(F.expr("substring(node, 2)").alias("ndg"), "component"))
    per = accounts.groupBy("component").agg(F.min("ndg").alias("cluster_id"),
                                            F.count(F.lit(1)).alias("cluster_size"))
    return accounts.join(per, "component").select("ndg", "cluster_id", "cluster_size")


COUNTERPARTY_EXPOSURE_SQL = f"""
WITH v AS (SELECT row_id, net_amount FROM ({VALIDATE_TRADE_FEED_SQL})),
     o AS (SELECT row_id FROM ({RESENT_MARKED_SQL}) WHERE row_id = original_row_id)
SELECT r.resolved_ndg, count(*) AS feed_rows, count(v.net_amount) AS priced_rows,
       CAST(sum(v.net_amount) AS DECIMAL(28, 2)) AS net_amount_total
FROM ({RESOLVED_FEED_SQL}) r JOIN v USING (row_id) JOIN o USING (row_id)
WHERE r.resolved_ndg IS NOT NULL GROUP BY 1
"""


COUNTERPARTY_MATCH_CLUSTERS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT 'm' || matchcode AS a, 'a' || ndg AS b FROM matchcodes WHERE ndg IS NOT NULL),
     u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
     reach(src, dst) AS (SELECT a, a FROM u UNION SELECT r.src, u.b FROM reach r JOIN u ON u.a = r.dst),
     acc AS (SELECT src, min(substr(dst, 2)) FILTER (WHERE starts_with(dst, 'a')) AS cluster_id,
                    count(DISTINCT dst) FILTER (WHERE starts_with(dst, 'a')) AS cluster_size
             FROM reach WHERE starts_with(src, 'a') GROUP BY src)
SELECT substr(src, 2) AS ndg, cluster_id, cluster_size FROM acc
"""


def refreshed_lookup(lookup: DataFrame, matchcodes: DataFrame, changed: DataFrame, accounts: DataFrame) -> DataFrame:
    """A match-code lookup brought up to date: only the codes in ``changed`` are looked at again.

    ``matchcodes`` holds the cross-reference rows that count now.
    """
    rebuilt = account_lookup(preferred_rows(matchcodes.join(changed, "matchcode", "left_semi")), accounts)
    return lookup.join(changed, "matchcode", "left_anti").unionByName(rebuilt)


def counterparty_reassignment(spark: SparkSession, root: str, old_time: dt.datetime = dt.datetime(2024, 6, 30),
                              new_time: dt.datetime = dt.datetime(2024, 12, 31), out: str | None = None) -> DataFrame:
    """Incoming trades whose account changes with the cross-reference rows loaded between two times.

    The lookup at ``old_time`` is kept at ``<out>/old`` and brought up to date at
    ``<out>/new`` by the match codes with rows in between; a ``new_time`` before
    ``old_time`` withdraws these rows.  Only trade codes that lead to a changed
    match code are resolved again.
    """
    out = out or new_location(spark, "lookups", "reassignment")
    xref, accounts = read_table(spark, root, "matchcodes"), read_table(spark, root, "accounts")
    at = lambda time: xref.where(F.col("loaded_at") <= ntz_lit(time))
    keep = lambda df, name: read_back(spark, write_table(df, f"{out}/{name}"), df.schema)
    between = (F.col("loaded_at") > ntz_lit(min(old_time, new_time))) & (F.col("loaded_at") <= ntz_lit(max(old_time, new_time)))
    changed = keep(xref.where(between).select("matchcode").distinct(), "changed_codes")
    old = keep(account_lookup(preferred_rows(at(old_time)), accounts), "old")
    new = keep(refreshed_lookup(old, at(new_time), changed, accounts), "new")

    feed = read_table(spark, root, "trade_feed").where("counterparty_code IS NOT NULL").withColumn(
        "kind", F.when(F.col("cpty_code_type") == "NDG", "NDG").otherwise(""))
    codes = feed.select("counterparty_code", "kind").distinct()
    code = F.col("counterparty_code")
    sep = F.instr(code, "_")
    probes = F.array(code, F.when(sep > 0, F.substring(code, sep + 1, F.length(code))), F.when(sep > 0, F.substring(code, F.lit(1), sep - 1)))
    affected = keep(codes.withColumn("matchcode", F.explode(probes)).join(changed, "matchcode", "left_semi")
                    .select("counterparty_code", "kind").distinct(), "affected_codes")
    before = resolve_key(affected, "counterparty_code", "kind", old, accounts).withColumnsRenamed(
        {"resolved_ndg": "old_ndg", "resolved_by": "old_resolved_by"})
    after = resolve_key(affected, "counterparty_code", "kind", new, accounts).withColumnsRenamed(
        {"resolved_ndg": "new_ndg", "resolved_by": "new_resolved_by"})
    moved = before.join(after, ["counterparty_code", "kind"]).where(~F.col("old_ndg").eqNullSafe(F.col("new_ndg")))
    return feed.select("row_id", "counterparty_code", "kind").join(moved, ["counterparty_code", "kind"]).select(
        "row_id", "counterparty_code", "old_ndg", "old_resolved_by", "new_ndg", "new_resolved_by")


def resolved_feed_sql(loaded_until: str) -> str:
    """The resolution of the feed with the cross-reference rows loaded up to a time."""
    return RESOLVED_FEED_SQL.replace("FROM matchcodes", f"FROM (SELECT * FROM matchcodes WHERE loaded_at <= TIMESTAMP '{loaded_until}')")


COUNTERPARTY_REASSIGNMENT_SQL = f"""
SELECT row_id, o.counterparty_code, o.resolved_ndg AS old_ndg, o.resolved_by AS old_resolved_by,
       n.resolved_ndg AS new_ndg, n.resolved_by AS new_resolved_by
FROM ({resolved_feed_sql('2024-06-30')}) o JOIN ({resolved_feed_sql('2024-12-31')}) n USING (row_id)
WHERE o.resolved_ndg IS DISTINCT FROM n.resolved_ndg
"""
