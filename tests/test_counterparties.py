"""Counterparty resolution jobs against SQL, plus the hand-built cascade."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from loadsmith.operators.graph import connected_components
from loadsmith.operators.lookups import account_lookup, preferred_rows, resolve_key
from loadsmith.plans import counterparties as c

from .conftest import assert_same_rows, duck


@pytest.mark.parametrize("job, sql", [
    (c.preferred_matchcode, c.PREFERRED_MATCHCODE_SQL),
    (c.matchcode_account_chain, c.MATCHCODE_ACCOUNT_CHAIN_SQL),
    (c.feed_direct_account_check, c.FEED_DIRECT_ACCOUNT_CHECK_SQL),
    (c.resolve_feed_counterparty, c.RESOLVE_FEED_COUNTERPARTY_SQL),
    (c.feed_account_attributes, c.FEED_ACCOUNT_ATTRIBUTES_SQL),
    (c.matchcode_all_candidates, c.MATCHCODE_ALL_CANDIDATES_SQL),
    (c.counterparty_exposure, c.COUNTERPARTY_EXPOSURE_SQL),
    (c.counterparty_resolution_stats, c.COUNTERPARTY_RESOLUTION_STATS_SQL),
    (c.materialize_preferred_matchcodes, c.MATERIALIZE_PREFERRED_MATCHCODES_SQL),
    (c.counterparty_match_clusters, c.COUNTERPARTY_MATCH_CLUSTERS_SQL),
])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), sql, root)


def test_resolution_cascade_hand_built(spark):
    accounts = spark.createDataFrame([(a,) for a in ["N1", "N2", "N3", "N4"]], "ucndg string")
    xref = spark.createDataFrame([  # made-up cross-reference rows
        ("ABC", "N1", "DOMEROPL"), ("ABC", "N2", "KAK1"), ("DGF", "N2", "KAK2"), ("DGF", "N3", "JARO"),
        ("JJ", "N3", "JARO"), ("JJ", "N4", "OTHER"), ("BAD", "N9", "DOMEROPL"), ("BAD", "N1", "KAK1"),
        ("B_C", "N4", "OTHER")], "matchcode string, ndg string, source string") \
        .withColumn("loaded_at", F.lit(dt.datetime(2024, 1, 1)))
    codes = [("N4", "NDG", "N4", "direct"), ("ABC", "NDG", "N1", "whole"), ("JJ", "EXT", "N3", "whole"),
             ("ABC_DGF", "EXT", "N2", "after"), ("ABC_ZZZ", "EXT", "N1", "before"),
             ("A_B_C", "EXT", "N4", "after"), ("BAD", "EXT", None, "none"), (None, "EXT", None, "none")]
    feed = spark.createDataFrame([(i, code, kind) for i, (code, kind, _, _) in enumerate(codes)],
                                 "row_id long, counterparty_code string, cpty_code_type string")
    lookup = account_lookup(preferred_rows(xref), accounts)
    got = {r.row_id: (r.resolved_ndg, r.resolved_by) for r in
           resolve_key(feed, "counterparty_code", "cpty_code_type", lookup, accounts).collect()}
    assert got == {i: (ndg, by) for i, (_, _, ndg, by) in enumerate(codes)}
    unchecked = resolve_key(feed, "counterparty_code", "cpty_code_type", lookup, accounts,
                            verify_direct=False).where("row_id = 1").first()
    assert unchecked.resolved_ndg == "ABC"
    last = account_lookup(preferred_rows(xref, third_last=True), accounts)
    jj = resolve_key(feed, "counterparty_code", "cpty_code_type", last, accounts) \
        .where("row_id = 2").first()
    assert jj.resolved_ndg == "N4"


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        parent[find(a)] = find(b)
    return find


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clusters_match_union_find(spark, request, which):
    root = request.getfixturevalue(which)
    rows = duck(root).execute("SELECT matchcode, ndg FROM matchcodes WHERE ndg IS NOT NULL").fetchall()
    find = _union_find([("m" + m, "a" + n) for m, n in rows])
    groups = {}
    for _, n in rows:
        groups.setdefault(find("a" + n), set()).add(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.ndg: (r.cluster_id, r.cluster_size) for r in c.counterparty_match_clusters(spark, root).collect()}
    assert got == expected


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d"), ("x", "y")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"}


def test_long_chain_settles_in_few_rounds(spark):
    nodes = random.Random(5).sample(range(1000), 400)
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:])), "src long, dst long")
    rows = connected_components(edges).collect()
    assert sorted(r.node for r in rows) == sorted(nodes) and {r.component for r in rows} == {min(nodes)}


def test_lookup_is_reused_until_refresh(spark, sf001, tmp_path):
    path = str(tmp_path / "lookup")
    first = c.materialize_preferred_matchcodes(spark, sf001, path)
    n = first.count()
    again = c.materialize_preferred_matchcodes(spark, "/nonexistent", path)
    assert again.count() == n
    refreshed = c.materialize_preferred_matchcodes(spark, sf001, path, refresh=True)
    assert refreshed.count() == n
    assert len(list((tmp_path / "lookup").glob("version=*"))) == 2
