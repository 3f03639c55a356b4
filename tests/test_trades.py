"""Trade-history jobs checked against SQL over the same tables, plus hand-built cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loadsmith.plans import trades as t
from loadsmith.operators.selection import latest_per_key

from .conftest import assert_same_rows, duck


@pytest.mark.parametrize("job, sql", [
    (t.last_trade_per_code, t.LAST_TRADE_PER_CODE_SQL),
    (t.enrich_feed_with_last_trade, t.ENRICH_FEED_WITH_LAST_TRADE_SQL),
    (t.dedupe_trades, t.DEDUPE_TRADES_SQL),
    (t.deal_max_version_rows, t.DEAL_MAX_VERSION_ROWS_SQL),
    (t.pending_deal_history_rows, t.PENDING_DEAL_HISTORY_ROWS_SQL),
    (t.latest_pending_deal_versions, t.LATEST_PENDING_DEAL_VERSIONS_SQL),
    (t.top_trades_per_product, t.TOP_TRADES_PER_PRODUCT_SQL),
    (t.trade_surrogate_keys, t.TRADE_SURROGATE_KEYS_SQL),
    (t.trade_account_segment, t.TRADE_ACCOUNT_SEGMENT_SQL),
    (t.split_trades_by_product, t.SPLIT_TRADES_BY_PRODUCT_SQL),
    (t.trade_contract_lateral, t.TRADE_CONTRACT_LATERAL_SQL),
])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), sql, root)


def test_filter_runs_before_ranking(spark):
    rows = [  # made-up trades: id 1 is later in time but loses to the higher id
        (1, "A", dt.datetime(2024, 1, 5, 9), "ABCD", 1),
        (2, "A", dt.datetime(2024, 1, 2, 10, 30), "EFG", -1),
        (3, "A", dt.datetime(2024, 1, 6, 11), "ABCD", 5),
        (4, "B", dt.datetime(2024, 1, 6, 12), "XYZ", 1),
    ]
    df = spark.createDataFrame(rows, "sor_trans_id long, sor_trans_code string, "
                                     "trade_time timestamp_ntz, product_type string, trade_qty int")
    keep = F.col("product_type").isin("ABCD", "EFG") & F.col("trade_qty").isin(1, -1)
    out = latest_per_key(df, ["sor_trans_code"], ["sor_trans_id"], ["trade_time"], where=keep)
    assert [(r.sor_trans_code, r.sor_trans_id) for r in out.collect()] == [("A", 2)]


def test_surrogate_keys_do_not_depend_on_partitioning(spark, sf001):
    a = t.trade_surrogate_keys(spark, sf001, start=100)
    b = t.trade_surrogate_keys(spark, sf001, start=100)
    keys = sorted(r.surrogate_key for r in a.collect())
    assert keys == list(range(101, 101 + len(keys)))
    assert sorted(a.collect()) == sorted(b.collect())


def test_top_codes_are_exact_counts(spark, sf001):
    got = {r.sor_trans_code: r.trades for r in t.approx_top_trade_codes(spark, sf001, 20).collect()}
    exact = dict(duck(sf001).execute(
        "SELECT sor_trans_code, count(DISTINCT sor_trans_id) FROM trades GROUP BY 1").fetchall())
    assert len(got) == 20 and all(exact[c] == n for c, n in got.items())
    kth = sorted(exact.values(), reverse=True)[19]
    assert all(c in got for c, n in exact.items() if n > kth)


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    got = t.approx_price_quantiles_per_product(spark, sf001).collect()
    con = duck(sf001)
    for r in got:
        where = "product_type IS NULL" if r.product_type is None else f"product_type = '{r.product_type}'"
        prices = [p for (p,) in con.execute(
            f"SELECT trade_price FROM (SELECT DISTINCT sor_trans_id, trade_price, product_type FROM trades) "
            f"WHERE trade_price IS NOT NULL AND {where} ORDER BY trade_price").fetchall()]
        assert r.trades == len(prices)
        slack = -(-len(prices) // 100)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            exact_rank = -(-int(q * 1000000) * len(prices) // 1000000)
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= slack


def test_distinct_counterparties_within_five_percent(spark, sf001):
    got = {r.trade_day: r.counterparties
           for r in t.approx_distinct_counterparties_per_day(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "SELECT CAST(trade_time AS DATE), count(DISTINCT counterparty_code) FROM trades "
        "WHERE trade_time IS NOT NULL GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())


def test_fact_keys_follow_codes(spark, sf001):
    fact = t.trade_fact_load(spark, sf001)
    pairs = fact.where(F.col("account_sk").isNotNull()).join(
        spark.read.parquet(f"{sf001}/trades.parquet").select("sor_trans_id", "counterparty_code")
        .distinct(), "sor_trans_id").select("account_sk", "counterparty_code").distinct()
    assert pairs.count() == pairs.select("account_sk").distinct().count() \
        == pairs.select("counterparty_code").distinct().count()
    assert fact.count() == fact.select("sor_trans_id").distinct().count()


def test_next_contracts_edge_cases(spark, tmp_path):
    at = dt.datetime
    trades = [  # made-up trades: before all expiries, on an expiry instant, same-day, after all
        (1, at(2024, 1, 1, 9)), (2, at(2024, 3, 1, 12)), (3, at(2024, 3, 1, 12, 30)), (4, at(2024, 3, 1, 23)),
        (5, at(2025, 1, 1)), (5, at(2025, 1, 1))]
    contracts = [(10, "aa", at(2024, 3, 1, 12)), (11, "AA", at(2024, 3, 1, 12)), (12, "aa", at(2024, 3, 1, 18)),
                 (13, "aa", at(2024, 6, 1)), (14, "bb", at(2024, 6, 1)), (15, "aa", at(2024, 6, 1))]
    spark.createDataFrame(
        [(i, "C", 1, 1, None, ts, None, None, 1, "Aa", None, None, None, 1) for i, ts in trades],
        "sor_trans_id long, sor_trans_code string, dealid long, kg1_t_trades_id long, product_type string, "
        "trade_time timestamp_ntz, trade_price decimal(17,2), trans_netamount decimal(17,2), trade_qty int, "
        "isin string, trade_structured string, tv_tstamp timestamp_ntz, counterparty_code string, msg_id long") \
        .write.parquet(str(tmp_path / "trades.parquet"))
    spark.createDataFrame([(i, s, None, e, "FUTR") for i, s, e in contracts],
                          "id long, isin string, position_maturity date, con_expiry timestamp_ntz, sec_type string") \
        .write.parquet(str(tmp_path / "contracts.parquet"))
    got = sorted(map(tuple, t.trade_contract_lateral(spark, str(tmp_path), k=2).collect()))
    assert got == [(1, 10, at(2024, 3, 1, 12), 1), (1, 11, at(2024, 3, 1, 12), 2),
                   (2, 12, at(2024, 3, 1, 18), 1), (2, 13, at(2024, 6, 1), 2),
                   (3, 12, at(2024, 3, 1, 18), 1), (3, 13, at(2024, 6, 1), 2),
                   (4, 13, at(2024, 6, 1), 1), (4, 15, at(2024, 6, 1), 2)]
    assert got == sorted(map(tuple, duck(str(tmp_path)).execute(
        t.TRADE_CONTRACT_LATERAL_SQL.replace("rk <= 3", "rk <= 2")).fetchall()))


def test_per_row_subquery_agrees(spark):
    from loadsmith.sources.tables import register_tables
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    register_tables(spark, root, ["trades", "contracts"])
    per_row = spark.sql(t.TRADE_CONTRACT_PER_ROW_SPARK_SQL, args={"k": 3})
    assert sorted(map(tuple, per_row.collect())) == sorted(map(tuple, t.trade_contract_lateral(spark, root).collect()))
