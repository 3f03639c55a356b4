"""Jobs that look up values as they were at another time: contracts, accounts and statements."""

from __future__ import annotations

import datetime as dt

import pytest

from loadsmith.plans import contracts, counterparties
from loadsmith.plans.dimension import counterparty_history_rebuild
from loadsmith.session import new_location

from .conftest import as_multiset, assert_same_rows, data_dir

FOLDERS = ["sf0.01", "odd"]

STATEMENT_SQL = """
WITH t AS (SELECT DISTINCT sor_trans_id, trade_time, trans_netamount,
                  CASE WHEN starts_with(counterparty_code, 'N0') THEN 'CP' || substr(counterparty_code, 3) END AS k
           FROM trades WHERE trade_time IS NOT NULL),
     l AS (SELECT load_id, load_ts, lag(load_ts) OVER (ORDER BY load_ts) AS since FROM load_calendar),
     v AS (SELECT * FROM l JOIN history ON valid_from <= load_ts AND (valid_to IS NULL OR valid_to > load_ts)),
     x AS (SELECT l.load_id, v.bus_key, t.trans_netamount AS a, l.since IS NULL OR trade_time > l.since AS recent
           FROM l JOIN t ON trade_time <= l.load_ts LEFT JOIN v ON v.load_id = l.load_id AND v.bus_key = t.k),
     s AS (SELECT load_id, bus_key, count(*) FILTER (WHERE recent) AS trades, sum(a) FILTER (WHERE recent) AS net_amount,
                  sum(a) AS balance FROM x GROUP BY ALL)
SELECT load_id, v.bus_key, status, segment, country_code, rating, coalesce(trades, 0), net_amount, balance
FROM v LEFT JOIN s USING (load_id, bus_key)
UNION ALL SELECT load_id, NULL, NULL, NULL, NULL, NULL, trades, net_amount, balance FROM s WHERE bus_key IS NULL
"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_active_future(spark, folder):
    root = f"{data_dir()}/{folder}"
    assert_same_rows(contracts.trade_active_future(spark, root), contracts.TRADE_ACTIVE_FUTURE_SQL, root)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reassignment(spark, folder):
    root, out = f"{data_dir()}/{folder}", new_location(spark, "reassigned")
    moved = counterparties.counterparty_reassignment(spark, root, out=out)
    assert_same_rows(moved, counterparties.COUNTERPARTY_REASSIGNMENT_SQL, root)
    back_out = new_location(spark, "reassigned")
    back = counterparties.counterparty_reassignment(spark, root, dt.datetime(2024, 12, 31), dt.datetime(2024, 6, 30), back_out)
    swapped = back.select("row_id", "counterparty_code", "new_ndg", "new_resolved_by", "old_ndg", "old_resolved_by")
    assert as_multiset(swapped.collect()) == as_multiset(moved.collect())
    # The lookup brought up to date equals the one built anew at the same time.
    for kept, built in [(f"{out}/new", f"{back_out}/old"), (f"{back_out}/new", f"{out}/old")]:
        assert as_multiset(spark.read.parquet(kept).collect()) == as_multiset(spark.read.parquet(built).collect())
