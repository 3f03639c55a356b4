"""Feed validation and monitoring jobs against SQL, plus hand-built field cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from loadsmith.functions.validation import Rule, validate_table
from loadsmith.plans import contracts as c
from loadsmith.plans import feed as f

from .conftest import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (f.validate_trade_feed, f.VALIDATE_TRADE_FEED_SQL),
    (f.feed_error_rows, f.FEED_ERROR_ROWS_SQL),
    (f.feed_string_checks, f.FEED_STRING_CHECKS_SQL),
    (f.feed_number_checks, f.FEED_NUMBER_CHECKS_SQL),
    (f.feed_date_checks, f.FEED_DATE_CHECKS_SQL),
    (f.feed_error_summary, f.FEED_ERROR_SUMMARY_SQL),
    (f.feed_late_rows, f.FEED_LATE_ROWS_SQL),
    (f.feed_resent_rows, f.FEED_RESENT_ROWS_SQL),
    (f.feed_trade_reconciliation, f.FEED_TRADE_RECONCILIATION_SQL),
    (c.active_futures_per_isin, c.ACTIVE_FUTURES_PER_ISIN_SQL),
    (c.contract_max_per_isin, c.CONTRACT_MAX_PER_ISIN_SQL),
])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), sql, root)


CASES = [  # made-up raw field values with the expected (error code, clean value)
    ("s", None, None, None), ("s", "", None, None), ("s", "   ", None, None),
    ("s", "abc", None, "abc"), ("s", " a ", None, " a "), ("s", "abc ", 8, None),
    ("n", "-999.99", None, Decimal("-999.99")), ("n", " 12 ", None, Decimal("12.00")),
    ("n", "999.996", None, Decimal("1000.00")), ("n", "1000", 5, None), ("n", "-1000", 5, None),
    ("n", "1e40", 5, None), ("n", "1,234", 2, None), ("n", "NaN", 2, None), ("n", "1d", 2, None),
    ("n", "0e50", None, Decimal("0.00")),
    ("d", "20230228", None, dt.date(2023, 2, 28)), ("d", "20230230", 1, None),
    ("d", "20230228x", 1, None), ("d", " 20230228", 1, None),
]


@pytest.mark.parametrize("kind, raw, code, clean", CASES)
def test_field_rules(spark, kind, raw, code, clean):
    rule = {"s": Rule("F", "string", 3), "n": Rule("F", "number", 3, 2), "d": Rule("F", "date")}[kind]
    df = spark.createDataFrame([(1, raw)], "row_id long, F string")
    row = validate_table(df, [rule], ["row_id"]).first()
    assert row.F == clean
    assert (row.F__error.split(" ")[0] if row.F__error else None) == (str(code) if code else None)
    assert (row.error_flag == "E") == (code is not None)


def test_message_joins_errors_in_field_order(spark):
    df = spark.createDataFrame([(1, "abcd", "x"), (2, "ab", "1")], "row_id long, F string, G string")
    rows = validate_table(df, [Rule("F", "string", 3), Rule("G", "number", 3, 2)], ["row_id"]) \
        .orderBy("row_id").collect()
    assert rows[0].error_message == "8 STRING LENGTH ERROR F: abcd | 2 NUMERIC FORMAT ERROR G: x"
    assert rows[0].error_flag == "E"
    assert rows[1].error_message == "" and rows[1].error_flag is None


def test_contract_rules_hand_built(spark, tmp_path):
    rows = [(1, "aa", "2024-09-01"), (2, "aa", "2024-12-01"), (3, "bb", "2024-12-01"),
            (4, "bb", "2024-09-01"), (5, "cc", "2024-06-01 23:00")]
    df = spark.createDataFrame([(i, s, None, dt.datetime.fromisoformat(e), "FUTR") for i, s, e in rows],
                               "id long, isin string, position_maturity date, con_expiry timestamp_ntz, sec_type string")
    df.write.parquet(str(tmp_path / "contracts.parquet"))
    got = c.active_futures_per_isin(spark, str(tmp_path), as_of=dt.date(2024, 6, 1)).collect()
    assert [(r.id, r.isin) for r in got] == [(2, "AA")]
