"""Reports of the star schema and values as of the trade, against SQL, plain loops and their laws."""

from __future__ import annotations

import collections

import pytest

from loadsmith.plans import feed, positions
from loadsmith.plans.dimension import counterparty_dimension_replay
from loadsmith.sources.tables import read_table

from .conftest import assert_same_rows, duck


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job, sql", [
                                      (feed.feed_turnover_in_sql, feed.FEED_TURNOVER_SQL)])
def test_matches_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), sql, root)


def test_plan_changes_turn_the_old_plan_into_the_new(spark, root, tmp_path):
    changes = positions.repayment_plan_changes(spark, root, str(tmp_path / "out")).collect()
    as_plan = lambda rows: {(r.position_id, r.period): (r.payment_date, r.nominal_eur_val, r.amount_eur_val) for r in rows}
    plan = as_plan(positions.repayment_schedule(spark, root).collect())
    for c in changes:
        key, old, new = (c.position_id, c.period), (c.old_payment_date, c.old_nominal, c.old_amount), (c.new_payment_date, c.new_nominal, c.new_amount)
        assert plan.pop(key, (None,) * 3) == old and old != new
        if c.change != "removed":
            plan[key] = new
    assert plan == as_plan(spark.read.parquet(str(tmp_path / "out" / "plan")).collect())
    committed = {r[0] for r in duck(root).execute(f"SELECT position_id FROM ({positions.COMMITTED_CHANGE_GROUPS_SQL})").fetchall()}
    assert {c.position_id for c in changes} <= committed
