"""The streamed turnover against a plain pass over all rows in order."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadsmith.plans.feed import CONTENT_COLUMNS, validate_trade_feed
from loadsmith.session import new_location
from loadsmith.sources.tables import read_table
from loadsmith.streaming.turnover import NEVER, accepted, stream_feed_turnover

from .conftest import as_multiset, data_dir


def plain_turnover(spark, root, days):
    clean = {r.row_id: r for r in validate_trade_feed(spark, root).collect()}
    last, totals = {}, {}
    for r in sorted(read_table(spark, root, "trade_feed").collect(), key=lambda r: (r.received_at, r.row_id)):
        content = tuple(r[c] for c in CONTENT_COLUMNS)
        fresh = content not in last or r.received_at - last[content] > dt.timedelta(days=days)
        if fresh:
            last[content] = r.received_at
        total = totals.setdefault((r.received_at.date(), clean[r.row_id].product_type), [0, 0, None])
        total[0 if fresh else 1] += 1
        amount = clean[r.row_id].net_amount
        if fresh and amount is not None:
            total[2] = (total[2] or 0) + amount
    return as_multiset((*k, *v) for k, v in totals.items())


@pytest.mark.parametrize("folder,days", [("sf0.01", 3), ("odd", 1)])
def test_all_at_once(spark, folder, days):
    root = f"{data_dir()}/{folder}"
    assert as_multiset(stream_feed_turnover(spark, root, days).collect()) == plain_turnover(spark, root, days)


def test_in_parts_with_a_restart(spark):
    root, source, out = f"{data_dir()}/odd", new_location(spark, "feed"), new_location(spark, "turnover")
    feed = read_table(spark, root, "trade_feed").cache()
    edges = feed.select(F.percentile_approx(F.unix_micros(F.col("received_at").cast("timestamp")), [0.2, 0.5, 0.9])).first()[0]
    at = F.unix_micros(F.col("received_at").cast("timestamp"))
    for n, (low, high) in enumerate(zip([0, *edges], [*edges, 1 << 62])):
        feed.where((at > low) & (at <= high)).coalesce(1).write.parquet(f"{source}/trade_feed-{n}.parquet")
        if n != 1:  # the second run finds two parts
            got = stream_feed_turnover(spark, root, 3, out=out, source=source, max_files=1)
    assert as_multiset(got.collect()) == plain_turnover(spark, root, 3)


def test_rows_of_many_contents_at_once():
    rng = np.random.default_rng(4)
    contents = np.sort(rng.integers(0, 50, 400))
    times = rng.integers(0, 60, 400)
    times = times[np.lexsort((times, contents))]
    lasts = np.where(rng.random(51) < 0.5, NEVER, rng.integers(-20, 10, 51))
    expected, last = [], lasts.copy()
    for content, time in zip(contents, times):
        expected.append(last[content] == NEVER or time - last[content] > 7)
        if expected[-1]:
            last[content] = time
    assert accepted(contents, times, lasts, 7).tolist() == expected
