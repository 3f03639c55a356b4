"""Daily turnover of the trade feed, kept current while the feed streams in."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..plans.feed import CONTENT_COLUMNS, validated_feed
from ..session import new_location
from .common import run_available, stream_table

DAY = 24 * 60 * 60 * 1_000_000  # microseconds
COUNTS_SCHEMA = "day int, product_type string, net_amount string, accepted_rows bigint, repeated_rows bigint"
GROUPS = 1024  # into which contents are dealt by their digests; a checkpoint holds for one number only
NEVER = np.iinfo("int64").min


def accepted(contents: np.ndarray, times: np.ndarray, lasts: np.ndarray, span: int) -> np.ndarray:
    """Which rows lie more than ``span`` after the accepted row of their content before them.

    Rows are sorted by content, a place in ``lasts``, and time; ``lasts`` has the
    time accepted before all rows of each content.
    """
    known = np.unique(times)
    width = len(known) + 1
    places = contents * width + np.searchsorted(known, times)
    after = lambda content, time: np.searchsorted(places, content * width + np.searchsorted(known, time + span, side="right"))
    following, current = after(contents, times), after(np.arange(len(lasts)), lasts)
    ends = np.searchsorted(contents, np.arange(len(lasts)), side="right")
    marks = np.zeros(len(times), dtype=bool)
    while len(current):  # the next accepted row of every content that has one
        left = current < ends
        current, ends = current[left], ends[left]
        marks[current] = True
        current = following[current]
    return marks


def stream_feed_turnover(spark: SparkSession, root: str, days: int = 3, slack: str = "1 day", out: str | None = None,
                         source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Accepted rows, repeated rows and net amount per arrival day and product type.

    A row is repeated if a row with the same content was accepted at most
    ``days`` before it.  Spark's state store keeps the last accepted time of each
    content and drops it when the watermark, ``slack`` behind the newest row, has
    passed its days.  Contents are dealt into groups, so that one call of the
    function handles many.  Files must arrive in the order of their rows' arrival.
    By default a micro-batch takes all files there are.  The counts of every
    micro-batch are appended once to ``<out>/counts``, also after a stop.
    """
    out = out or new_location(spark, "streams", "feed_turnover")
    span = days * DAY

    def count(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        old, old_lasts = state.get if state.exists else (b"", b"")
        old = np.frombuffer(old, dtype="S32")
        rows = pd.concat(list(parts), ignore_index=True)
        digests, places = np.unique(np.concatenate([old, rows["content"].to_numpy(dtype="S32")]), return_inverse=True)
        lasts = np.full(len(digests), NEVER)
        lasts[places[:len(old)]] = np.frombuffer(old_lasts, dtype="int64")
        rows["place"] = places[len(old):]
        rows = rows.sort_values(["place", "at"])
        contents, times = rows["place"].to_numpy(), rows["at"].to_numpy()
        marks = accepted(contents, times, lasts, span)
        np.maximum.at(lasts, contents[marks], times[marks])
        watermark = state.getCurrentWatermarkMs()
        kept = (lasts + span) // 1000 >= watermark  # rows from before the watermark no longer come
        state.update((digests[kept].tobytes(), lasts[kept].tobytes()))
        state.setTimeoutTimestamp(max(int(lasts.max() + span) // 1000 + 1, watermark + 1))
        sums = rows.assign(day=(times // DAY).astype("int32"), accepted_rows=marks.astype("int64"), repeated_rows=(~marks).astype("int64"))
        yield sums.groupby(["day", "product_type", "net_amount"], dropna=False, as_index=False)[["accepted_rows", "repeated_rows"]].sum()

    feed = stream_table(spark, source or root, "trade_feed", max_files=max_files)
    content = F.unhex(F.sha2(F.to_json(F.struct(*CONTENT_COLUMNS)), 256))
    rows = (validated_feed(feed.withColumn("content", content), keep=["received_at", "content"])
            .withColumn("arrived", F.col("received_at").cast("timestamp")).withWatermark("arrived", slack)
            .select(F.pmod(F.xxhash64("content"), F.lit(GROUPS)).alias("group"), "content", "product_type",
                    F.col("net_amount").cast("string").alias("net_amount"), "arrived", F.unix_micros("arrived").alias("at")))
    counts = rows.groupBy("group").applyInPandasWithState(
        count, COUNTS_SCHEMA, "contents binary, lasts binary", "append", GroupStateTimeout.EventTimeTimeout)
    run_available(counts.writeStream.outputMode("append").format("parquet")
                  .option("path", f"{out}/counts").option("checkpointLocation", f"{out}/_checkpoint"))
    amount = F.when(F.col("accepted_rows") > 0, F.col("net_amount").cast("decimal(18,2)") * F.col("accepted_rows").cast("decimal(10,0)"))
    return (spark.read.schema(COUNTS_SCHEMA).parquet(f"{out}/counts")
            .groupBy(F.date_from_unix_date("day").alias("received_day"), "product_type")
            .agg(F.sum("accepted_rows").alias("accepted_rows"), F.sum("repeated_rows").alias("repeated_rows"),
                 F.sum(amount).cast("decimal(28,2)").alias("net_amount_total")))
