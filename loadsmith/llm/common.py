"""Helpers shared by the corpus operators: word rules, stored intermediate tables and row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_location

# Words are maximal runs of anything but ASCII white space.
GAP = r"[\x20\x09-\x0D]+"
NOT_GAP = r"[^\x20\x09-\x0D]"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def words_of(text: Column) -> Column:
    """The words of a text as an array; NULL counts as empty."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder in shared storage and read it back.

    Later steps then neither repeat the work nor depend on executors that may
    be lost, and row numbers made before the write stay as they are.
    """
    path = new_location(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` doesn't use (names differ by more than case)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def numbered(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df`` stored with a row number that tells apart even rows equal in every column."""
    row = free_name(df, "_row")
    return stored(df.withColumn(row, F.monotonically_increasing_id()), name), row


def keep_rows(df: DataFrame, row: str, wanted: DataFrame) -> DataFrame:
    """The rows of a numbered table whose number is in ``wanted`` (one column ``row``), without the number."""
    return df.join(wanted.select(F.col("row").alias(row)), row, "left_semi").drop(row)


def sent_if_small(df: DataFrame, most_rows: int = 2_000_000) -> DataFrame:
    """A stored table of a few numbers per row, marked for broadcasting if it has at most ``most_rows`` rows.

    Beyond that Spark shuffles both sides of its joins.
    """
    return F.broadcast(df) if df.count() <= most_rows else df
