"""Writers for job outputs.

Parquet tables cannot be updated in place, so every maintenance job writes
the next table state to a new location and never overwrites a path its plan
reads.  Multi-output loads become visible through a registry of published
load ids; readers semi-join it, so a failed load stays invisible.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as parquet at ``path`` in one job commit; returns the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def rebalanced(df: DataFrame, column: str) -> DataFrame:
    """Rows with one value of ``column`` together, but a value with many rows spread over several tasks."""
    return df.hint("rebalance", F.col(column))


def new_attempt() -> str:
    """A fresh attempt id: every write of a job output goes to its own new folder."""
    return uuid.uuid4().hex


def append_rows(df: DataFrame, path: str) -> str:
    """Append rows to a table by column name, as one commit."""
    return write_table(df, path, mode="append")


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def write_text(spark: SparkSession, path: str, text: str) -> str:
    """Write a small text to a new file; fails if the file exists."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a parquet table can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def write_error_log(rejects: DataFrame, target: str, fmt: str = "parquet") -> str:
    """Append rejected rows to an error log table (parquet) or flat file (csv)."""
    writer = rejects.write.mode("append")
    if fmt == "csv":
        writer.option("header", "true").csv(target)
    else:
        writer.parquet(target)
    return target


SPLIT_COLUMN = "split_value"


def split_folder_value(c) -> F.Column:
    """Folder-safe, case-preserving and NULL-distinct name for a split value.

    Hive-style partition folders merge '' with NULL and can collide on
    case-insensitive stores, so folders are named by the hex of the UTF-8 text.
    """
    return F.when(c.isNull(), F.lit("null")).otherwise(F.concat(F.lit("v"), F.hex(c)))


def write_split(df: DataFrame, name_col: str, path: str) -> str:
    """Write one output folder per value of ``name_col``; the value keeps its text in the files."""
    out = df.withColumn(SPLIT_COLUMN, split_folder_value(F.col(name_col)))
    return write_table(rebalanced(out, SPLIT_COLUMN), path, partition_by=[SPLIT_COLUMN])


REGISTRY_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("outputs", T.ArrayType(T.StringType())),
])


class LoadCheckFailed(RuntimeError):
    """A check of a load's outputs failed, so the load was not published."""


LOAD_COLUMN = "load_id"


def publish_load(spark: SparkSession, root: str, load_id: str,
                 outputs: dict[str, DataFrame], checks: dict[str, object] | None = None) -> dict[str, str]:
    """Publish the outputs of one load together; see ``publish_loads``."""
    loads = spark.createDataFrame([(load_id,)], f"{LOAD_COLUMN} string")
    return publish_loads(spark, root, loads, {n: df.withColumn(LOAD_COLUMN, F.lit(load_id)) for n, df in outputs.items()},
                         checks)


def publish_loads(spark: SparkSession, root: str, loads: DataFrame,
                  outputs: dict[str, DataFrame], checks: dict[str, object] | None = None) -> dict[str, str]:
    """Write the outputs of several loads, check them, then publish them together.

    ``loads`` lists the load ids, also of loads without rows; every output names
    the load of each row in its column ``load_id``.  ``checks`` maps a name to a
    callable taking the dict of written DataFrames and returning True when they
    are acceptable.  Each run writes into a new attempt folder; the loads become
    visible only by the final append to the registry, so if a check fails or the
    run stops before it, readers never see any of its outputs, and a rerun of a
    load replaces its earlier attempt for readers without touching its files.
    """
    attempt = new_attempt()
    written = {name: write_table(df, f"{root}/{name}/attempt={attempt}") for name, df in outputs.items()}
    staged = {name: spark.read.schema(outputs[name].schema).parquet(path) for name, path in written.items()}
    for check_name, check in (checks or {}).items():
        if not check(staged):
            raise LoadCheckFailed(f"attempt {attempt}: check {check_name} failed")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
    append_rows(loads.select(F.col(LOAD_COLUMN).cast("string"), F.lit(attempt).alias("attempt"),
                             F.lit(now).cast("timestamp_ntz").alias("published_at"),
                             F.array(*[F.lit(n) for n in sorted(outputs)]).alias("outputs")), f"{root}/_published")
    return written


def published_loads(spark: SparkSession, root: str) -> DataFrame:
    """The ids of the published loads with the attempt that readers see."""
    if not path_exists(spark, f"{root}/_published"):
        return spark.createDataFrame([], f"{LOAD_COLUMN} string, attempt string")
    registry = spark.read.schema(REGISTRY_SCHEMA).parquet(f"{root}/_published")
    return registry.groupBy(LOAD_COLUMN).agg(F.max(F.struct("published_at", "attempt"))["attempt"].alias("attempt"))


def read_published(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Rows of an output that belong to published loads only (the latest attempt of each load)."""
    if not path_exists(spark, f"{root}/_published"):
        return spark.createDataFrame([], schema)
    full = T.StructType([f for f in schema.fields if f.name != LOAD_COLUMN]
                        + [T.StructField(LOAD_COLUMN, T.StringType()), T.StructField("attempt", T.StringType())])
    data = spark.read.schema(full).option("basePath", f"{root}/{name}").parquet(f"{root}/{name}")
    return data.join(published_loads(spark, root), [LOAD_COLUMN, "attempt"], "left_semi").select(*schema.fieldNames())


def materialize_lookup(spark: SparkSession, build, path: str, refresh: bool = False) -> DataFrame:
    """A named lookup table shared by later runs: built once, reused until refreshed.

    ``build`` is a callable returning the lookup DataFrame over the current
    inputs.  A refresh writes a new version beside the old ones, and readers take
    the newest complete version, so a failed refresh leaves the old table in use.
    """
    if refresh or not path_exists(spark, f"{path}/_complete"):
        version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        write_table(build(), f"{path}/version={version}")
        append_rows(spark.createDataFrame([(version,)], "name string"), f"{path}/_complete")
    newest = spark.read.schema("name string").parquet(f"{path}/_complete").agg(F.max("name")).first()[0]
    return spark.read.parquet(f"{path}/version={newest}")
