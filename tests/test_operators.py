"""Small operators: SQL functions, change modes, table queries and error logs."""

from __future__ import annotations

from pyspark.sql import functions as F


def test_change_mode_shortcuts(spark):
    from loadsmith.operators.changes import update_as_insert, update_else_insert
    target = spark.createDataFrame([(1, "a")], "key long, value string")
    changes = spark.createDataFrame([(1, "A", 1, 1), (2, "b", 1, 2)], "key long, value string, op int, seq long")
    assert sorted(map(tuple, update_else_insert(target, changes, "key", "seq", ["value"]).collect())) == [(1, "A"), (2, "b")]
    assert sorted(map(tuple, update_as_insert(target, changes, "key", "seq", ["value"]).collect())) == [
        (1, "A"), (1, "a"), (2, "b")]


def test_source_query_with_table_parameter(spark, sf001):
    from loadsmith.sources.tables import register_tables, source_query
    register_tables(spark, sf001, ["contracts"])
    n = source_query(spark, "SELECT count(*) AS n FROM IDENTIFIER(:table) WHERE sec_type = :kind",
                     {"table": "contracts", "kind": "FUTR"}).first().n
    expected = spark.read.parquet(f"{sf001}/contracts.parquet").where("sec_type = 'FUTR'").count()
    assert n == expected


def test_error_log_as_flat_file(spark, tmp_path):
    from loadsmith.sources.sinks import write_error_log
    rejects = spark.createDataFrame([(1, "bad, value")], "row_id long, raw string")
    write_error_log(rejects, str(tmp_path / "log"), fmt="csv")
    back = spark.read.option("header", "true").schema("row_id long, raw string").csv(str(tmp_path / "log"))
    assert [tuple(r) for r in back.collect()] == [(1, "bad, value")]
