"""Declared schemas of the warehouse tables and readers that apply them.

Every reader passes a ``StructType`` so nothing is inferred; Catalyst still
prunes columns and pushes filters into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(17, 2)
S, L, I = T.StringType(), T.LongType(), T.IntegerType()
TS, D = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "trades": _schema(
        ("sor_trans_id", L), ("sor_trans_code", S), ("dealid", L), ("kg1_t_trades_id", L),
        ("product_type", S), ("trade_time", TS), ("trade_price", MONEY),
        ("trans_netamount", MONEY), ("trade_qty", I), ("isin", S), ("trade_structured", S),
        ("tv_tstamp", TS), ("counterparty_code", S), ("msg_id", L)),
    "deal_status": _schema(
        ("dealid", L), ("product_type", S), ("status_flag", S), ("msg_id", L), ("staged_at", TS)),
    "trade_feed": _schema(
        ("row_id", L), ("received_at", TS), ("source_file", S), ("trans_code", S),
        ("trade_date", S), ("trade_price", S), ("trade_qty", S), ("net_amount", S),
        ("product_type", S), ("counterparty_code", S), ("cpty_code_type", S), ("isin", S),
        ("remarks", S)),
    "accounts": _schema(
        ("ucndg", S), ("account_name", S), ("segment", S), ("country_code", S), ("opened_on", D)),
    "matchcodes": _schema(("matchcode", S), ("ndg", S), ("source", S), ("loaded_at", TS)),
    "contracts": _schema(
        ("id", L), ("isin", S), ("position_maturity", D), ("con_expiry", TS), ("sec_type", S)),
    "positions": _schema(
        ("position_id", L), ("actual_date", D), ("instrument_isin_key", L),
        ("custody_account_key", L), ("nominal_eur_val", MONEY), ("interval_type", I),
        ("first_payment_date", D), ("last_payment_date", D), ("amortization_type_tr", I)),
    "position_changes": _schema(
        ("change_seq", L), ("batch_id", L), ("position_id", L), ("op", I), ("marker", S),
        ("changed_at", TS), ("nominal_eur_val", MONEY), ("interval_type", I),
        ("amortization_type_tr", I)),
    "cpty_snapshot": _schema(
        ("load_id", L), ("msg_id", L), ("bus_key", S), ("status", S), ("segment", S),
        ("country_code", S), ("rating", S)),
    "dim_counterparty": _schema(
        ("taba_ldd_id", L), ("msg_id", L), ("bus_key", S), ("md5_hash", S), ("status", S),
        ("segment", S), ("country_code", S), ("rating", S), ("active_flag", S),
        ("valid_from", TS), ("valid_to", TS)),
    "instrument_xml": _schema(("doc_id", L), ("isin", S), ("received_at", TS), ("payload", S)),
    "load_calendar": _schema(("load_id", L), ("load_ts", TS), ("load_kind", S)),
}

# The attributes tracked by the counterparty dimension, in hash order.
TRACKED_ATTRIBUTES = ["status", "segment", "country_code", "rating"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one warehouse table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def register_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> None:
    """Register tables as temporary views so that SQL text can query them."""
    for name in names or list(SCHEMAS):
        read_table(spark, root, name).createOrReplaceTempView(name)


def source_query(spark: SparkSession, sql: str, params: dict | None = None) -> DataFrame:
    """Run a parameterised source query; a table name may be a parameter via IDENTIFIER(:name)."""
    return spark.sql(sql, args=params or {})
