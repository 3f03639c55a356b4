"""Instrument descriptions taken in from XML files, checked against a declared XML schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import TIME_TYPES
from ..operators.nested import FIXING_TYPES, parent_rows, validation_errors
from ..sources.sinks import read_back, write_table, write_text
from ..sources.xml import CORRUPT, PARSE_OPTIONS, ROOT_TAG, SCALAR_CHILDREN, body, parse_documents, read_xml

DESCRIPTION_COLUMNS = ["currency", "instrumentdata", "idx", "conversionratio", "guaranteedfx", "conversiontype", "basis",
                       "fixingsource", "fixings"]
BUNDLE_ROW = "delivery"
BUNDLE_SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("document", T.StringType())])


def instrument_schema() -> str:
    """The XML schema of an instrument: which elements it has, in which order.

    Lengths are left to the checks of the parsed document, since XML validators
    differ in how they count characters beyond the basic plane.
    """
    def element(name: str, kind: str = 'type="xs:string"', inner: str = "", **occurs: str) -> str:
        times = "".join(f' {k}="{v}"' for k, v in occurs.items())
        return f'<xs:element name="{name}" {kind}{times}>{inner}</xs:element>'

    def nested(name: str, *children: str, **occurs: str) -> str:
        return element(name, "", f'<xs:complexType><xs:sequence>{"".join(children)}</xs:sequence></xs:complexType>', **occurs)

    def one_of(name: str, values: list[str]) -> str:
        listed = "".join(f'<xs:enumeration value="{v}"/>' for v in values)
        return element(name, "", f'<xs:simpleType><xs:restriction base="xs:string">{listed}</xs:restriction></xs:simpleType>')

    either = f'<xs:choice>{element("currency")}{element("instrumentdata")}</xs:choice>'
    scalars = [element(c, 'type="xs:int"' if c == "index" else 'type="xs:string"', minOccurs="0") for c in SCALAR_CHILDREN[2:]]
    time = nested("time", element("value"), one_of("type", TIME_TYPES), element("timezone"))
    fixing = nested("fixing", one_of("type", FIXING_TYPES), time, element("value"), minOccurs="0", maxOccurs="unbounded")
    content = f'<xs:sequence minOccurs="0">{either}{"".join(scalars)}{fixing}</xs:sequence>'
    root = element(ROOT_TAG, "", f"<xs:complexType>{content}</xs:complexType>")
    return f'<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema">{root}</xs:schema>'


def keeps_schema(payload: Column, schema_path: str) -> Column:
    """True if a document is valid by the XML schema at ``schema_path`` and has no attributes."""
    corrupt = T.StructType([T.StructField(CORRUPT, T.StringType())])
    failed = F.from_xml(body(payload), corrupt, {**PARSE_OPTIONS, "rowValidationXSDPath": schema_path})[CORRUPT]
    # A schema can't forbid attributes like xsi:type; in the parsed tree the names of attributes start with "_".
    tree = F.to_json(F.from_xml(F.concat(F.lit("<x>"), body(payload), F.lit("</x>")), "v variant", {"singleVariantColumn": "v"})["v"])
    return failed.isNull() & ~F.coalesce(tree.rlike(r'[{,]"_[^"]*":'), F.lit(False))


def read_documents(spark: SparkSession, landing: str) -> DataFrame:
    """The documents of a landing folder, ``doc_id=<n>/<any name>``, one file each, as ``doc_id`` and ``payload``."""
    files = spark.read.schema("value string, doc_id bigint").text(landing, wholetext=True)
    return files.select("doc_id", F.col("value").alias("payload"))


def write_bundles(documents: DataFrame, landing: str) -> None:
    """Write ``doc_id`` and ``payload`` to bundles: XML files of many documents, one per partition.

    Each document is enclosed in base64, so that broken ones and characters that XML forbids arrive as they are.
    """
    enclosed = documents.select("doc_id", F.base64(F.col("payload").cast("binary")).alias("document"))
    enclosed.write.option("rootTag", "deliveries").option("rowTag", BUNDLE_ROW).xml(landing)


def read_bundles(spark: SparkSession, landing: str) -> DataFrame:
    """The documents of a landing folder of bundles as ``doc_id`` and ``payload``."""
    rows = read_xml(spark, landing, BUNDLE_ROW, BUNDLE_SCHEMA)
    return rows.select("doc_id", F.unbase64("document").cast("string").alias("payload"))


def load_instrument_files(spark: SparkSession, landing: str, deliveries: DataFrame, out: str, bundled: bool = False) -> DataFrame:
    """Publish the current description of every instrument from its XML files.

    The folder holds a file per document or, if ``bundled``, files of many.
    ``deliveries`` names the ``isin`` and ``received_at`` of every ``doc_id``.
    Of an instrument's valid documents the one received last counts, then the
    highest id, so an invalid document never replaces a valid one.  Invalid
    documents go to ``<out>/quarantine`` with the reasons; the descriptions are
    written to ``<out>/current``.  Documents without an ISIN describe nothing.
    """
    schema_path = write_text(spark, f"{out}/instrument.xsd", instrument_schema())
    documents = (read_bundles if bundled else read_documents)(spark, landing)
    parsed = parse_documents(documents.join(deliveries.select("doc_id", "isin", "received_at"), "doc_id"))
    ordered = F.when(F.col("well_formed") & ~keeps_schema(F.col("payload"), schema_path),
                     "elements, their order or their attributes differ from the schema")
    reason = F.array_join(F.array_append(validation_errors(parsed), ordered), "; ")  # skips a NULL
    path = write_table(parent_rows(parsed.withColumn("reason", reason), ["doc_id", "isin", "received_at", "payload", "reason"]),
                       f"{out}/checked")
    checked = spark.read.parquet(path)
    write_table(checked.where("reason <> ''").select("doc_id", "isin", "received_at", "payload", "reason"), f"{out}/quarantine")
    newest = F.max(F.struct("received_at", "doc_id", *DESCRIPTION_COLUMNS)).alias("d")
    current = (checked.where("reason = '' AND isin IS NOT NULL").groupBy(F.upper("isin").alias("isin")).agg(newest)
               .select("isin", "d.doc_id", "d.received_at", *[f"d.{c}" for c in DESCRIPTION_COLUMNS]))
    return read_back(spark, write_table(current, f"{out}/current"), current.schema)
