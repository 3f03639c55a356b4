"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of (session, documents, folder of tables); its result
is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsmith.llm import exact_dedup, packing, quality_rules, secret_scan, simhash_dedup
from loadsmith.llm.common import documents, stored
from loadsmith.session import new_location


def drop_bad(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    index = exact_dedup.DigestIndex(spark, new_location(spark, "pipeline_digests"), docs.schema["doc_id"].dataType)
    return exact_dedup.drop_exact_duplicates(docs, index)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return secret_scan.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids in training sequences, one row per piece."""
    return packing.pack(docs, packing.default_vocabulary())


STAGES = [
    ("quality rules", drop_bad),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
