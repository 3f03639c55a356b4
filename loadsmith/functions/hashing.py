"""Fingerprint of tracked attributes, used to detect changed dimension rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_value(c: Column) -> Column:
    """'<length>:<text>' for a value and 'N' for NULL, so (a, NULL) and (NULL, a) differ."""
    text = c.cast("string")
    return F.when(text.isNull(), F.lit("N")).otherwise(
        F.concat(F.length(text).cast("string"), F.lit(":"), text))


def row_hash(*cols: Column | str) -> Column:
    """Lower-case hex md5 of the encoded attributes concatenated in order."""
    parts = [encode_value(F.col(c) if isinstance(c, str) else c) for c in cols]
    return F.md5(F.concat(*parts))
