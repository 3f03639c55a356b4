"""Lookups and key resolution.

A lookup is a keyed DataFrame with one row per key, left-joined to the
incoming rows, so the row count never changes.  No broadcast is forced:
lookup tables grow with the data, and adaptive execution turns a join into a
broadcast only when the runtime size is under the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .selection import pick_by_priority

# Sources of the match-code cross-reference in order of preference; a source
# starting with the prefix ranks second, any other source (or NULL) last.
PREFERRED_SOURCE = "DOMEROPL"
PREFIX_SOURCE = "KAK"
THIRD_SOURCE = "JARO"

# Resolution steps of a counterparty code, in the order they are tried.
RESOLUTION_STEPS = ["direct", "whole", "after", "before"]


def source_priority(source: Column, preferred: str = PREFERRED_SOURCE,
                    prefix: str = PREFIX_SOURCE, third: str = THIRD_SOURCE,
                    third_last: bool = False) -> Column:
    """1 preferred, 2 prefix, 3 third, 4 anything else including NULL (case-sensitive).

    ``third_last=True`` ranks the third source after the unlisted ones.
    """
    third_rank, other_rank = (5, 4) if third_last else (3, 4)
    return (F.when(source == preferred, 1).when(source.startswith(prefix), 2)
            .when(source == third, third_rank).otherwise(other_rank)).cast("int")


def preferred_rows(xref: DataFrame, key: str = "matchcode", value: str = "ndg",
                   source: str = "source", loaded_at: str = "loaded_at",
                   third_last: bool = False) -> DataFrame:
    """One row per match code: best source, then earliest load, then smallest value (NULL last)."""
    return pick_by_priority(
        xref, [key], source_priority(F.col(source), third_last=third_last),
        [F.col(loaded_at), F.col(value).isNull(), F.col(value), F.col(source).isNull(),
         F.col(source)],
        [value, source])


def lookup_columns(df: DataFrame, table: DataFrame, left_on: str, right_on: str,
                   columns: Sequence[str]) -> DataFrame:
    """Connected lookup: several columns from the one matching row, NULL on a miss."""
    right = table.select(F.col(right_on).alias("_lk"), *columns)
    return df.join(right, F.col(left_on) == F.col("_lk"), "left").drop("_lk")


def lookup_all(df: DataFrame, table: DataFrame, left_on: str, right_on: str,
               columns: Sequence[str]) -> DataFrame:
    """Active lookup: one output row per matching row; rows without a match are kept once."""
    right = table.select(F.col(right_on).alias("_lk"), *columns)
    return df.join(right, F.col(left_on) == F.col("_lk"), "left").drop("_lk")


def lookup_exists(df: DataFrame, dimension: DataFrame, left_on: str, right_on: str,
                  name: str = "exists") -> DataFrame:
    """Adds a boolean: is the row's key present in the dimension (false for NULL keys)."""
    keys = dimension.select(F.col(right_on).alias("_lk")).distinct()
    return (df.join(keys, F.col(left_on) == F.col("_lk"), "left")
            .withColumn(name, F.col("_lk").isNotNull()).drop("_lk"))


def account_lookup(preferred: DataFrame, accounts: DataFrame, key: str = "matchcode",
                   value: str = "ndg", account_key: str = "ucndg") -> DataFrame:
    """The chained lookup code -> preferred row -> account; keeps only hits.

    A preferred row whose account is unknown drops out: it does not fall back to
    a lower-ranked row.
    """
    known = accounts.select(F.col(account_key).alias(value)).distinct()
    return preferred.join(known, value, "inner").select(key, value)


def resolve_key(df: DataFrame, code: str, code_type: str, lookup: DataFrame, accounts: DataFrame,
                direct_type: str = "NDG", verify_direct: bool = True, account_key: str = "ucndg",
                lookup_key: str = "matchcode", lookup_value: str = "ndg", codes: DataFrame | None = None) -> DataFrame:
    """Resolve each row's code to an account; first hit of the resolution steps.

    1. ``direct``: the code type is ``direct_type`` and the code is an account
       (with ``verify_direct=False`` the code is returned without the check);
    2. ``whole``: the whole code through the lookup;
    3. ``after``: the text after the first ``_`` through the lookup;
    4. ``before``: the text before the first ``_`` through the lookup;
    otherwise ``none`` with a NULL account.

    Every distinct code is resolved once: it becomes at most four probes that
    meet one union of targets in a single join.  The rows then meet their codes
    in one left join, so all of them are kept, with all their columns and
    ``resolved_ndg`` and ``resolved_by``.  ``codes`` may name a table that has
    the codes of ``df`` but is cheaper to read.
    """
    is_direct = F.coalesce(F.col(code_type) == direct_type, F.lit(False))
    c = F.col("_code")
    sep = F.instr(c, "_")
    steps = [(F.col("_direct") & F.lit(verify_direct), "acct", c), (F.lit(True), "xref", c),
             (sep > 0, "xref", F.substring(c, sep + 1, F.length(c))),
             (sep > 0, "xref", F.substring(c, F.lit(1), sep - 1))]
    probes = F.array_compact(F.array(*[
        F.when(applies, F.struct(F.lit(n).alias("step"), F.lit(kind).alias("kind"), text.alias("probe")))
        for n, (applies, kind, text) in enumerate(steps)]))
    wanted = ((codes if codes is not None else df).select(F.col(code).alias("_code"), is_direct.alias("_direct"))
              .where(c.isNotNull()).distinct().select("_code", "_direct", F.inline(probes)))
    targets = (accounts.select(F.lit("acct").alias("kind"), F.col(account_key).alias("probe"),
                               F.col(account_key).alias("target")).distinct()
               .unionByName(lookup.select(F.lit("xref").alias("kind"), F.col(lookup_key).alias("probe"),
                                          F.col(lookup_value).alias("target"))))
    hits = (wanted.join(targets, ["kind", "probe"]).groupBy("_code", "_direct")
            .agg(F.min(F.struct("step", "target")).alias("_hit")))
    joined = df.join(hits, (F.col(code) == c) & (is_direct == F.col("_direct")), "left")
    names = F.array(*[F.lit(name) for name in RESOLUTION_STEPS])
    target, by = F.col("_hit.target"), F.coalesce(F.get(names, F.col("_hit.step")), F.lit("none"))
    if not verify_direct:
        unchecked = is_direct & F.col(code).isNotNull()
        target = F.when(unchecked, F.col(code)).otherwise(target)
        by = F.when(unchecked, F.lit("direct")).otherwise(by)
    return joined.select(*[df[name] for name in df.columns], target.alias("resolved_ndg"), by.alias("resolved_by"))
