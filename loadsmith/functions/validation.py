"""Field checks and safe conversions for rows whose fields arrive as text.

Each check returns a nullable error text; each conversion returns the typed
value or NULL when the field is blank or failed.  Blank (NULL, empty or only
spaces) is never an error.  Everything is a built-in Spark expression, so a
whole validation is one projection with no shuffle, and bad values never make
the job fail (``try_`` casts only).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Error texts: code and label of each kind of field error.
DATE_FORMAT_ERROR = (1, "DATE FORMAT ERROR")
NUMERIC_FORMAT_ERROR = (2, "NUMERIC FORMAT ERROR")
NUMERIC_LENGTH_ERROR = (5, "NUMERIC LENGTH ERROR")
STRING_LENGTH_ERROR = (8, "STRING LENGTH ERROR")

# Numeric text: optional spaces and sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"

# Spark datetime patterns mapped to the digit-only shape the text must have.
_STRICT_SHAPES = {"yyyyMMdd": r"^\d{8}\z", "yyyyMMddHHmmss": r"^\d{14}\z"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """NULL, empty or only spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def _error(kind: tuple[int, str], name: str, c: Column) -> Column:
    return F.concat(F.lit(f"{kind[0]} {kind[1]} {name}: "), c)


def check_string(c: Column | str, max_len: int, name: str) -> Column:
    """Error 8 when the untrimmed text is longer than ``max_len`` characters."""
    c = _col(c)
    return F.when(~is_blank(c) & (F.length(c) > max_len), _error(STRING_LENGTH_ERROR, name, c))


def strip_commas(c: Column | str) -> Column:
    """Delete every comma (thousands separators)."""
    return F.translate(_col(c), ",", "")


def _magnitude_too_large(c: Column, digits: int) -> Column:
    """For well-formed number text: is |x| >= 10^digits?  Exact for any length or exponent.

    The decimal order of magnitude of a non-zero number is read off the text:
    integer digits (after leading zeros) minus one, or minus the position of
    the first non-zero fraction digit, plus the exponent.  Most numbers have
    neither an exponent nor more than ``digits`` characters, and need no such look.
    """
    short = (F.length(c) <= digits) & ~c.contains("e") & ~c.contains("E")
    body = F.trim(c)
    whole = F.regexp_extract(body, r"^[+-]?(\d*)", 1)
    fraction = F.regexp_extract(body, r"^[+-]?\d*\.(\d*)", 1)
    exponent_text = F.regexp_extract(body, r"[eE]([+-]?\d+)$", 1)
    significant = F.regexp_replace(whole, r"^0+", "")
    fraction_zeros = F.length(F.regexp_extract(fraction, r"^(0*)", 1))
    fraction_nonzero = F.regexp_replace(fraction, r"0", "") != F.lit("")
    zero = (significant == F.lit("")) & ~fraction_nonzero
    order_in_text = F.when(significant != F.lit(""), F.length(significant) - 1).otherwise(-(fraction_zeros + 1))
    exponent = F.when(exponent_text == F.lit(""), F.lit(0).cast("decimal(38,0)")).otherwise(
        exponent_text.try_cast("decimal(38,0)"))
    # An exponent beyond 38 digits is decided by its sign alone.
    huge = (exponent_text != F.lit("")) & exponent.isNull()
    return F.when(short, F.lit(False)).otherwise(~zero & F.when(huge, ~exponent_text.startswith("-")).otherwise(
        (order_in_text.cast("decimal(38,0)") + exponent) >= F.lit(digits)))


def check_number(c: Column | str, digits: int, name: str, strip_first: bool = False) -> Column:
    """Error 2 unless the text is a number, else error 5 when |x| >= 10^digits."""
    c = _col(c)
    text = strip_commas(c) if strip_first else c
    return (F.when(is_blank(c), F.lit(None).cast("string"))
            .when(~text.rlike(NUMBER_PATTERN), _error(NUMERIC_FORMAT_ERROR, name, c))
            .when(_magnitude_too_large(text, digits), _error(NUMERIC_LENGTH_ERROR, name, c)))


def parse_date(c: Column | str, fmt: str) -> Column:
    """The timestamp written in ``fmt``, or NULL; digit-only formats must match exactly."""
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit(fmt))
    shape = _STRICT_SHAPES.get(fmt)
    return F.when(c.rlike(shape), parsed) if shape else parsed


def check_date(c: Column | str, fmt: str, name: str) -> Column:
    """Error 1 when the text is not a real date written in ``fmt``."""
    c = _col(c)
    return F.when(~is_blank(c) & parse_date(c, fmt).isNull(), _error(DATE_FORMAT_ERROR, name, c))


def clean_string(c: Column | str, error: Column) -> Column:
    """The untrimmed text, or NULL when blank or failed."""
    c = _col(c)
    return F.when(~is_blank(c) & error.isNull(), c)


def clean_decimal(c: Column | str, error: Column, precision: int, scale: int) -> Column:
    """The number rounded half up to ``scale``, or NULL when blank or failed."""
    c = _col(c)
    kind = T.DecimalType(precision, scale)
    text = strip_commas(c)
    # The decimal cast rejects a zero with a huge exponent (0e50); it is still zero.
    value = F.coalesce(text.try_cast(kind),
                       F.when(text.try_cast(T.DoubleType()) == 0, F.lit(0).cast(kind)))
    return F.when(~is_blank(c) & error.isNull(), value)


def clean_date(c: Column | str, error: Column, fmt: str) -> Column:
    """The parsed calendar date, or NULL when blank or failed."""
    c = _col(c)
    return F.when(~is_blank(c) & error.isNull(), F.to_date(parse_date(c, fmt)))


def error_message(*errors: Column) -> Column:
    """Field errors joined by ' | ' in field order; '' for a clean row."""
    return F.concat_ws(" | ", *errors)


def error_flag(message: Column) -> Column:
    """'E' when the row has an error message, else NULL."""
    return F.when(F.coalesce(message, F.lit("")) != F.lit(""), F.lit("E"))


@dataclass(frozen=True)
class Rule:
    """How one raw text field is checked and converted."""

    field: str
    kind: str  # "string", "number" or "date"
    length: int = 0  # characters for strings, integer digits for numbers
    scale: int = 0
    fmt: str = "yyyyMMdd"
    strip_first: bool = False

    @property
    def error_code(self) -> int:
        return {"string": 8, "number": 2, "date": 1}[self.kind]

    def check(self, c: Column) -> Column:
        if self.kind == "string":
            return check_string(c, self.length, self.field)
        if self.kind == "number":
            return check_number(c, self.length, self.field, self.strip_first)
        return check_date(c, self.fmt, self.field)

    def convert(self, c: Column, error: Column) -> Column:
        if self.kind == "string":
            return clean_string(c, error)
        if self.kind == "number":
            return clean_decimal(c, error, self.length + self.scale + 1, self.scale)
        return clean_date(c, error, self.fmt)


def error_column(rule: Rule) -> str:
    return f"{rule.field}__error"


def validate_table(df: DataFrame, rules: list[Rule], keep: list[str],
                   keep_raw: bool = False) -> DataFrame:
    """Check and convert every field by its rule in one narrow projection.

    Output: ``keep`` columns, the typed fields, per-field errors
    (``<field>__error``), optionally the raw fields (``<field>__raw``),
    ``error_message`` and ``error_flag``.  Every input row is kept; failing
    fields become NULL.
    """
    checked = df.select(*keep, *[F.col(r.field) for r in rules if r.field not in keep],
                        *[r.check(F.col(r.field)).alias(error_column(r)) for r in rules])
    message = error_message(*[F.col(error_column(r)) for r in rules])
    out = [F.col(k) for k in keep]
    out += [r.convert(F.col(r.field), F.col(error_column(r))).alias(r.field) for r in rules]
    out += [F.col(error_column(r)) for r in rules]
    if keep_raw:
        out += [F.col(r.field).alias(f"{r.field}__raw") for r in rules]
    out += [message.alias("error_message"), error_flag(message).alias("error_flag")]
    return checked.select(*out)


def error_rows(validated: DataFrame, rules: list[Rule], keep: list[str]) -> DataFrame:
    """The failing rows of ``validate_table(..., keep_raw=True)`` with raw values, flag and message."""
    return (validated.where(F.col("error_flag") == "E")
            .select(*keep, *[F.col(f"{r.field}__raw").alias(r.field) for r in rules],
                    "error_flag", "error_message"))

