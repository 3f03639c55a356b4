"""Field rules on generated texts, against an independent Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import decimal
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from loadsmith.functions.validation import Rule, validate_table

NUMBER = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def blank(text):
    return text is None or text.strip(" ") == ""


def expected_number(text, digits, scale):
    if blank(text):
        return None, None
    if not NUMBER.fullmatch(text):
        return 2, None
    with decimal.localcontext() as ctx:
        ctx.prec, ctx.Emax, ctx.Emin = 200, decimal.MAX_EMAX, decimal.MIN_EMIN
        return _number_value(text, digits, scale)


def _number_value(text, digits, scale):
    try:
        value = Decimal(text.strip(" "))
        too_large = value != 0 and abs(value).adjusted() >= digits
    except InvalidOperation:
        exponent = int(re.search(r"[eE]([+-]?[0-9]+)", text).group(1))
        mantissa = Decimal(re.sub(r"[eE].*", "", text.strip(" ")))
        too_large = mantissa != 0 and exponent > 0
        value = Decimal(0) if not too_large else None
    if too_large:
        return 5, None
    return None, value.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def expected_string(text, limit):
    if blank(text):
        return None, None
    return (8, None) if len(text) > limit else (None, text)


def expected_date(text):
    if blank(text):
        return None, None
    if not re.fullmatch(r"[0-9]{8}", text):
        return 1, None
    try:
        return None, dt.datetime.strptime(text, "%Y%m%d").date()
    except ValueError:
        return 1, None


digits_text = st.text(alphabet="0123456789", min_size=0, max_size=24)
number_text = st.one_of(
    st.builds(lambda lead, sign, a, point, b, e, exp, trail: f"{lead}{sign}{a}{point}{b}{e}{exp}{trail}",
              st.sampled_from(["", " ", "  "]), st.sampled_from(["", "+", "-"]), digits_text,
              st.sampled_from(["", "."]), digits_text, st.sampled_from(["", "e", "E", "e-", "e+"]),
              st.text(alphabet="0123456789", max_size=12), st.sampled_from(["", " ", "x", ","])),
    st.text(alphabet=" 0123456789.,eE+-aN", max_size=12),
    st.none())
date_text = st.one_of(st.dates(min_value=dt.date(1000, 1, 1)).map(lambda d: d.strftime("%Y%m%d")),
                      st.text(alphabet="0123456789 -", max_size=10), st.none())
string_text = st.one_of(st.text(alphabet=" abcłü\t", max_size=8), st.none())


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(number_text, date_text, string_text), min_size=1, max_size=150))
def test_rules_match_python_statement(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "row_id long, N string, D string, S string")
    rules = [Rule("N", "number", 5, 2), Rule("D", "date"), Rule("S", "string", 4)]
    got = {r.row_id: r for r in validate_table(df, rules, ["row_id"]).collect()}
    for i, (n, d, s) in enumerate(rows):
        r = got[i]
        for raw, error, value, want in [(n, r.N__error, r.N, expected_number(n, 5, 2)),
                                        (d, r.D__error, r.D, expected_date(d)),
                                        (s, r.S__error, r.S, expected_string(s, 4))]:
            code = int(error.split(" ")[0]) if error else None
            assert (code, value) == want, (raw, error, value, want)
        assert (r.error_flag == "E") == (r.error_message != "")
