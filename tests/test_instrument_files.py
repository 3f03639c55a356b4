"""XML files checked against the declared schema; all documents are made up for the test."""

from __future__ import annotations

import datetime as dt

from loadsmith.plans.instrument_files import load_instrument_files, read_bundles, write_bundles
from loadsmith.session import new_location

FIXING = "<fixing><type>Spot</type><time><value>20240101</value><type>date</type><timezone>UTC</timezone></time><value>1</value></fixing>"
GOOD = {
    "all in order": f"<underlying><currency>EUR</currency><index> 3 </index><basis>b</basis>{FIXING}{FIXING}</underlying>",
    "empty": "<underlying/>",
    "comments and declaration": '<?xml version="1.0"?><!DOCTYPE underlying><!-- a --><underlying><?p i?> <instrumentdata><![CDATA[<x>]]></instrumentdata>\n</underlying>',
    "long text of wide characters": f"<underlying><currency>{chr(0x1F600) * 500}</currency></underlying>",
    "text that looks like an attribute": '<underlying><currency>{"_a": 1, "_b":2}</currency></underlying>',
}
BAD = {
    "wrong order": "<underlying><index>3</index><currency>EUR</currency></underlying>",
    "repeated": "<underlying><currency>EUR</currency><basis>a</basis><basis>b</basis></underlying>",
    "unknown element": "<underlying><currency>EUR</currency><colour>red</colour></underlying>",
    "attribute": '<underlying><currency code="1">EUR</currency></underlying>',
    "schema attribute": '<underlying xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance" xsi:schemaLocation="a b"><currency>EUR</currency></underlying>',
    "text between elements": "<underlying>x<currency>EUR</currency></underlying>",
    "element after the fixings": f"<underlying><currency>EUR</currency>{FIXING}<basis>b</basis></underlying>",
    "time in another order": "<underlying><currency>EUR</currency>" + FIXING.replace("<value>20240101</value><type>date</type>", "<type>date</type><value>20240101</value>") + "</underlying>",
    "too long": f"<underlying><currency>{'x' * 501}</currency></underlying>",
    "cut off": "<underlying><currency>EUR</currency>",
    "nothing": "",
}


def load(spark, documents):
    """``documents``: isin, payload; each is received a day after the one before."""
    out = new_location(spark, "files")
    rows = [(n, isin, dt.datetime(2024, 1, 1) + dt.timedelta(days=n), text) for n, (isin, text) in enumerate(documents)]
    table = spark.createDataFrame(rows, "doc_id bigint, isin string, received_at timestamp_ntz, payload string")
    table.select("doc_id", "payload").write.partitionBy("doc_id").text(f"{out}/landing")
    return load_instrument_files(spark, f"{out}/landing", table, out), spark.read.parquet(f"{out}/quarantine")


def test_documents_are_judged_by_the_schema(spark):
    current, quarantine = load(spark, [*GOOD.items(), *BAD.items()])
    assert {r.isin for r in current.collect()} == {name.upper() for name in GOOD}
    reasons = {r.isin: r.reason for r in quarantine.collect()}
    assert set(reasons) == set(BAD) and all(reasons.values())


def test_newest_valid_document_counts(spark):
    good = lambda text: f"<underlying><currency>{text}</currency></underlying>"
    current, _ = load(spark, [("a1", good("old")), ("A1", good("new")), ("a1", BAD["wrong order"]), (None, good("nobody"))])
    assert [(r.isin, r.doc_id, r.currency, r.fixings) for r in current.collect()] == [("A1", 1, "new", 0)]


def test_bundles_hold_any_document_unchanged(spark, tmp_path):
    texts = [*GOOD.values(), *BAD.values(), " \r\n<a>\t</a>\r ", "\x00\x1e]]></document></delivery>", "&amp;&#13;<![CDATA[x]]>"]
    rows = sorted(enumerate(texts))
    write_bundles(spark.createDataFrame(rows, "doc_id bigint, payload string").coalesce(1), str(tmp_path / "bundles"))
    assert len(list(tmp_path.glob("bundles/part-*"))) == 1
    assert sorted(map(tuple, read_bundles(spark, str(tmp_path / "bundles")).collect())) == rows


def test_bundles_load_like_single_files(spark):
    documents = [(f"I{n}", text) for n, text in enumerate([*GOOD.values(), *BAD.values()])]
    single, rejected = load(spark, documents)
    out = new_location(spark, "files")
    table = spark.createDataFrame([(n, isin, dt.datetime(2024, 1, 1) + dt.timedelta(days=n), text) for n, (isin, text) in enumerate(documents)],
                                  "doc_id bigint, isin string, received_at timestamp_ntz, payload string")
    write_bundles(table, f"{out}/landing")
    assert sorted(load_instrument_files(spark, f"{out}/landing", table, out, bundled=True).collect()) == sorted(single.collect())
    reasons = lambda rows: sorted((r.doc_id, r.reason) for r in rows.collect())
    assert reasons(spark.read.parquet(f"{out}/quarantine")) == reasons(rejected)
