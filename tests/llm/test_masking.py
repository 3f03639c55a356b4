"""Secrets are masked where they were found; all passwords and texts are made up for the test."""

from __future__ import annotations

from loadsmith.llm.secret_scan import mask_secrets


def test_words_stay_and_places_are_masked(spark):
    texts = [
        "password=summer and the summer was long",
        "pwd=SECRET then token=\"k3Jx82nQpL0vZt5w\" and k3Jx82nQpL0vZt5w again",
        "password='hunter\u000142x' ok",
        None, "", "a text without any",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    assert got[0] == "password=[SECRET] and the summer was long"
    assert got[1] == "pwd=[SECRET] then token=\"[SECRET]\" and [SECRET] again"
    assert got[2] == "password='[SECRET]' ok"
    assert [got[n] for n in (3, 4, 5)] == texts[3:]
