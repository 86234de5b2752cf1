"""Labelled texts that languages are learned from."""

from __future__ import annotations

from ledgerspark.llm import languages


def test_copies_count_once_and_texts_stay_whole(spark):
    long = "ein " * 500 + "ende"
    rows = [("en", "the same text")] * 5000 + [("en", f"text {i}") for i in range(5)] + [("de", long), ("fr", "x" * 4000)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = dict(languages.sample_languages(docs, texts=20, chars=3000))
    assert sorted(got) == ["de", "en", "fr"]
    assert (got["de"], got["fr"]) == (long, "x" * 4000)
    assert got["en"].count("the same text") == 1 and all(f"text {i}" in got["en"] for i in range(5))
