"""Short licence notices."""

from __future__ import annotations

from ledgerspark.llm import licenses


def test_notices_without_the_word_licence(spark):
    texts = ["This text is CC BY-SA 4.0.", "Released under Apache-2.0.", "Released under MIT.",
             "Distributed under the terms of the BSD 3-Clause.", "The film was released under a new title.",
             "The end of the story is known to all."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.family for r in licenses.find_licenses(docs).collect()}
    assert got == {0: "cc-by-sa", 1: "apache", 2: "mit", 3: "bsd"}
