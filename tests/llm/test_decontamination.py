"""Benchmarks that are scanned for in several blocks."""

from __future__ import annotations

from ledgerspark.llm import decontamination


def test_results_are_the_same_in_blocks(spark):
    words = [f"w{i}" for i in range(60)]
    items = [(f"i{k}", " ".join(words[k:k + 14])) for k in range(0, 40, 7)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    text = " ".join(["start", *words, "end"])
    rows = [(None, text), (None, "other"), (None, None), (1, text), (1, text), (1, items[0][1]), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole, blocks = (sorted(map(str, decontamination.find_benchmark_text(docs, benchmark, block_bytes=n).collect()))
                     for n in (1 << 20, 100))
    assert len(whole) == len(rows)
    assert blocks == whole
