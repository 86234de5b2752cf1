"""Find benchmark questions and answers inside documents.

Benchmark items are cut into windows of ten normalised words. One Aho-Corasick
automaton holds all windows and scans each normalised text once; hits map back
to words and to character offsets of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.texts import map_texts, read_documents

WINDOW = 10

#: Text of the benchmark, in bytes, that one automaton takes; a larger one is scanned for in blocks.
BLOCK_BYTES = 32 << 20

# Letters and digits in lower case, all else of ASCII as a space; bytes above ASCII stay.
_NORMAL = bytes(i + 32 if 65 <= i <= 90 else i if 48 <= i <= 57 or 97 <= i <= 122 or i >= 128 else 32
                for i in range(256))


def normal_words(text: bytes) -> list[bytes]:
    """Words of a text in lower case, without ASCII punctuation."""
    return text.translate(_NORMAL).split()


def item_windows(text: bytes | None, size: int = WINDOW) -> Iterator[bytes]:
    """All runs of ``size`` words of an item; an item of fewer words is one run, an empty one none."""
    words = normal_words(text or b"")
    for i in range(max(1, len(words) - size + 1) if words else 0):
        yield b" ".join(words[i:i + size])


def build_automaton(items: list[tuple[str, bytes | None]], size: int = WINDOW) -> ahocorasick.Automaton | None:
    """Automaton over the windows of (id, text) items; None if they have no words.

    Patterns are the windows between spaces, read byte by byte as characters,
    each with its number of words and the ids of the items that hold it.
    """
    owners: dict[bytes, set[str]] = {}
    for item, text in items:
        for window in item_windows(text, size):
            owners.setdefault(window, set()).add(item)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for window, ids in owners.items():
        automaton.add_word(f" {window.decode('latin-1')} ", (window.count(b" ") + 1, frozenset(ids)))
    automaton.make_automaton()
    return automaton


def find_items(text: bytes, automaton: ahocorasick.Automaton | None) -> tuple[int, np.ndarray, set[str]]:
    """Number of words, indexes of the words inside any window, and the ids found."""
    words = normal_words(text)
    items: set[str] = set()
    spans = []
    if automaton is not None and words:
        line = f" {b' '.join(words).decode('latin-1')} "
        found = list(automaton.iter(line))
        if found:
            # The space that ends word k stands at ends[k].
            ends = np.cumsum([len(w) + 1 for w in words])
            last = np.searchsorted(ends, [end for end, _ in found])
            for k, (_, (length, ids)) in zip(last.tolist(), found):
                spans.append(np.arange(k - length + 1, k + 1))
                items |= ids
    return len(words), np.unique(np.concatenate(spans)) if spans else np.zeros(0, np.int64), items


def word_offsets(text: bytes, words: np.ndarray) -> list[tuple[int, int]]:
    """Character offsets, in the original text, of runs of neighbouring words given by index."""
    if not len(words):
        return []
    inside = np.concatenate([[0], np.frombuffer(text.translate(_NORMAL), np.uint8) != 32, [0]]).astype(np.int8)
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    chars = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    breaks = np.flatnonzero(np.diff(words) > 1)
    first = words[np.concatenate([[0], breaks + 1])]
    last = words[np.concatenate([breaks, [len(words) - 1]])]
    return list(zip(chars[starts[first]].tolist(), chars[ends[last]].tolist()))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        item_col: str = "item_id", item_text_col: str = "text", size: int = WINDOW,
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Benchmark passages in every document.

    Returns ``id_col``, ``n_words``, ``hits`` (indexes of words inside a
    window), ``items`` (ids found, sorted as strings) and ``spans`` (character
    offsets of the hit passages). Null and empty texts have no words; null or
    wordless items match nothing; repeated items count once per id.

    The benchmark goes to every task as automatons of at most ``block_bytes``
    of item text each; a larger one is split by item into several scans whose
    results are merged by id and text, so no task holds it whole. Each document
    row gives one row either way.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).dropna()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    scans = []
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        scans.append(_scan(docs, [(r.item, r.text.encode()) for r in part.toLocalIterator()], id_col, text_col, size))
    columns = [id_col, "n_words", "hits", "items", "spans"]
    if blocks == 1:
        return scans[0].withColumn("spans", F.transform("runs", lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end")))).select(columns)
    merged = scans[0]
    for scan in scans[1:]:
        merged = merged.unionByName(scan)
    flat = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    rows = merged.groupBy(id_col, "print").agg(F.max("n_words").alias("n_words"), flat("hits"), flat("items"), flat("runs"),
                                               (F.count("*") / blocks).cast("int").alias("copies"))
    # Runs of different scans may overlap or touch; a passage starts and ends where the next word is no hit of any.
    edges = lambda word, step, edge: F.array_sort(F.array_distinct(F.transform(
        F.filter("runs", lambda r: ~F.array_contains("hits", r[word] + step)), lambda r: r[edge])))
    spans = F.zip_with(edges("first", -1, "start"), edges("last", 1, "end"), lambda a, b: F.struct(a.alias("start"), b.alias("end")))
    return rows.withColumn("spans", spans).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(columns)


def _scan(docs: DataFrame, items: list[tuple[str, bytes]], id_col: str, text_col: str, size: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def make():
        automaton = build_automaton(shared.value, size)

        def scan(text: bytes | None) -> tuple:
            text = text or b""
            n, hits, found = find_items(text, automaton)
            firsts, lasts = hits[np.diff(hits, prepend=-2) > 1].tolist(), hits[np.diff(hits, append=n + 1) > 1].tolist()
            runs = [{"first": i, "last": k, "start": a, "end": b}
                    for i, k, (a, b) in zip(firsts, lasts, word_offsets(text, hits))]
            return n, hits.tolist(), sorted(found), runs, blake2b(text, digest_size=16).digest()
        return scan

    return map_texts(docs, make, "n_words long, hits array<long>, items array<string>, "
                                 "runs array<struct<first: long, last: long, start: long, end: long>>, print binary",
                     id_col, text_col)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items it holds."""
    found = find_benchmark_text(read_documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))
