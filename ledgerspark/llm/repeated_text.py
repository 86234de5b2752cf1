"""Remove text that stands anywhere else in the corpus, byte by byte.

A byte goes if some string of ``length`` bytes that covers it also starts at
another place. Of the 32-byte pieces in such a string the one with the smallest
hash is its anchor, so equal strings have equal anchors at equal offsets.
Neighbouring strings share anchors, which leaves about one row for 85 bytes to
compare across the corpus. A stretch that is the same around an anchor in two
places is settled whole; only where stretches around equal anchors differ are
the single strings compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.texts import WordHasher, map_texts, mix, read_documents, workers_find_package
from ledgerspark.session import materialize

#: Bytes of a string that has to recur, and of the pieces that anchors are chosen from.
LENGTH, PIECE = 200, 32

#: Strings of a text that are looked at together; the low bits of a hash make room for a place in them.
_BLOCK, _PLACE = 1 << 19, np.uint64((1 << 20) - 1)

#: Rows up to which a table is sent to all executors; a larger one is joined by a shuffle.
BROADCAST_ROWS = 400_000

#: Stretches around one anchor that are compared in one task; the strings of more are counted across tasks.
GROUP_ROWS = 20_000


def stretches(text: bytes, hasher: WordHasher, length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor, hash of the whole stretch, first string and number of strings, for runs of strings with one anchor."""
    width = length - PIECE + 1
    data = np.frombuffer(text, np.uint8)
    sums = hasher.sums(data)
    for base in range(0, len(data) - length + 1, _BLOCK):
        n = min(_BLOCK, len(data) - length + 1 - base)
        at = np.arange(base, base + n + width - 1)
        pieces = hasher.spans(sums, at, at + PIECE)
        ranked = (pieces & ~_PLACE) | (at - base).astype(np.uint64)
        # Minima of all windows of pieces, from running minima to either side within blocks of the window's width.
        padded = np.full(-(-len(ranked) // width) * width + width, ~np.uint64(0))
        padded[:len(ranked)] = ranked
        blocks = padded.reshape(-1, width)
        after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        before = np.minimum.accumulate(blocks, axis=1).ravel()
        least = np.minimum(after[:n], before[width - 1:width - 1 + n])
        edges = np.concatenate([[0], np.flatnonzero(np.diff(least)) + 1, [n]])
        first, count = edges[:-1], np.diff(edges)
        anchor = (least[first] & _PLACE).astype(np.int64)
        whole = hasher.spans(sums, base + first, base + first + count - 1 + length)
        whole = mix(whole * np.uint64(3) + ((anchor - first) * _BLOCK + count).astype(np.uint64))
        yield pieces[anchor], whole, base + first, count


def _find_stretches(docs: DataFrame, length: int) -> DataFrame:
    def make():
        hasher = WordHasher(b"")

        def find(text: bytes | None) -> tuple:
            parts = list(stretches(text, hasher, length)) if text and len(text) >= length else []
            if not parts:
                return [], [], [], []
            anchor, whole, first, count = map(np.concatenate, zip(*parts))
            return anchor.view(np.int64), whole.view(np.int64), first, count
        return find

    lists = map_texts(docs, make, "anchor array<long>, whole array<long>, first array<int>, count array<int>", "key")
    return lists.select("key", F.inline(F.arrays_zip("anchor", "whole", "first", "count")))


def _strings(rows: DataFrame, length: int) -> DataFrame:
    """Hashes of all strings of stretches: rows of ``key``, ``text`` and ``parts``, with a row for each part."""
    def make():
        hasher = WordHasher(b"")

        def strings(packed: bytes) -> tuple:
            # The text follows the number of parts and their first strings and counts.
            n = int.from_bytes(packed[:4], "big")
            places = np.frombuffer(packed, ">i4", 2 * n, 4).reshape(n, 2).astype(np.int64)
            data = np.frombuffer(packed, np.uint8, offset=4 + 8 * n)
            sums, out = hasher.sums(data), []
            for first, count in places:
                at = np.arange(first, first + count)
                out.append(hasher.spans(sums, at, at + length).view(np.int64))
            return (out,)
        return strings

    head = F.to_binary(F.array_join(F.transform(F.concat(F.array(F.size("parts")), F.flatten(F.transform(
        "parts", lambda p: F.array(p["first"], p["count"])))), lambda x: F.lpad(F.hex(x), 8, "0")), ""), F.lit("hex"))
    packed = rows.select(F.struct("key", "parts").alias("place"), F.concat(head, F.col("text").cast("binary")).alias("text"))
    found = map_texts(packed, make, "strings array<array<long>>", "place", kind="binary")
    return found.select("place.key", F.inline(F.arrays_zip(F.col("place.parts").alias("part"), "strings"))).select(
        "key", "part.*", "strings")


def _repeated_in_groups(rows: DataFrame, length: int) -> DataFrame:
    """Spans of strings that occur in two stretches around one anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def done(table: pa.Table) -> pa.RecordBatch:
            lists = table.column("strings").combine_chunks()
            sizes = np.diff(lists.offsets.to_numpy())
            strings = lists.flatten().to_numpy()
            _, where, times = np.unique(strings, return_inverse=True, return_counts=True)
            row = np.repeat(np.arange(len(sizes)), sizes)
            hit = np.flatnonzero((times[where] > 1) & np.repeat(table.column("alone").to_numpy(), sizes))
            ends = np.flatnonzero((np.diff(hit) > 1) | (np.diff(row[hit]) > 0)) if len(hit) else hit
            low = hit[np.concatenate([[0], ends + 1])] if len(hit) else hit
            high = hit[np.concatenate([ends, [len(hit) - 1]])] if len(hit) else hit
            first = table.column("first").to_numpy() - np.concatenate([[0], np.cumsum(sizes)[:-1]])
            keys = table.column("key").combine_chunks().take(pa.array(row[low]))
            return pa.RecordBatch.from_arrays([keys, pa.array((first[row[low]] + low).astype(np.int32)),
                                               pa.array((first[row[low]] + high + length).astype(np.int32))],
                                              names=["key", "start", "end"])

        for batch in batches:
            anchors = batch.column(batch.schema.get_field_index("anchor")).to_numpy()
            # Rows come in order of anchor; those of the last one wait for the next batch.
            cut = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            if cut:
                yield done(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif held and len(anchors) and held[-1].column(held[-1].schema.get_field_index("anchor"))[-1].as_py() != anchors[0]:
                yield done(pa.Table.from_batches(held))
                held = []
            if len(anchors):
                held.append(batch.slice(cut))
        if held:
            yield done(pa.Table.from_batches(held))

    workers_find_package(rows.sparkSession)
    kind = rows.schema["key"].dataType.simpleString()
    return rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, f"key {kind}, start int, end int")


def _repeated_across(rows: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many stretches, string by string, counted before they are brought together."""
    strings = rows.select("key", "alone", "first", F.posexplode("strings").alias("i", "string"))
    again = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    return strings.where("alone").join(again, "string").select(
        "key", (F.col("first") + F.col("i")).alias("start"), (F.col("first") + F.col("i") + length).alias("end"))


def _join_small(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Join texts with ``rows`` by key, without moving the texts if there are few rows."""
    few = rows.count() <= BROADCAST_ROWS
    return docs.join(F.broadcast(rows) if few else rows, "key", how)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte spans to remove from texts: rows of ``key`` and ``text`` give ``key`` and ``spans``, sorted and apart."""
    found = materialize(_find_stretches(docs, length))
    shared = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    found = materialize(found.join(shared, "anchor"))
    kinds = materialize(found.groupBy("anchor", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "first", "count")).alias("place")))
    settled = found.join(kinds.where("n > 1").select("anchor", "whole"), ["anchor", "whole"]).select(
        "key", F.col("first").alias("start"), (F.col("first") + F.col("count") - 1 + length).alias("end"))

    differing = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    places = materialize(kinds.join(differing, "anchor").select("place.key", F.struct(
        "anchor", "kinds", (F.col("n") == 1).alias("alone"), "place.first", "place.count").alias("part")
    ).groupBy("key").agg(F.collect_list("part").alias("parts")))
    strings = materialize(_strings(_join_small(docs, places, "inner"), length))
    spans = settled.unionByName(_repeated_in_groups(strings.where(F.col("kinds") <= GROUP_ROWS), length))
    large = strings.where(F.col("kinds") > GROUP_ROWS)
    if not large.isEmpty():
        spans = spans.unionByName(_repeated_across(large, length))

    def join_spans(packed: DataFrame) -> DataFrame:
        ordered = F.array_sort("spans")
        last = lambda a: F.element_at(a, -1)
        merged = F.aggregate(ordered, F.slice(ordered, 1, 1), lambda a, s: F.when(
            s["start"] <= last(a)["end"], F.concat(F.slice(a, 1, F.size(a) - 1), F.array(F.struct(
                last(a)["start"].alias("start"), F.greatest(last(a)["end"], s["end"]).alias("end")))))
            .otherwise(F.array_append(a, s)))
        return packed.select("key", merged.alias("spans"))

    return materialize(join_spans(spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))))


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         length: int = LENGTH) -> DataFrame:
    """Texts without what stands elsewhere: ``id_col``, ``n_bytes``, ``spans`` (removed byte spans) and ``kept`` (binary).

    All copies of a repeated string go, wherever they stand; strings are judged
    on the input. Null and empty texts stay empty. Repeated rows are copies of
    each other. Matches never cross texts.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("copy"))
    keyed = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    both = _join_small(keyed, repeated_spans(keyed, length), "left")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    # What stands between the end of one span and the start of the next.
    spans = F.coalesce("spans", F.expr("array()").cast("array<struct<start: int, end: int>>"))
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(text)))
    pieces = F.zip_with(starts, ends, lambda a, b: F.substring(text, a + 1, b - a))
    kept = F.aggregate(pieces, F.lit(b""), lambda a, x: F.concat(a, x))
    return both.select(F.col("key.id").alias(id_col), F.octet_length(text).cast("long").alias("n_bytes"),
                       spans.alias("spans"), kept.alias("kept"))


def documents_without_repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and spans removed from every document, and a digest of what is left."""
    left = remove_repeated_text(read_documents(spark, root))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
