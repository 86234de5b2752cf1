"""Mine hard negatives: rows of another label that score a little less than an anchor's best partners of its own label.

Anchors are a chosen small share of the rows, and every row is compared with
them. The anchors of a block form a minimum spanning tree by distance. The score
of an anchor ``c`` with a row ``x`` differs from that of its parent ``p`` by at
most ``|c - p| * |x|``, so scores at the parent bound those at the child, and
only rows whose bounds overlap the wanted window are scored again. An edge as
long as its parent's vector rules out next to nothing; its far end is scored in
full, together with all others of that kind.

Rows stay where they are read. Anchors travel to them in chunks of bounded size,
and a task sends back only the first few partners of each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.texts import workers_find_package
from ledgerspark.session import materialize

#: Anchors of one tree.
TREE = 256

#: Bytes of anchor vectors sent out at a time.
CHUNK_BYTES = 16 << 20

#: Rows compared at a time. A task begins with few, since nothing is ruled out yet.
FIRST_ROWS, MOST_ROWS = 256, 4096

#: Squared length that no vector may reach, so that scores are exact.
LONGEST = 1 << 50


def matrix(column: pa.ListArray, scale: float, dims: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Whole-number vectors, padded with zeros or cut to ``dims``, and which rows are usable."""
    column = column.cast(pa.large_list(pa.float64()))
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten().fill_null(np.nan).to_numpy(zero_copy_only=False)
    row, first = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
    at = np.arange(len(values)) - np.repeat(first, sizes)
    fine = ~column.is_null().to_numpy(zero_copy_only=False)
    fine[row[~np.isfinite(values)]] = False
    with np.errstate(over="ignore", invalid="ignore"):
        values = np.floor(scale * values)
        fine &= ~(np.bincount(row, values * values, len(sizes)) >= LONGEST)
    dims = int(sizes.max(initial=0)) if dims is None else dims
    out = np.zeros((len(sizes), dims))
    here = (at < dims) & fine[row]
    out[row[here], at[here]] = values[here]
    return out, fine


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


class AnchorTree:
    """A block of anchors, joined by the shortest edges."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        size = lengths(vectors)
        self.longest = size.max()
        parent, edge = np.full(len(ids), -1), np.full(len(ids), np.inf)
        left, at, self.steps = np.ones(len(ids), bool), 0, []
        while True:
            left[at] = False
            if edge[at] < size[parent[at]]:
                self.steps.append((at, parent[at], edge[at]))
            if not left.any():
                break
            away = np.where(left, lengths(vectors - vectors[at]), np.inf)
            closer = away < edge
            parent[closer], edge[closer] = at, away[closer]
            at = int(np.argmin(np.where(left, edge, np.inf)))
        self.full = np.setdiff1d(np.arange(len(ids)), [s[0] for s in self.steps])

    def scores(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Score of each anchor (down) with each row (across); NaN where bounds show that it is outside ``low`` to ``high``."""
        size = lengths(rows)
        # All partial sums are whole numbers within the product of two lengths, which 32 bits hold up to 2^24.
        kind = np.float32 if self.longest * size.max(initial=0) < 1 << 24 else np.float64
        rows, anchors = rows.astype(kind), self.vectors.astype(kind)
        out = np.zeros((len(anchors), len(rows)), kind)
        out[self.full] = anchors[self.full] @ rows.T
        if not self.steps:
            return out
        least, most = out.astype(float), out.astype(float)
        for child, parent, edge in self.steps:
            reach = edge * size + 1
            least[child], most[child] = least[parent] - reach, most[parent] + reach
            near = (most[child] >= low[child]) & (least[child] <= high[child])
            out[child] = np.nan
            out[child, near] = least[child, near] = most[child, near] = rows[near] @ anchors[child]
        return out


class Best:
    """The first ``k`` partners of each group: higher scores first, then smaller ids."""

    def __init__(self, groups: int, k: int):
        self.k, self.floor = k, np.full(groups, -np.inf)
        self.group = self.score = self.id = np.empty(0, np.int64)

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        group, score, ids = (np.concatenate([a, b.astype(np.int64)]) for a, b in
                             ((self.group, group), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, group))
        group = group[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        order = order[rank < self.k]
        self.floor[group[rank == self.k - 1]] = score[order][rank[rank < self.k] == self.k - 1]
        self.group, self.score, self.id = group[rank < self.k], score[order], ids[order]


def compare(rows: DataFrame, scale: float, dims: int, start: Callable[[], list], schema: str) -> DataFrame:
    """Run collectors over all rows. Each takes ids, labels and vectors and at the end gives columns of ``schema``."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        collectors, size = start(), FIRST_ROWS
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                part = batch.slice(at, size)
                at, size = at + size, min(2 * size, MOST_ROWS)
                vectors, fine = matrix(part.column(2), scale, dims)
                ids, labels = (part.column(c).filter(pa.array(fine)).to_numpy(zero_copy_only=False) for c in (0, 1))
                for collector in collectors:
                    collector.take(ids, labels, vectors[fine])
        for collector in collectors:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in collector.result()], names=names)

    workers_find_package(rows.sparkSession)
    return rows.mapInArrow(run, schema)


class Positives:
    """Finds the first partners of the same label for the anchors of a tree."""

    def __init__(self, tree: AnchorTree, first: int, k: int):
        self.tree, self.first, self.best = tree, first, Best(len(tree.ids), k)

    def take(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        tree, floor = self.tree, self.best.floor
        score = tree.scores(vectors, floor, np.full(len(floor), np.inf))
        anchor, row = np.nonzero((score >= floor[:, None]) & (labels == tree.labels[:, None]))
        other = ids[row] != tree.ids[anchor]
        anchor, row = anchor[other], row[other]
        self.best.add(anchor, score[anchor, row], ids[row])

    def result(self) -> tuple[np.ndarray, ...]:
        return self.best.group + self.first, self.best.id, self.best.score


class Negatives:
    """Finds the first rows of other labels in the window below each positive of a tree's anchors.

    ``positives`` are rows of anchor, id and score, the anchors counted from the tree's first one.
    """

    def __init__(self, tree: AnchorTree, first: int, positives: np.ndarray, k: int, least: int, most: int):
        self.tree, self.first, self.positives, self.best = tree, first, positives, Best(len(positives), k)
        self.low, self.high = -(-least * positives[:, 2] // 100), most * positives[:, 2] // 100

    def take(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        tree, owner = self.tree, self.positives[:, 0]
        floor = np.maximum(self.low, self.best.floor)
        low, high = np.full(len(tree.ids), np.inf), np.full(len(tree.ids), -np.inf)
        np.minimum.at(low, owner, floor)
        np.maximum.at(high, owner, self.high)
        score = tree.scores(vectors, low, high)
        anchor, row = np.nonzero((score >= low[:, None]) & (score <= high[:, None]) & (labels != tree.labels[:, None]))
        score = score[anchor, row]
        # One place in the list for each window of the anchor; positives are sorted by anchor.
        begin, end = np.searchsorted(owner, anchor), np.searchsorted(owner, anchor, "right")
        for step in range(int((end - begin).max(initial=0))):
            window = begin + step
            inside = window < end
            inside[inside] &= (score[inside] >= floor[window[inside]]) & (score[inside] <= self.high[window[inside]])
            self.best.add(window[inside], score[inside], ids[row[inside]])

    def result(self) -> tuple[np.ndarray, ...]:
        anchor, positive, score = self.positives[self.best.group].T
        return anchor + self.first, positive, score, self.best.id, self.best.score


def first_of_each(rows: DataFrame, group: list[str], score: str, row_id: str, k: int) -> DataFrame:
    """The first ``k`` rows of each group with their ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), row_id)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding", positives: int = 5, negatives: int = 10, least: int = 30,
                        most: int = 90, scale: float = 256) -> DataFrame:
    """For each anchor and each of its first ``positives``, the first ``negatives`` of the rows in the window below it.

    ``anchors`` is a condition on the rows. Ids and labels are whole numbers.
    Vector components are multiplied by ``scale`` and rounded down; a score is
    an inner product, shorter vectors being padded with zeros. Higher scores
    come first, ties by smaller id. Positives are other rows (by id) of the
    anchor's label; negatives have another label and a score of ``least`` to
    ``most`` per cent of the positive's.

    Rows with a null id, label, vector or component, an infinite component or a
    length of 2^25 or more after scaling take no part. Repeated rows count each,
    but an anchor that is repeated in full, or a positive with the same score, is answered once.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (of the negative, from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``; nothing for an empty table.
    """
    spark = vectors.sparkSession
    narrow = [vectors[id_col].cast("long").alias("id"), vectors[label_col].cast("long").alias("label"),
              vectors[vector_col].cast("array<double>").alias("vector")]
    rows = vectors.select(*narrow).dropna()
    chosen = materialize(vectors.where(anchors).select(*narrow).dropna().distinct(), "anchors")
    count, dims = chosen.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    chunks = count * dims * 8 // CHUNK_BYTES + 1
    chunk = F.pmod(F.xxhash64("id", "label", "vector"), F.lit(chunks))
    found = []
    for number in range(chunks):
        table = chosen.where(chunk == number).toArrow().combine_chunks()
        matrix_, fine = matrix(table["vector"].combine_chunks(), scale, dims)
        ids, labels = (table[c].to_numpy()[fine] for c in ("id", "label"))
        order = np.lexsort((ids, labels))  # near anchors stand together
        ids, labels, matrix_ = ids[order], labels[order], matrix_[fine][order]
        trees = spark.sparkContext.broadcast([AnchorTree(ids[i:i + TREE], labels[i:i + TREE], matrix_[i:i + TREE])
                                              for i in range(0, len(ids), TREE)])
        partners = compare(rows, scale, dims, lambda trees=trees: [
            Positives(tree, i * TREE, positives) for i, tree in enumerate(trees.value)], "anchor long, id long, score long")
        partners = first_of_each(partners, ["anchor"], "score", "id", positives).toArrow()
        partners = np.unique(np.stack([partners[c].to_numpy() for c in ("anchor", "id", "score")], axis=1), axis=0)
        starts = np.searchsorted(partners[:, 0], np.arange(0, len(ids) + TREE, TREE))
        windows = spark.sparkContext.broadcast([partners[a:b] - [i * TREE, 0, 0]
                                                for i, (a, b) in enumerate(zip(starts, starts[1:]))])
        below = compare(rows, scale, dims, lambda trees=trees, windows=windows: [
            Negatives(tree, i * TREE, own, negatives, least, most)
            for i, (tree, own) in enumerate(zip(trees.value, windows.value))],
            "anchor long, positive_id long, positive_score long, negative_id long, negative_score long")
        names = spark.createDataFrame(pa.table({"anchor": np.arange(len(ids)), "anchor_id": ids}))
        below = first_of_each(below, ["anchor", "positive_id", "positive_score"], "negative_score", "negative_id", negatives)
        found.append(below.join(names, "anchor"))
    return reduce(DataFrame.union, found).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                                                 "negative_score")
