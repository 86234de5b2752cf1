"""Group near duplicates by the Jaccard similarity of their word n-grams.

Documents are points of a metric space, with one less the Jaccard similarity of
their shingle sets as distance. Almost all texts are as far apart as can be, so
regions around single documents would hold everything. Regions are therefore
first laid out by minima of many hash functions: documents that share a few
minima share a region, and every linked pair shares at least one. Inside a
region the smallest id is the pivot. Each document is measured against the
nearest of its pivots and of its neighbours in the regions, and documents linked
to one another are settled as a group. Only what is left is joined further:
pairs across groups whose sketches are near enough, regions with many of those
being spread over several tasks. Each link is confirmed on the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.texts import SLICE_ROWS, SPACE, WordHasher, map_texts, mix, read_documents, windows, workers_find_package
from ledgerspark.session import materialize

#: Regions that each document is in, and hash minima that place it in one. Two documents of similarity 0.8 share no
#: region with a probability below 1e-11, of 0.85 below 1e-16.
REGIONS, MINIMA = 64, 5
_FUNCTIONS = REGIONS * MINIMA

#: Parts that shingles are dealt to; a sketch tells whether their number in each is odd.
PARITIES = 1024

#: Pairs across groups that one cell of a region takes.
REGION_PAIRS = 5_000_000

#: Documents of a region that are put in one row to find neighbours.
ROW = 1000

_LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))


def shingles(text: bytes, size: int, hasher: WordHasher) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, A-Z in lower case; a shorter text is one run."""
    words = hasher(text.translate(_LOWER))
    return np.unique(windows(words, min(size, len(words)))) if len(words) else words


class Sketcher:
    """Fingerprint, size, regions and a short sketch of shingle sets."""

    def __init__(self, size: int):
        self.size, self.hasher = size, WordHasher(SPACE)
        seeds = mix(np.arange(1, 2 * _FUNCTIONS + 1, dtype=np.uint64))
        self.factors = (seeds[:_FUNCTIONS] >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
        self.offsets = (seeds[_FUNCTIONS:] >> np.uint64(32)).astype(np.uint32)[:, None]
        self.region = np.arange(REGIONS, dtype=np.uint64)

    def __call__(self, text: bytes | None) -> tuple:
        found = shingles(text or b"", self.size, self.hasher)
        if not len(found):
            return 0, None, None, None, None
        short = (found >> np.uint64(32)).astype(np.uint32)
        minima = np.full(_FUNCTIONS, 0xFFFFFFFF, np.uint32)
        for i in range(0, len(short), 4096):
            np.minimum(minima, (short[None, i:i + 4096] * self.factors + self.offsets).min(axis=1), out=minima)
        scrambled = mix(minima.astype(np.uint64))
        keys = self.region
        for column in scrambled.reshape(REGIONS, MINIMA).T:
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
        odd = np.bincount((found % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) & 1
        bits = np.packbits(np.concatenate([scrambled & np.uint64(1), odd.astype(np.uint64)]).astype(np.uint8)).view("<i8")
        prints = [int(mix(found + np.uint64(k)).sum(dtype=np.uint64).astype(np.int64)) for k in (1, 2)]
        return len(found), *prints, bits.tolist(), keys.view(np.int64).tolist()


def _differing(a: str, b: str, first: int, bits: int) -> Column:
    """Number of differing bits of two sketches, from 64-bit word ``first`` on."""
    return reduce(lambda x, y: x + y, (F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i))))
                                       for i in range(first, first + bits // 64)))


def _apart(a: str, b: str) -> Column:
    """Minima whose last bit differs: half of the share of minima that differ."""
    return _differing(a, b, 0, _FUNCTIONS)


def _may_link(percent: int) -> Column:
    """Whether two sets may be linked.

    Sizes and parities never rule out a link: the shingles that only one set has
    are at least as many as the differing parities. Minima, which tell more of
    long texts, rule out what is eight standard deviations off.
    """
    differ = (1 - percent / 100) / 2
    bound = int(_FUNCTIONS * differ + 8 * (_FUNCTIONS * differ * (1 - differ)) ** 0.5)
    low, high = F.least("n", "n2"), F.greatest("n", "n2")
    parities = _differing("bits", "bits2", _FUNCTIONS // 64, PARITIES)
    return ((100 * low >= percent * high) & ((100 + percent) * parities <= (100 - percent) * (low + high))
            & (_apart("bits", "bits2") <= bound))


def connect(edges: DataFrame) -> DataFrame:
    """Smallest node that each node of ``edges`` (``a``, ``b``) can reach: ``id`` and ``component``.

    Alternates between linking each node's larger neighbours, and then its
    smaller ones, to the smallest node it knows, until nothing changes. Minima
    are aggregated before they are joined, so a node with very many links is
    no burden to one task.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = materialize(edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
                            .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now


def _confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) whose texts are linked."""
    first, second = (texts.select(F.col("id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, last, known = WordHasher(SPACE), None, None
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                keep = []
                a, b = (part.column(i).cast(pa.large_binary()).to_pylist() for i in (2, 3))
                for left, right in zip(a, b):
                    if right != last:
                        last, known = right, shingles(right, size, hasher)
                    own = shingles(left, size, hasher)
                    common = len(np.intersect1d(own, known, assume_unique=True))
                    keep.append(100 * common >= percent * (len(own) + len(known) - common))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], names=["a", "b"]).filter(pa.array(keep))

    workers_find_package(pairs.sparkSession)
    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        run, f"a {kind}, b {kind}")


def _neighbours(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of each document with the pivot, and with one neighbour, in each of its regions: ``a``, ``b``, ``apart``.

    The rows that neighbours come from are in another random order in each region, so they tie a large group together.
    """
    row = F.pmod(F.xxhash64("id", "key"), F.ceil(F.col("n") / ROW))
    beside = F.lag("id").over(Window.partitionBy("key", row).orderBy(F.xxhash64("key", "id"), "id"))
    pairs = members.withColumn("beside", beside).select("id", F.explode(F.array("pivot", "beside")).alias("other")).where("id != other").select(
        F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")).distinct()
    point = sets.select("id", "n", "bits")
    return pairs.join(point.withColumnRenamed("id", "a"), "a").join(
        point.select(F.col("id").alias("b"), F.col("n").alias("n2"), F.col("bits").alias("bits2")), "b").where(
        _may_link(percent)).select("a", "b", _apart("bits", "bits2").alias("apart"))


def _settle(pairs: DataFrame, groups: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``groups`` after all ``pairs`` across them are confirmed or not.

    The nearest are tried first, as one link between two groups is enough. New
    links join the groups known so far, so earlier links are not followed again.
    """
    left, tries = materialize(pairs), 2
    while not left.isEmpty():
        nearest = F.row_number().over(Window.partitionBy("a").orderBy("apart", "b"))
        ranked = materialize(left.withColumn("i", nearest))
        found = materialize(_confirm(ranked.where(F.col("i") <= tries).select("a", "b"), texts, size, percent))
        left = ranked.where(F.col("i") > tries).drop("i")
        if not found.isEmpty():
            groups = connect(found.unionByName(groups.select(F.col("id").alias("a"), F.col("component").alias("b"))))
            left = _crossing(left, groups)
        left = materialize(left)
        tries *= 8
    return groups


def _crossing(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Those ``pairs`` whose documents are in different groups."""
    one, other = (groups.select(F.col("id").alias(k), F.col("component").alias(f"group_{k}")) for k in "ab")
    return pairs.join(one, "a", "left").join(other, "b", "left").where(
        F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b", "apart")


def _across(members: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that share a region and may be linked: ``a``, ``b``, ``apart``.

    A region with many pairs is laid out as a square of cells. Each document takes one row and one column of it, so any
    two documents meet in exactly one cell.
    """
    named = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = named.groupBy("key", "component").agg(F.count("*").alias("k")).groupBy("key").agg(
        ((F.sum("k") * F.sum("k") - F.sum(F.col("k") * F.col("k"))) / 2).alias("pairs")).where("pairs > 0")
    side = F.ceil(F.sqrt(F.col("pairs") / REGION_PAIRS)).cast("int")
    rows = materialize(named.join(sizes.select("key", side.alias("side")), "key")).join(sets.select("id", "n", "bits"), "id")
    own, every = F.pmod(F.xxhash64("id"), F.col("side")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("side") - 1))
    one = rows.select("key", own.alias("row"), every.alias("column"), "id", "component", "n", "bits")
    other = rows.select("key", every.alias("row"), own.alias("column"), F.col("id").alias("id2"),
                        F.col("component").alias("component2"), F.col("n").alias("n2"), F.col("bits").alias("bits2"))
    return (one.join(other, ["key", "row", "column"])
            .where((F.col("id") > F.col("id2")) & (F.col("component") != F.col("component2"))).where(_may_link(percent))
            .select(F.col("id").alias("a"), F.col("id2").alias("b"), _apart("bits", "bits2").alias("apart")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                    percent: int = 80) -> DataFrame:
    """Groups of documents connected by similar shingle sets.

    Two documents are linked if their sets of ``size``-word runs have a Jaccard
    similarity of ``percent`` or more. Returns ``id_col``, ``n_shingles`` and
    ``component_id``, the smallest id that links lead to. A null, empty or blank
    text has no shingles and is linked with nothing, nor is a row without an id;
    repeated rows are each returned.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = materialize(map_texts(narrow, lambda: Sketcher(size),
                                     "n long, print1 long, print2 long, bits array<long>, regions array<long>", "id"))
    prints = ["print1", "print2"]
    # Documents with the same set are one point, named by the smallest id.
    points = materialize(sketches.where("n > 0 and id is not null").groupBy(*prints).agg(F.min("id").alias("id")))
    sets = materialize(sketches.join(points, ["id", *prints], "left_semi").select("id", "n", "bits", "regions")
                       .dropDuplicates(["id"]))

    regions = sets.select("id", F.explode("regions").alias("key"))
    pivots = regions.groupBy("key").agg(F.min("id").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    members = materialize(regions.join(pivots, "key"))
    texts = materialize(narrow.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]))
    groups = _settle(_neighbours(members, sets, percent), points.select("id", F.col("id").alias("component")), texts, size,
                     percent)
    groups = _settle(_across(members.select("key", "id"), sets, groups, percent), groups, texts, size, percent)

    named = points.join(groups, "id", "left").select(*prints, F.coalesce("component", "id").alias("component"))
    return sketches.select("id", "n", *prints).join(named, prints, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                     percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest id of each group of near duplicates; rows without an id stay."""
    gone = near_duplicates(docs, id_col, text_col, size, percent).where(f"`{id_col}` != component_id").select(id_col)
    return docs.join(gone, id_col, "left_anti").select(docs.columns)


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near duplicates of every document, by four-word runs and a similarity of 0.85."""
    return near_duplicates(read_documents(spark, root), size=4, percent=85)
