"""Group spelling variants: lead every word to the frequent word that it differs from by one letter.

Each beginning of a word is a node of a trie, each ending a node of the trie of
reversed words, and both tries number their nodes. A word cut at a place is a
pair of numbers (beginning, ending); a word without one of its letters is such a
pair too. Two words differ by one replaced letter when they leave out a letter
at the same pair, and by one inserted letter when one leaves out a letter where
the other is cut. So all near words meet in one exact, integer-keyed grouping. A
group holds at most one word for each letter of the alphabet, however many words there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.llm.texts import workers_find_package
from ledgerspark.session import materialize

#: Letters that choose the task numbering a word's nodes; shorter beginnings, which tasks share, are numbered by their letters.
SHARED = 3

#: Room for the nodes that one task numbers.
TASK_NODES = 1 << 40


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``id_col``, ``word`` for each run of Latin letters of the whole texts, A-Z in lower case.

    A null or empty text has none.
    """
    lower = F.translate(docs[text_col], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(docs[id_col], F.explode(F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), F.lit(0)))
                       .alias("word"))


def number_nodes(words: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``: the numbers of all beginnings of ``column``, the empty one first, as nodes of one trie.

    Equal beginnings have equal numbers, different ones different numbers. Words
    come to a task sorted, so it only remembers the path to the word before.
    """
    schema = T.StructType([*words.schema, T.StructField(name, T.ArrayType(T.LongType(), False))])
    at = words.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_node = TaskContext.get().partitionId() * TASK_NODES
        before, path = "", [-1]
        for batch in batches:
            paths = []
            for word in batch.column(at).to_pylist():
                same, most = 0, min(len(word), len(before))
                while same < most and word[same] == before[same]:
                    same += 1
                path = path[:same + 1]
                for letter in word[same:]:
                    if len(path) < SHARED:
                        path.append(path[-1] * 0x110000 - ord(letter) - 1)
                    else:
                        path.append(next_node)
                        next_node += 1
                before = word
                paths.append(path)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths, pa.list_(pa.int64()))],
                                             names=[*batch.schema.names, name])

    workers_find_package(words.sparkSession)
    return (words.repartition(F.substring(column, 1, SHARED)).sortWithinPartitions(column).mapInArrow(run, schema))


def near_words(words: DataFrame) -> DataFrame:
    """For each word that has near words: their number ``n_near`` and the first of them, ``best`` (``n``, ``word``).

    ``words`` has distinct ``word`` and ``n``. Near words differ by exactly one
    inserted, deleted or replaced letter; they are ordered by falling ``n``, then by code points.
    """
    nodes = number_nodes(words, "word", "begins")
    nodes = number_nodes(nodes.withColumn("back", F.reverse("word")), "back", "ends")
    size = F.length("word")

    def pair(i: F.Column, left_out: int, counted: F.Column) -> F.Column:
        return F.struct(F.get("begins", i).alias("begin"), F.get("ends", size - i - left_out).alias("end"),
                        F.lit(left_out == 0).alias("cut"), counted.alias("counted"))

    cuts = F.transform(F.sequence(F.lit(0), size), lambda i: pair(i, 0, F.lit(False)))
    # A letter may go from any place of a run of equal ones, with the same outcome: only its first place counts.
    gaps = F.transform(F.sequence(F.lit(0), size - 1), lambda i: pair(i, 1, (i == 0) | (
        F.substring("word", i + 1, F.lit(1)) != F.substring("word", i, F.lit(1)))))
    pairs = nodes.select("word", "n", F.explode(F.concat(cuts, gaps)).alias("p")).select("word", "n", "p.*")
    order = Window.partitionBy("begin", "end").orderBy(F.desc("n"), "word")
    group = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    here = F.struct((-F.col("n")).alias("minus_n"), "word")
    met = pairs.select(
        "word", "cut", "counted", F.count(F.lit(1)).over(group).alias("size"),
        F.sum(F.col("cut").cast("int")).over(group).alias("cuts"),
        F.sum(F.col("counted").cast("int")).over(group).alias("insertions"),
        F.when(F.row_number().over(order) > 1, F.first(here).over(group)).otherwise(F.lead(here).over(order)).alias("best"))
    near = F.when(F.col("cut"), F.col("insertions")).otherwise(
        F.col("size") - 1 - F.when(F.col("counted"), 0).otherwise(F.col("cuts")))
    return (met.where(F.col("size") > 1).groupBy("word").agg(F.sum(near).alias("n_near"), F.min("best").alias("best"))
            .select("word", "n_near", F.struct((-F.col("best.minus_n")).alias("n"), "best.word").alias("best")))


def spelling_variants(occurrences: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Find for each word the frequent word that it is a variant of.

    ``occurrences`` has one row for each place of a ``word``; null words are
    left out and other columns ignored. Words of at least ``min_length`` code
    points and ``min_count`` occurrences ``n`` take part. A word's ``form`` is
    its near word with the largest ``n`` (ties: the first by code points) if that
    is at least ``ratio`` (2 or more) times its own, else null.

    Returns ``word``, ``form``, ``root`` (where the chain of forms ends; the word
    itself without a form), ``n``, ``n_near`` and ``form_n``; nothing for an empty table.
    """
    words = materialize(occurrences.where(F.length("word") >= min_length).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count), "words")
    fits = F.col("best.n") >= ratio * F.col("n")
    found = materialize(words.join(near_words(words), "word", "left").select(
        "word", F.when(fits, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(fits, F.col("best.n")).alias("form_n")), "near-words")
    links = found.where(F.col("form").isNotNull()).select(F.col("word").alias("root"), F.col("form").alias("next"))
    out = found.withColumn("root", F.coalesce("form", "word"))
    # Counts grow by the ratio with each step, which bounds the steps.
    top = words.agg(F.max("n")).first()[0] or 1
    for _ in range(int(math.log(top, ratio))):
        out = out.join(links, "root", "left").withColumn("root", F.coalesce("next", "root")).drop("next")
    return out.select("word", "form", "root", "n", "n_near", "form_n")
