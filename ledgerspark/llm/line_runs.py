"""Remove runs of lines that stand earlier in the corpus.

A repeated run of enough words is covered by its shortest stretches of lines
that have enough words by themselves, counted from each line on or back to it.
All such stretches are hashed, and those that don't stand at the earliest place
of their hash go. Everything is DataFrame functions; no line leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.texts import read_documents

#: Words that a repeated run needs to be removed.
MIN_WORDS = 50


def _stretches(min_words: int) -> Column:
    """Shortest stretches of ``min_words`` words from each line on and back to each line: ``hash``, ``at`` and ``to``.

    ``line_of`` has the line of each word, and ``starts`` the first word of each line.
    """
    end = lambda start: F.get("line_of", start + (min_words - 1))
    onward = F.transform("starts", lambda s, i: F.struct(i.alias("at"), end(s).alias("to")))
    back = F.transform("starts", lambda s, i: F.struct(
        F.get("line_of", F.coalesce(F.get("starts", i + 1), F.size("line_of")) - min_words).alias("at"), i.alias("to")))
    both = F.concat(F.filter(onward, lambda x: x["to"].isNotNull()),
                    F.filter(back, lambda x: x["at"].isNotNull() & (end(F.get("starts", x["at"])) != x["to"])))
    return F.transform(both, lambda x: F.struct(
        F.xxhash64(F.slice("hashes", x["at"] + 1, x["to"] - x["at"] + 1)).alias("hash"), x["at"].alias("at"), x["to"].alias("to")))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = MIN_WORDS) -> DataFrame:
    """Lines to remove: ``id``, ``copy`` (hash of id and text) and ``gone``, positions among the lines with a word.

    A line goes if it is in a run of ``min_words`` words or more that also stands
    earlier, by id and position. The earliest copy of any line is never removed.
    Repeated rows count as one document; null and empty texts have no lines.
    """
    text = F.col(text_col)
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x09-\x0D\x20]"))
    rows = (docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("copy"), lines.alias("lines"))
            .where(F.size("lines") > 0)
            .select("id", "copy", F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"),
                    F.flatten(F.transform("lines", lambda x, i: F.array_repeat(
                        i, F.regexp_count(x, F.lit(r"[^\x09-\x0D\x20]+"))))).alias("line_of")))
    starts = F.filter(F.sequence(F.lit(0), F.size("line_of") - 1),
                      lambda k: (k == 0) | (F.get("line_of", k) != F.get("line_of", k - 1)))
    marks = (rows.select("id", "copy", "hashes", "line_of", starts.alias("starts"))
             .select("id", "copy", F.inline(_stretches(min_words))))
    place = F.struct("id", "copy", "at")
    first = marks.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    return (marks.join(first.select("hash", "first"), "hash").where(place != F.col("first"))
            .select("id", "copy", F.explode(F.sequence("at", "to")).alias("gone"))
            .groupBy("id", "copy").agg(F.collect_set("gone").alias("gone")))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated runs of lines taken out of the text; see :func:`repeated_lines`.

    All rows and columns stay; a text that only repeats others becomes empty or
    blank, and null stays null.
    """
    gone = repeated_lines(docs, id_col, text_col, min_words)
    # Number the lines that have a word; blank ones belong to none and stay.
    text = F.col(f"docs.`{text_col}`")
    lines = F.split(text, "\n")
    word = lambda x: x.rlike(r"[^\x09-\x0D\x20]")
    numbered = F.aggregate(
        lines, F.struct(F.lit(0).alias("n"), F.array().cast("array<string>").alias("kept")),
        lambda a, x: F.struct((a["n"] + word(x).cast("int")).alias("n"),
                              F.when(word(x) & F.array_contains(F.col("gone.gone"), a["n"]), a["kept"])
                              .otherwise(F.array_append(a["kept"], x)).alias("kept")))["kept"]
    kept = F.when(F.col("gone.gone").isNull(), text).otherwise(F.array_join(numbered, "\n"))
    source = docs.alias("docs")
    both = source.join(gone.alias("gone"), F.col(f"docs.`{id_col}`").eqNullSafe(F.col("gone.id"))
                       & (F.xxhash64(f"docs.`{id_col}`", text) == F.col("gone.copy")), "left")
    return both.select(*(kept.alias(c) if c == text_col else F.col(f"docs.`{c}`") for c in docs.columns))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document with later copies of repeated runs of lines taken out."""
    return remove_repeated_lines(read_documents(spark, root).select("doc_id", "text"))
