"""Prepare a corpus for training: filter, deduplicate, decontaminate and encode the ``documents`` table.

Each stage takes (spark, docs, root) and returns what it keeps, with the columns
of ``documents``; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.bpe import encode_texts, vocabulary_text
from ledgerspark.llm.decontamination import find_benchmark_text
from ledgerspark.llm.line_runs import remove_repeated_lines
from ledgerspark.llm.near_duplicates import keep_one_of_each
from ledgerspark.llm.quality import keep_good
from ledgerspark.llm.texts import read_documents
from ledgerspark.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return keep_good(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without runs of lines that stand in an earlier one; those with no word left go."""
    return remove_repeated_lines(docs).where(F.col("text").rlike(r"[^\x09-\x0D\x20]"))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the ``benchmark`` table."""
    found = find_benchmark_text(docs, spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))
    leaking = found.where(F.size("hits") > 0).select("doc_id")
    return docs.join(leaking, "doc_id", "left_anti").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document."""
    return encode_texts(docs, vocabulary_text())


STAGES = [("quality rules", good_documents), ("line dedup", without_repeated_lines), ("near duplicates", one_of_each),
          ("benchmark decontamination", without_benchmarks), ("BPE encoding", token_ids)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table under ``root``, each written before the next one reads it."""
    docs = read_documents(spark, root)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
