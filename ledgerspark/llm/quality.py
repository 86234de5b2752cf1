"""Rule-based quality filter that runs the most useful rules first.

Every document gets its base counts. Documents that pass the base rules go
through a cascade of further rules, which stops at the first one that rejects.
The order comes from a sample: rules that reject most per second of work run
first. The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.texts import SPACE, WordHasher, map_texts, read_documents, windows, workers_find_package

#: Rows that the cost and selectivity of the rules are estimated on.
SAMPLE_ROWS = 2000

SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))


class Counts(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def base_counts(text: bytes, hasher: WordHasher) -> Counts:
    """Counts that the base rules and the cascade share; an empty text has none of anything."""
    words = hasher(text)
    runs = windows(words, 3)
    repeated = 0
    if len(runs):
        _, where, times = np.unique(runs, return_inverse=True, return_counts=True)
        again = times[where] > 1
        covered = np.zeros(len(words), bool)
        for k in range(3):
            covered[k:k + len(again)] |= again
        repeated = int(covered.sum())
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return Counts(len(words), len(text.translate(None, SPACE + _CONTINUATION)),
                  len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated)


def base_failed(c: Counts) -> bool:
    """Too short, or more than half of its words in three-word runs that repeat."""
    return c.n_words < 50 or 100 * c.n_repeat_words > 50 * c.n_words


def many_symbols(text: bytes, c: Counts) -> bool:
    """Over one markup or currency symbol to ten words."""
    return 10 * c.n_symbols > c.n_words


def repeated_lines(text: bytes, c: Counts) -> bool:
    """Over three tenths of the text stand in lines that repeat an earlier one."""
    if not c.n_dup_lines:
        return False
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    total = sum(map(len, lines))
    return 10 * (total - sum(map(len, set(lines)))) > 3 * total


def odd_word_length(text: bytes, c: Counts) -> bool:
    """Words of under two characters on average: letters or digits set apart."""
    return c.word_chars < 2 * c.n_words


def mostly_capitals(text: bytes, c: Counts) -> bool:
    """Over three in ten letters are capitals."""
    letters = text.decode("utf-8", "replace")
    upper = sum(map(str.isupper, letters))
    return 10 * upper > 3 * (upper + sum(map(str.islower, letters)))


def few_word_like(text: bytes, c: Counts) -> bool:
    """Under half of the words hold a letter; bytes above ASCII count as letters."""
    plain = text.translate(_LETTERS).split()
    return 2 * sum(b"a" in w for w in plain) < c.n_words


_LETTERS = bytes(0x20 if i in SPACE else 0x61 if chr(i).isalpha() or i >= 0x80 else 0x2E for i in range(256))

Rule = Callable[[bytes, Counts], bool]
RULES: dict[str, Rule] = {f.__name__: f for f in (many_symbols, repeated_lines, odd_word_length, mostly_capitals,
                                                  few_word_like)}


def rule_order(docs: DataFrame, text_col: str = "text", rules: dict[str, Rule] = RULES,
               sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejected documents per second, highest first, as measured on ``sample_rows`` rows."""
    names = list(rules)

    def make():
        hasher = WordHasher()

        def measure(text: bytes | None) -> tuple:
            counts = base_counts(text or b"", hasher)
            if base_failed(counts):
                return [0.0] * len(names), [0] * len(names)
            spent, rejected = [], []
            for name in names:
                start = time.perf_counter()
                rejected.append(int(rules[name](text, counts)))
                spent.append(time.perf_counter() - start)
            return spent, rejected
        return measure

    sample = docs.select(F.lit(0).alias("row"), F.col(text_col).alias("text")).limit(sample_rows)
    measured = map_texts(sample, make, "spent array<double>, rejected array<int>", id_col="row")
    sums = measured.agg(*(F.sum(F.col(c)[i]).alias(f"{c}{i}") for c in ("spent", "rejected") for i in range(len(names)))
                        ).first()
    gain = {n: (sums[f"rejected{i}"] or 0) / max(sums[f"spent{i}"] or 0, 1e-9) for i, n in enumerate(names)}
    return sorted(names, key=lambda n: -gain[n])


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rules: dict[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Counts and verdict of every document: ``id_col``, the base counts, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails. Repeated ids are judged row by
    row. Further columns of ``docs`` are left out, whatever their names.
    """
    order = rule_order(docs, text_col, rules, sample_rows)

    def make():
        hasher = WordHasher()
        cascade = [rules[name] for name in order]

        def judge(text: bytes | None) -> tuple:
            text = text or b""
            counts = base_counts(text, hasher)
            failed = base_failed(counts)
            return *counts, failed, not failed and not any(rule(text, counts) for rule in cascade)
        return judge

    return map_texts(docs, make, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                 "n_repeat_words long, base_failed boolean, kept boolean", id_col, text_col)


def keep_good(docs: DataFrame, text_col: str = "text", rules: dict[str, Rule] = RULES,
              sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text passes the base rules and the cascade."""
    order = rule_order(docs, text_col, rules, sample_rows)

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        cascade = [rules[name] for name in order]
        for texts in batches:
            kept = []
            for text in texts:
                text = (text.as_py() or "").encode()
                counts = base_counts(text, hasher)
                kept.append(not base_failed(counts) and not any(rule(text, counts) for rule in cascade))
            yield pa.array(kept, pa.bool_())

    workers_find_package(docs.sparkSession)
    return docs.where(F.arrow_udf(judge, "boolean")(F.col(text_col).cast("string")))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document of the table."""
    return judge_quality(read_documents(spark, root))
