"""Name the language of texts by cross-parsing.

A suffix automaton holds some labelled text of each language. A new text is cut
into phrases, each the longest piece from there on that occurs in the labelled
text; the language that needs the fewest phrases for a letter wins. Phrases end
with their word, so the work on a word is done once and remembered.
"""

from __future__ import annotations

from functools import lru_cache

import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.texts import map_texts, read_documents

#: Distinct labelled texts that are drawn for a language, and characters that it is learned from in all.
SAMPLE_TEXTS, SAMPLE_CHARS = 240, 60_000

#: Distinct words whose phrase counts a worker remembers.
MEMORY_WORDS = 500_000

UNDETERMINED = "und"

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the automaton that accepts every piece of ``text``; state 0 is the start."""
    steps: list[dict[str, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                clone = len(steps)
                steps.append(dict(steps[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = clone
                    p = link[p]
                link[q] = link[new] = clone
        last = new
    return steps


def phrases(word: str, steps: list[dict[str, int]]) -> int:
    """Number of longest matches that ``word`` falls into; a character that never occurs is a phrase of its own."""
    count, at, n = 0, 0, len(word)
    while at < n:
        state = steps[0].get(word[at])
        at += 1
        while state is not None and at < n:
            state = steps[state].get(word[at])
            at += state is not None
        count += 1
    return count


class PhraseCounts(dict):
    """Phrases of a word in each language, as one number with 40 bits a language, so that sums count whole texts."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        super().__init__()
        self.names = [name for name, _ in samples]
        self.automata = [suffix_automaton(" ".join(["", *_WORD.findall(text.lower()), ""])) for _, text in samples]

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMORY_WORDS:
            self.clear()
        framed = f" {word} "
        self[word] = total = sum(phrases(framed, a) << 40 * i for i, a in enumerate(self.automata))
        return total

    def name(self, text: str) -> tuple[str, float]:
        """The language of a text and how far it leads: 1 less its share of the runner-up's phrases."""
        words = _WORD.findall(text.lower())
        if not words or not self.names:
            return UNDETERMINED, 0.0
        total = sum(map(self.__getitem__, words))
        ranked = sorted((total >> 40 * i & (1 << 40) - 1, name) for i, name in enumerate(self.names))
        return ranked[0][1], 1 - ranked[0][0] / ranked[1][0] if len(ranked) > 1 else 1.0


@lru_cache(maxsize=1)
def counts_for(samples: tuple[tuple[str, str], ...]) -> PhraseCounts:
    """Phrase counts over labelled samples; a worker process keeps them from task to task."""
    return PhraseCounts(samples)


def sample_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", texts: int = SAMPLE_TEXTS,
                     chars: int = SAMPLE_CHARS) -> tuple[tuple[str, str], ...]:
    """Whole texts of up to ``chars`` characters a language in all, as (language, text) pairs.

    About ``texts`` distinct texts a language are drawn by hash from the whole table, and taken in order of hash. If all
    are longer than ``chars``, the shortest is taken. Rows without a label or text are left out.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna().withColumn(
        "hash", F.xxhash64("text"))
    drawn = F.pmod("hash", F.lit(1 << 32))
    distinct = labelled.select("lang", "hash").distinct().groupBy("lang").agg(F.count("*").alias("n"))
    share = {r.lang: min(1.0, texts / r.n) for r in distinct.collect()}
    if not share:
        return ()
    few = F.lit(False)
    for lang, part in share.items():
        few = few | ((F.col("lang") == lang) & (drawn < int(part * (1 << 32))))
    size = F.length("text")
    order = Window.partitionBy("lang").orderBy(F.greatest(size, F.lit(chars)), drawn, "hash")
    rows = (labelled.where(few).dropDuplicates(["lang", "hash"])
            .select("lang", "text", drawn.alias("order"), F.row_number().over(order).alias("i"),
                    F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("total"))
            .where((F.col("total") <= chars) | (F.col("i") == 1))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("order", "text")))["text"].alias("texts")).collect())
    return tuple(sorted((r.lang, " ".join(r.texts)) for r in rows))


def name_languages(docs: DataFrame, samples: tuple[tuple[str, str], ...], id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of every text; ``und`` and 0 if it is null or has no letter."""
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def make():
        counts = counts_for(shared.value)
        return lambda text: counts.name((text or b"").decode("utf-8", "replace"))

    return map_texts(docs, make, "lang_pred string, score double", id_col, text_col)


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_documents(spark, root)
    samples = sample_languages(docs.where(~_held_out(F.col("doc_id"))))
    return name_languages(docs, samples).select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "lang_pred",
                                                "score")
