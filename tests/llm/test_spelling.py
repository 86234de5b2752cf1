"""Spelling variants against a search over all pairs of words."""

import random
from collections import Counter

from ledgerspark.llm.spelling import letter_runs, spelling_variants


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(occurrences: list[str], min_length: int, min_count: int, ratio: int) -> list[tuple]:
    n = {w: k for w, k in Counter(occurrences).items() if len(w) >= min_length and k >= min_count}
    others = {w: sorted((-n[x], x) for x in n if near(w, x)) for w in n}
    form = {w: o[0][1] if o and -o[0][0] >= ratio * n[w] else None for w, o in others.items()}
    rows = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n[w], len(others[w]), form[w] and n[form[w]]))
    return sorted(rows)


def test_matches_all_pairs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abé😀") for _ in range(rng.randint(1, 6))) for _ in range(250)]
    occurrences = [w for w in words for _ in range(int(10 ** rng.uniform(0, 3.3)))] + ["aaaa", "aaa", "aaaaa"] * 2
    table = spark.createDataFrame([(w, 1) for w in occurrences] + [(None, 1)], "word string, n int")
    for length, count, ratio in ((1, 1, 2), (3, 2, 10)):
        got = sorted(map(tuple, spelling_variants(table, length, count, ratio).collect()))
        want = expected(occurrences, length, count, ratio)
        assert got == want
        assert any(r[2] != (r[1] or r[0]) for r in want), "no chain of forms to follow"


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Ärger, ÄRGER über×2 A-b"), (2, None), (3, ""), (None, "Zz " * 50_000)],
                                 "doc_id long, text string")
    runs = letter_runs(docs)
    assert [r["word"] for r in runs.where("doc_id = 1").collect()] == ["Ärger", "Ärger", "über×", "a", "b"]
    assert runs.where("doc_id is null").count() == 50_000
    assert runs.where("doc_id in (2, 3)").count() == 0
    assert spelling_variants(runs.where("false")).collect() == []
