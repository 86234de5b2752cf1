"""Repeated runs of lines against brute force."""

from __future__ import annotations

import random

from ledgerspark.llm import line_runs


def test_runs_whose_lines_also_stand_alone(spark):
    rng = random.Random(8)
    line = lambda n: " ".join(f"w{rng.randrange(4000)}" for _ in range(n))
    runs = [[line(30), line(30)] for _ in range(20)] + [[line(rng.randrange(1, 25)) for _ in range(9)] for _ in range(20)]
    quotes = [[line(5), rng.choice(run), line(5)] for run in runs for _ in range(2)]
    copies = [[line(5), *run[rng.randrange(2):], line(5)] for run in runs for _ in range(3)]
    texts = [*quotes, *copies]
    seen, want = set(), []
    for text in texts:
        gone = set()
        for a in range(len(text)):
            for b in range(a + 1, len(text) + 1):
                run = tuple(text[a:b])
                if len(" ".join(run).split()) >= 50:
                    if run in seen:
                        gone.update(range(a, b))
                    seen.add(run)
        want.append("\n".join(x for i, x in enumerate(text) if i not in gone))
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [r.text for r in line_runs.remove_repeated_lines(docs).orderBy("doc_id").collect()] == want
