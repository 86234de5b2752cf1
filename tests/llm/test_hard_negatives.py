"""Hard negatives against a search over all rows, with copies, near copies, ties and unusable rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import hard_negatives
from ledgerspark.llm.hard_negatives import mine_hard_negatives

SCHEMA = "label int, other string, vec_id long, embedding array<float>"


def made_up_rows() -> list[tuple]:
    rng = random.Random(5)
    centres = [[rng.gauss(0, 0.4) for _ in range(6)] for _ in range(12)]
    rows = []
    for i in range(700):
        spread = rng.choice((0, 0.01, 0.01, 0.3))
        rows.append((rng.randrange(3), "x", i, [round(x + rng.gauss(0, spread), 3) for x in rng.choice(centres)]))
    rows += [(None, "x", 1000, [1.0] * 6), (1, "x", 1010, None), (1, "x", 1020, [1.0, None]), (1, "x", 1030, [math.inf]),
             (1, "x", 1040, [math.nan] * 6), (1, None, 1050, [0.5, 0.5]), (2, "x", 1060, []), (9, "x", 1070, [0.1] * 6),
             (0, "x", 1080, [1e30] * 6), (0, "x", None, [0.1] * 6)]
    return rows


def expected(rows: list[tuple], scale: int) -> list[tuple]:
    rows = [(i, label, [math.floor(scale * x) for x in v]) for label, _, i, v in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in v)]
    out = []
    for a, label, vector in rows:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows)
        for minus, positive, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -minus <= 100 * -s[0] <= 90 * -minus][:10]
            out += [(a, positive, rank, s[1], -minus, -s[0]) for rank, s in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale, chunk", [(256, 1 << 24), (65536, 2000)])
def test_matches_all_pairs(spark, monkeypatch, scale, chunk):
    monkeypatch.setattr(hard_negatives, "CHUNK_BYTES", chunk)
    rows = made_up_rows()
    table = spark.createDataFrame(rows, SCHEMA)
    # The expected scores start from the stored single-precision components.
    rows = [tuple(r) for r in table.collect()]
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, scale=scale)
    assert sorted(map(tuple, got.collect())) == expected(rows, scale)


def test_empty_and_repeated(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(table, F.lit(True)).collect() == []
    rows = [(1, "a", 0, [1.0]), (1, "b", 0, [1.0]), (1, "a", 1, [1.0]), (1, "a", 1, [1.0]), (2, "a", 2, [0.5]),
            (2, "a", 2, [0.5])]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert [tuple(r)[:4] for r in got.orderBy("rank").collect()] == [(0, 1, 1, 2), (0, 1, 2, 2)]


def test_near_anchors_are_bounded():
    """Anchors close to each other must not all be scored in full."""
    import numpy as np
    rng = np.random.default_rng(1)
    vectors = np.floor(100 * rng.normal(size=(3, 8))).repeat(20, axis=0) + rng.integers(0, 2, (60, 8))
    tree = hard_negatives.AnchorTree(np.arange(60), np.zeros(60), vectors)
    assert len(tree.full) <= 3
    rows = np.floor(100 * rng.normal(size=(500, 8)))
    low, high = np.full(60, 2e4), np.full(60, 3e4)
    score, exact = tree.scores(rows, low, high), vectors @ rows.T
    assert np.isnan(score).mean() > 0.5
    assert ((score == exact) | np.isnan(score) & ((exact < 2e4) | (exact > 3e4))).all()
