"""Admission in seq order against requests taken one by one."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerspark.operators import admission


def one_by_one(requests, opening, parents):
    balance, accepted, seen = defaultdict(int, opening), {}, {}
    for seq in sorted(requests):
        lines = defaultdict(lambda: [0, False])
        for resource, delta, guarded in requests[seq]:
            lines[resource][0] += delta
            lines[resource][1] |= guarded
        seen |= {(seq, r): balance[r] for r in lines}
        accepted[seq] = (seq not in parents or accepted.get(parents[seq], False)) and all(
            not guarded or balance[r] + delta >= 0 for r, (delta, guarded) in lines.items())
        if accepted[seq]:
            for r, (delta, _) in lines.items():
                balance[r] += delta
    return {k: (accepted[k[0]], before) for k, before in seen.items()}


@pytest.mark.parametrize("last_rows, with_parents", [(0, True), (20_000, False), (9, True)])
def test_equals_one_by_one(spark, monkeypatch, last_rows, with_parents):
    monkeypatch.setattr(admission, "LAST_ROWS", last_rows)
    rng = random.Random(last_rows + with_parents)
    requests = {seq * 3: [(rng.choice([1, 1, 2, 3, 4]), rng.choice([-4, -3, -2, -1, 3]), rng.random() < 0.9)
                          for _ in range(rng.randint(1, 3))] for seq in range(40)}
    opening = {1: 12, 2: 5, 3: 0}
    parents = {seq: rng.choice([seq - 3, seq - 9, seq - 1, seq, seq + 3]) for seq in rng.sample(sorted(requests), 14)
               } if with_parents else {}
    deltas = spark.createDataFrame([(s, r, Decimal(d), g) for s, lines in requests.items() for r, d, g in lines],
                                   "seq long, resource long, delta decimal(12,2), guarded boolean")
    start = spark.createDataFrame([(r, Decimal(b)) for r, b in opening.items()], "resource long, balance decimal(12,2)")
    links = spark.createDataFrame(list(parents.items()), "seq long, parent_seq long") if with_parents else None
    got = {(r["seq"], r["resource"]): (r["accepted"], r["balance_before"])
           for r in admission.admit_in_order(deltas, start, links).collect()}
    want = one_by_one(requests, opening, parents)
    assert got == want and {a for a, _ in want.values()} == {True, False}


def test_rounds_do_not_follow_a_chain_of_requests(spark, monkeypatch):
    """Each request takes what only the one before it brings, so the bounds settle one request a round."""
    written = []
    monkeypatch.setattr(admission, "LAST_ROWS", 60)
    monkeypatch.setattr(admission, "materialize", lambda df, label, keep=admission.materialize: written.append(label) or keep(df, label))
    deltas = spark.createDataFrame([row for s in range(120) for row in ((s, s, Decimal(-1), True), (s, s + 1, Decimal(1), False))],
                                   "seq long, resource long, delta decimal(12,2), guarded boolean")
    start = spark.createDataFrame([(0, Decimal(1))], "resource long, balance decimal(12,2)")
    got = admission.admit_in_order(deltas, start).collect()
    assert len(got) == 240 and all(r["accepted"] for r in got)
    assert len(written) < 15


def test_no_rounds_for_what_cannot_run_short(spark, monkeypatch):
    """One product is short and the other covers all its draws, so only the two requests on the short one are open."""
    monkeypatch.setattr(admission, "LAST_ROWS", 4)
    monkeypatch.setattr(admission, "_one_round", lambda *_: pytest.fail("a round on rows that cannot run short"))
    deltas = spark.createDataFrame([(s, 1, Decimal(-1), True) for s in range(40)] + [(s, 2, Decimal(-1), True) for s in (7, 9)],
                                   "seq long, resource long, delta decimal(12,2), guarded boolean")
    start = spark.createDataFrame([(1, Decimal(40)), (2, Decimal(1))], "resource long, balance decimal(12,2)")
    got = {(r["seq"], r["resource"]): (r["accepted"], r["balance_before"])
           for r in admission.admit_in_order(deltas, start).collect()}
    assert [k for k, (accepted, _) in got.items() if not accepted and k[1] == 2] == [(9, 2)]
    assert got[8, 1] == (True, 32) and got[9, 1] == (False, 31) and got[39, 1] == (True, 2)
