"""Order-dependent admission: accept requests in ``seq`` order only while balances cover them.

The one-by-one rule is: take requests in ``seq`` order; a request is accepted
when every guarded resource it draws on (a product's stock, an invoice's
remaining due) still covers its demand after all *earlier accepted* requests;
a rejected request changes nothing, so it can free room for later ones. A
multi-line request ties several resources together, so neither a single
window nor a fold per resource reproduces this.

:func:`admit_in_order` computes the exact sequential result with set
operations. A resource whose opening balance covers all draws on it together can
never run short, so only rows of the other resources take part; a request
without such rows is accepted at once. The rest starts undecided. Each row of an undecided request
carries ``base``: the balance of its resource after all earlier requests that
are settled. A round adds up, for each row, what earlier requests of the working
set still do to the resource (a skew-safe running sum) and gets two bounds on
the balance the request will really see:

* ``lo`` = base + undecided negative deltas,
* ``hi`` = base + undecided positive deltas.

A request whose guarded lines are all covered by ``lo`` is accepted for
certain; one with a guarded line not covered even by ``hi`` is rejected for
certain. The earliest undecided request has no undecided predecessors, so
``lo == hi`` there and every round decides at least one request. What a round
settles is added to the ``base`` of later open rows in the next one and then
leaves the working set, so a round reads and writes only requests that were open
a round before. On contested products the bounds may settle only a few requests
a round, so from the second round on one task first takes a bounded number of the
earliest rows one by one: all before them is settled, so their balances are exact.
A working set of at most that number is settled so at once.
The number of rounds thus grows with the open rows at most, never with the length
of a chain of requests that wait for each other. Each round
is written to the session's shared checkpoint folder, so the lineage
stays short and a lost executor only repeats one round.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import BALANCE
from ..functions.windows import order_edges, running_sums
from ..session import checkpoint_dir, materialize
from ..sources.tables import union_all

ACCEPTED, REJECTED, UNDECIDED = "A", "R", "U"

#: Rows of the working set that one task settles one by one. Any value gives the same result.
LAST_ROWS = 100_000

log = logging.getLogger(__name__)


def admit_in_order(deltas: DataFrame, opening: DataFrame,
                   parents: DataFrame | None = None, edges: list[int] | None = None) -> DataFrame:
    """Decide every request of ``deltas`` exactly as one-by-one posting in ``seq`` order would.

    ``deltas``: ``seq`` (unique per request), ``resource`` (long), ``delta``
    (decimal; negative draws on the resource), ``guarded`` (bool: must the
    balance after this delta stay at or above 0?). Several rows per
    ``(seq, resource)`` are summed first, so a repeated product counts every
    line. A request may also appear with no rows; it is then not in the result.

    ``opening``: ``resource``, ``balance``; missing resources start at 0.

    ``parents`` (optional): ``seq``, ``parent_seq`` for requests that act on a
    document created by an earlier request of the same batch. Such a request
    stays undecided while its parent is, and is rejected when its parent is
    rejected, takes no part in the admission or is not earlier. Each round
    therefore decides at least the earliest open request.

    ``edges`` (optional): quantiles of ``seq``, if the caller has them.

    Returns one row per ``(seq, resource)``: ``seq``, ``resource``, ``delta``,
    ``guarded``, ``accepted``, and ``balance_before``: the exact balance the
    request saw (opening plus all earlier accepted deltas).
    """
    rows, verdicts = settle_in_order(deltas, opening, parents, edges)
    return balances_seen(rows, verdicts, opening, edges or order_edges(rows, F.col("seq")))


def settle_in_order(deltas: DataFrame, opening: DataFrame, parents: DataFrame | None = None,
                    edges: list[int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Decide as :func:`admit_in_order` does, without the balances that requests saw.

    Returns the summed rows of ``deltas`` and, for each ``seq`` in them, ``accepted``.
    """
    checkpoint_dir(deltas.sparkSession)
    zero = F.lit(0).cast(BALANCE)
    rows = deltas.groupBy("seq", "resource").agg(F.sum("delta").cast(BALANCE).alias("delta"), F.max("guarded").alias("guarded"))
    open_bal = opening.select("resource", F.col("balance").cast(BALANCE).alias("base"))
    rows = materialize(rows.join(open_bal, "resource", "left").withColumn("base", F.coalesce("base", zero)), "admission")
    work = materialize(_contested(rows, parents), "admission")
    settled = F.col("state") != UNDECIDED
    decided = [work.where(settled).select("seq", "state")]

    for round_no in count(1):
        size, still_open = work.agg(F.count(F.lit(1)), F.count(F.when(~settled, 1))).first()
        log.info("admission round %d: %d of %d rows undecided", round_no, still_open, size)
        if not still_open:
            break
        if size <= LAST_ROWS:
            decided.append(materialize(_one_by_one(work), "admission"))
            break
        # If all open rows fit one task, they do so after this round.
        if round_no > 1 and LAST_ROWS and still_open > LAST_ROWS:
            first = materialize(_one_by_one(_earliest(work, size)), "admission")
            decided.append(first)
            work = work.join(first.withColumnRenamed("state", "_now"), "seq", "left") \
                .withColumn("state", F.coalesce("_now", "state")).drop("_now")
        edges = edges or order_edges(rows, F.col("seq"))
        work = materialize(_one_round(work, parents is not None, edges), "admission")
        decided.append(work.where(settled).select("seq", "state"))

    rejected = union_all(decided).where(F.col("state") == REJECTED).select("seq", F.lit(False).alias("accepted")).distinct()
    verdicts = rows.select("seq").distinct().join(rejected, "seq", "left").withColumn("accepted", F.coalesce("accepted", F.lit(True)))
    return rows.select("seq", "resource", "delta", "guarded"), materialize(verdicts, "admission")


def _contested(rows: DataFrame, parents: DataFrame | None) -> DataFrame:
    """The first working set: all rows of resources that can run short, and of requests that wait or are waited for.

    A resource that covers all draws on it together covers each of them, whatever else is accepted. A request
    that has no row here is accepted.
    """
    low = F.min("base") + F.sum(F.least("delta", F.lit(0).cast(BALANCE)))
    short = rows.groupBy("resource").agg(low.alias("_low")).where(F.col("_low") < 0).select("resource", F.lit(True).alias("_short"))
    work = rows.join(short, "resource", "left").withColumn("_short", F.coalesce("_short", F.lit(False)))
    if parents is None:
        work = work.where("_short").withColumns({"waits_for": F.lit(None).cast("long"), "_lost": F.lit(False)})
    else:
        known = rows.select(F.col("seq").alias("parent_seq"), F.lit(True).alias("_takes_part")).distinct()
        parents = parents.select("seq", "parent_seq").distinct().join(known, "parent_seq", "left").select(
            "seq", F.col("parent_seq").alias("waits_for"),
            (F.col("_takes_part").isNull() | (F.col("parent_seq") >= F.col("seq"))).alias("_lost"))
        awaited = parents.select(F.col("waits_for").alias("seq"), F.lit(True).alias("_awaited")).distinct()
        work = work.join(parents, "seq", "left").join(awaited, "seq", "left").where(
            F.col("_short") | F.col("waits_for").isNotNull() | F.col("_awaited").isNotNull())
    free = ~F.max(F.col("guarded") & F.col("_short")).over(Window.partitionBy("seq"))
    state = (F.when(F.col("_lost"), F.lit(REJECTED)).when(F.col("waits_for").isNotNull() | ~free, F.lit(UNDECIDED))
             .otherwise(F.lit(ACCEPTED)))
    return work.select("seq", "resource", "delta", "guarded", "base", "waits_for", state.alias("state"))


def _one_round(work: DataFrame, with_parents: bool, edges: list[int]) -> DataFrame:
    """The rows that are undecided in ``work``, with all of its accepted deltas in ``base`` and a new state."""
    st, d, zero = F.col("state"), F.col("delta"), F.lit(0).cast(BALANCE)
    if with_parents:
        # Only parents settled a round ago are news to their children.
        news = work.where(st != UNDECIDED).select(F.col("seq").alias("waits_for"), st.alias("_parent")).distinct()
        work = work.join(news, "waits_for", "left").withColumns({
            "waits_for": F.when(F.col("_parent").isNull(), F.col("waits_for")),
            "_orphan": (st == UNDECIDED) & F.coalesce(F.col("_parent") == REJECTED, F.lit(False))}).drop("_parent")
    else:
        work = work.withColumn("_orphan", F.lit(False))
    undecided = (st == UNDECIDED) & ~F.col("_orphan")
    values = {"acc": F.when(st == ACCEPTED, d).otherwise(zero),
              "uneg": F.when(undecided & (d < 0), d).otherwise(zero),
              "upos": F.when(undecided & (d > 0), d).otherwise(zero)}
    run = running_sums(work, ["resource"], [F.col("seq")], values, F.col("seq"), inclusive=False,
                       edges=edges).where(st == UNDECIDED)
    run = run.withColumn("base", (F.col("base") + F.col("acc")).cast(BALANCE))
    request = Window.partitionBy("seq")
    covered = F.min(~F.col("guarded") | (F.col("base") + F.col("uneg") + d >= 0)).over(request)
    short = F.max(F.col("guarded") & (F.col("base") + F.col("upos") + d < 0)).over(request)
    state = (F.when(F.col("_orphan") | short, F.lit(REJECTED))
             .when(covered & F.col("waits_for").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(UNDECIDED)))
    return run.select("seq", "resource", "delta", "guarded", "base", "waits_for", state.alias("state"))


def _earliest(work: DataFrame, rows: int) -> DataFrame:
    """About the first ``LAST_ROWS`` of the ``rows`` rows of ``work`` in ``seq`` order, with all rows of their requests."""
    share = LAST_ROWS / rows
    last = work.agg(F.percentile_approx("seq", share, int(10 / share) + 1000)).first()[0]
    return work.where(F.col("seq") <= last)


def _one_by_one(work: DataFrame) -> DataFrame:
    """Settle the undecided requests of a small ``work``, with nothing open before it, in ``seq`` order: ``seq`` and ``state``."""
    line = F.struct("resource", "delta", "guarded", "base")
    requests = work.groupBy("seq").agg(F.first("state").alias("state"), F.first("waits_for").alias("waits_for"),
                                       F.collect_list(line).alias("lines"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moved, states = defaultdict(Decimal), {}
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                seq, state = r["seq"], r["state"]
                if state == UNDECIDED:
                    fits = r["waits_for"] is None or states.get(r["waits_for"]) == ACCEPTED
                    fits = fits and all(not x["guarded"] or x["base"] + moved[x["resource"]] + x["delta"] >= 0 for x in r["lines"])
                    state = ACCEPTED if fits else REJECTED
                    out.append((seq, state))
                states[seq] = state
                if state == ACCEPTED:
                    for x in r["lines"]:
                        moved[x["resource"]] += x["delta"]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.string())],
                                             names=["seq", "state"])

    return requests.coalesce(1).sortWithinPartitions("seq").mapInArrow(run, "seq long, state string")


def balances_seen(rows: DataFrame, verdicts: DataFrame, opening: DataFrame, edges: list[int]) -> DataFrame:
    """Add ``accepted`` and the exact ``balance_before`` each request saw to all ``rows`` of some resources."""
    zero = F.lit(0).cast(BALANCE)
    run = running_sums(rows.join(verdicts, "seq"), ["resource"], [F.col("seq")],
                       {"_acc": F.when(F.col("accepted"), F.col("delta")).otherwise(zero)}, F.col("seq"),
                       inclusive=False, edges=edges)
    open_bal = opening.select("resource", F.col("balance").cast(BALANCE).alias("_open"))
    return (run.join(open_bal, "resource", "left")
            .withColumn("balance_before", (F.coalesce("_open", zero) + F.col("_acc")).cast(BALANCE))
            .drop("_open", "_acc"))
