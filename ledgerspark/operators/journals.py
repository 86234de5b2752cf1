"""Appending to the stock journal, the party journals and the audit log.

New rows are numbered after the highest existing id in ``(seq, line_no)``
order and get their stored running balance: stock starts from the product's
``current_stock``; a party's balance from the stored balance of its
highest-id journal row, or 0. Running sums use the skew-safe helper, so a
staple product or the walk-in customer never funnels into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.values import BALANCE, MONEY
from ..functions.windows import row_numbers, running_sums

MOVEMENT_COLUMNS = ("id", "product_id", "movement_type", "reference_type", "reference_id", "quantity_in",
                    "quantity_out", "balance_after", "remarks", "created_by", "created_at")
LEDGER_TAIL = ("entry_date", "reference_type", "reference_id", "debit", "credit", "balance", "remarks",
               "created_by", "created_at")


def number_after(new: DataFrame, existing: DataFrame, order: list[str], name: str = "id",
                 edges: list[int] | None = None) -> DataFrame:
    """Give ``new`` gapless ids after ``max(existing.id)`` in ``order`` (first column numeric)."""
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("_id_base"))
    numbered = row_numbers(new, [], [F.col(c) for c in order], "_k", F.col(order[0]), edges=edges)
    return (numbered.crossJoin(F.broadcast(top)).withColumn(name, F.col("_id_base") + F.col("_k"))
            .drop("_id_base", "_k"))


def append_movements(existing: DataFrame, products: DataFrame, new: DataFrame,
                     extra: tuple[str, ...] = (), edges: list[int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Number and balance new stock movements; return (movement rows, product stock after them).

    ``new`` has ``seq``, ``line_no``, ``product_id``, ``movement_type``,
    ``reference_type``, ``reference_id``, ``quantity_in``, ``quantity_out``,
    ``remarks``, ``created_by`` and ``created_at``. Movement rows keep its
    ``extra`` columns. Balances are wider than single amounts.
    """
    delta = F.coalesce("quantity_in", F.lit(0)) - F.coalesce("quantity_out", F.lit(0))
    run = running_sums(new, ["product_id"], [F.col("seq"), F.col("line_no")], {"_moved": delta}, F.col("seq"),
                       edges=edges)
    start = products.select(F.col("id").alias("product_id"), F.col("current_stock").alias("_start"))
    run = run.join(start, "product_id", "left") \
        .withColumn("balance_after", (F.coalesce("_start", F.lit(0)) + F.col("_moved")).cast(BALANCE))
    rows = number_after(run, existing, ["seq", "line_no"], edges=edges).select(*MOVEMENT_COLUMNS, *extra)
    stock = (run.groupBy("product_id")
             .agg(F.max_by("balance_after", F.struct("seq", "line_no")).alias("current_stock")))
    return rows, stock


def apply_stock(products: DataFrame, stock: DataFrame) -> DataFrame:
    """Products with ``current_stock`` replaced where a new balance exists."""
    s = stock.select(F.col("product_id").alias("_pid"), F.col("current_stock").alias("_new"))
    out = products.join(s, products["id"] == s["_pid"], "left")
    return out.withColumn("current_stock", F.coalesce(F.col("_new").try_cast(MONEY), "current_stock")).drop("_pid", "_new") \
        .select(*products.columns)


def append_ledger(existing: DataFrame, new: DataFrame, party: str, extra: tuple[str, ...] = (),
                  edges: list[int] | None = None) -> DataFrame:
    """Number and balance new journal rows of one side (``party`` is the party id column).

    ``new`` has ``seq``, ``line_no``, ``party``, the entry fields and ``debit``
    and ``credit``. The balance chains from the party's highest-id stored row.
    The result keeps the ``extra`` columns of ``new``.
    """
    base = existing.groupBy(party).agg(F.max_by("balance", "id").alias("_party_base"))
    delta = F.coalesce("debit", F.lit(0)) - F.coalesce("credit", F.lit(0))
    run = running_sums(new, [party], [F.col("seq"), F.col("line_no")], {"_moved": delta}, F.col("seq"), edges=edges)
    run = run.join(base, party, "left") \
        .withColumn("balance", (F.coalesce("_party_base", F.lit(0)) + F.col("_moved")).cast(BALANCE))
    return number_after(run, existing, ["seq", "line_no"], edges=edges).select("id", party, *LEDGER_TAIL, *extra)


def audit_rows(events: DataFrame, existing: DataFrame | None = None, edges: list[int] | None = None) -> DataFrame:
    """Audit log rows for accepted events, numbered in seq order.

    ``events`` has ``seq``, ``user_id``, ``action_type``, ``module_name``,
    ``record_id``, ``description``, ``metadata`` (a struct, written as JSON)
    and ``created_at``.
    """
    rows = events.withColumn("line_no", F.lit(0)).withColumn("metadata", F.to_json("metadata"))
    if existing is None:
        existing = rows.sparkSession.createDataFrame([], "id long")
    return number_after(rows, existing, ["seq", "line_no"], edges=edges).select(
        "id", "user_id", "action_type", "module_name", "record_id", "description", "metadata", "created_at")


def ledger_row(seq, party_col: str, party, entry_date, reference_type: str, reference_id, debit, credit, remarks,
               created_by, created_at, line_no=None) -> list:
    """Columns of one journal posting, for ``select``."""
    return [F.col("seq") if seq is None else seq, F.lit(0).alias("line_no") if line_no is None else line_no,
            party.alias(party_col), entry_date.alias("entry_date"),
            F.lit(reference_type).alias("reference_type"), reference_id.cast("long").alias("reference_id"),
            debit.cast(MONEY).alias("debit"), credit.cast(MONEY).alias("credit"), remarks.alias("remarks"),
            created_by.cast("long").alias("created_by"), created_at.alias("created_at")]

