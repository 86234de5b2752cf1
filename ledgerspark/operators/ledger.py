"""Party journals: balances, period openings, statements and roll-forwards.

Balances are stored in posting (id) order but read in statement order
``(entry_date, id)``; with back-dated entries the two differ, so reports take
the stored balance of the latest entry by ``(entry_date, id)`` and never
recompute it. "Latest" is a ``max_by`` aggregate, which combines map-side and
so stays cheap for a very busy party.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.values import BALANCE, MONEY
from ..functions.windows import row_numbers
from ..sources.tables import Tables
from .sides import Side


def _journal(t: Tables, side: Side) -> DataFrame:
    return t.customer_ledger if side.name == "sales" else t.supplier_ledger


def _order_key() -> F.Column:
    return F.struct(F.col("entry_date"), F.col("id"))


def party_balances(t: Tables, side: Side) -> DataFrame:
    """Every party with the stored balance of its latest entry, else its opening balance, else 0."""
    latest = (_journal(t, side).groupBy(side.party_id)
              .agg(F.max_by("balance", _order_key()).alias("_latest")))
    parties = side.parties(t).select(F.col("id").alias(side.party_id), side.party_code, side.party_name,
                                     "opening_balance")
    return parties.join(latest, side.party_id, "left").select(
        side.party_id, side.party_code, side.party_name,
        F.coalesce("_latest", "opening_balance", F.lit(0).cast(MONEY)).cast(MONEY).alias("current_balance"))


def period_opening_balance(t: Tables, side: Side, from_date: dt.date) -> DataFrame:
    """Balance carried into a period: stored balance of the last entry dated before ``from_date``."""
    before = (_journal(t, side).filter(F.col("entry_date") < F.lit(from_date))
              .groupBy(side.party_id).agg(F.max_by("balance", _order_key()).alias("_open")))
    parties = side.parties(t).select(F.col("id").alias(side.party_id), "opening_balance")
    return parties.join(before, side.party_id, "left").select(
        side.party_id, F.coalesce("_open", "opening_balance", F.lit(0).cast(MONEY)).cast(MONEY)
        .alias("opening_balance"))


def statement_summary(t: Tables, side: Side, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Per party: opening balance, period debit and credit, entry count and closing balance.

    One pass over the journal up to ``to_date`` computes both the opening
    (entries before the period) and the period figures.
    """
    j = _journal(t, side).filter(F.col("entry_date") <= F.lit(to_date))
    before = F.col("entry_date") < F.lit(from_date)
    inside = ~before
    per = j.groupBy(side.party_id).agg(
        F.max_by(F.when(before, F.col("balance")), F.when(before, _order_key())).alias("_open"),
        F.max_by(F.when(inside, F.col("balance")), F.when(inside, _order_key())).alias("_close"),
        F.sum(F.when(inside, F.coalesce("debit", F.lit(0)))).alias("_debit"),
        F.sum(F.when(inside, F.coalesce("credit", F.lit(0)))).alias("_credit"),
        F.count(F.when(inside, F.lit(1))).alias("_n"))
    parties = side.parties(t).select(F.col("id").alias(side.party_id), "opening_balance")
    out = parties.join(per, side.party_id, "left")
    opening = F.coalesce("_open", "opening_balance", F.lit(0).cast(MONEY)).cast(MONEY)
    return out.select(
        side.party_id, opening.alias("opening_balance"),
        F.coalesce("_debit", F.lit(0)).cast(BALANCE).alias("total_debit"),
        F.coalesce("_credit", F.lit(0)).cast(BALANCE).alias("total_credit"),
        F.when(F.coalesce("_n", F.lit(0)) > 0, F.col("_close")).otherwise(opening).cast(MONEY)
        .alias("closing_balance"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("entry_count"))


def statement_lines(t: Tables, side: Side, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Journal entries in the period in statement order, numbered per party, with the party name."""
    j = _journal(t, side).filter((F.col("entry_date") >= F.lit(from_date)) & (F.col("entry_date") <= F.lit(to_date)))
    parties = side.parties(t).select(F.col("id").alias(side.party_id), side.party_name)
    j = j.join(parties, side.party_id, "left")
    j = row_numbers(j, [side.party_id], [F.col("entry_date"), F.col("id")], "line_no", F.unix_date("entry_date"))
    return j.select("id", side.party_id, side.party_name, "line_no", "entry_date", "reference_type",
                    "reference_id", "debit", "credit", "balance", "remarks")


def rollforward(t: Tables, side: Side) -> DataFrame:
    """Per party and month: debits, credits, entry count and the closing stored balance."""
    return (_journal(t, side)
            .groupBy(side.party_id, F.trunc("entry_date", "month").alias("month_start"))
            .agg(F.coalesce(F.sum(F.coalesce("debit", F.lit(0))), F.lit(0)).cast(BALANCE).alias("debit"),
                 F.coalesce(F.sum(F.coalesce("credit", F.lit(0))), F.lit(0)).cast(BALANCE).alias("credit"),
                 F.count(F.lit(1)).alias("entry_count"),
                 F.max_by("balance", _order_key()).cast(MONEY).alias("closing_balance")))


def derived_supplier_journal(t: Tables) -> DataFrame:
    """Rebuild the supplier journal from bills and supplier payments when no journal is stored.

    Each bill debits its total and credits the money paid at creation (its paid
    amount less later payment allocations); a cancelled bill credits its total
    when it was cancelled (its last update); each supplier payment credits its
    amount. Rows are numbered and balanced in posting order (bookkeeping time,
    then kind, then id), as the posting jobs would have written them.
    """
    from .journals import append_ledger
    from .reports import receipt_allocations

    bills = t.purchase_bills
    allocated = (receipt_allocations(t, "SUPPLIER_PAYMENT").groupBy(F.col("document_id").alias("id"))
                 .agg(F.sum("allocated_amount").alias("_alloc")))
    b = bills.join(allocated, "id", "left")
    creation = b.select(F.col("created_at").alias("_at"), F.lit(0).alias("_kind"), "id", "supplier_id",
                        F.col("bill_date").alias("entry_date"), F.lit("PURCHASE_BILL").alias("reference_type"),
                        F.col("id").alias("reference_id"), F.col("total_amount").alias("debit"),
                        (F.col("paid_amount") - F.coalesce("_alloc", F.lit(0))).try_cast(MONEY).alias("credit"),
                        F.concat(F.lit("Purchase bill "), F.col("bill_no")).alias("remarks"), "created_by")
    cancels = bills.filter(F.col("status") == F.lit("CANCELLED")).select(
        F.coalesce("updated_at", "created_at").alias("_at"), F.lit(2).alias("_kind"), "id", "supplier_id",
        F.to_date(F.coalesce("updated_at", "created_at")).alias("entry_date"),
        F.lit("PURCHASE_BILL_CANCEL").alias("reference_type"), F.col("id").alias("reference_id"),
        F.lit(0).cast(MONEY).alias("debit"), F.col("total_amount").alias("credit"),
        F.concat(F.lit("Cancelled purchase bill "), F.col("bill_no")).alias("remarks"), "created_by")
    pays = t.payments.filter(F.col("payment_type") == F.lit("SUPPLIER_PAYMENT")).select(
        F.col("created_at").alias("_at"), F.lit(1).alias("_kind"), "id", "supplier_id",
        F.col("payment_date").alias("entry_date"), F.lit("SUPPLIER_PAYMENT").alias("reference_type"),
        F.col("id").alias("reference_id"), F.lit(0).cast(MONEY).alias("debit"), F.col("amount").alias("credit"),
        F.coalesce("remarks", F.lit("Payment made to supplier")).alias("remarks"), "created_by")
    rows = creation.unionByName(cancels).unionByName(pays)
    rows = rows.withColumn("seq", F.unix_micros(F.col("_at").cast("timestamp"))) \
        .withColumn("line_no", F.col("_kind") * F.lit(1 << 40) + F.col("id")) \
        .withColumn("created_at", F.col("_at"))
    empty = t.spark.createDataFrame([], "id long, supplier_id long, balance decimal(12,2)")
    return append_ledger(empty, rows, "supplier_id")


def supplier_balances(t: Tables, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Every supplier's current balance and its statement figures for the period."""
    from .sides import PURCHASES

    journal = t.supplier_ledger
    t2 = t.replace(supplier_ledger=derived_supplier_journal(t)) if journal.isEmpty() else t
    bal = party_balances(t2, PURCHASES)
    stmt = statement_summary(t2, PURCHASES, from_date, to_date)
    return bal.join(stmt, "supplier_id")
