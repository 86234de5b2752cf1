"""Reconcile the party ledgers and the stock journal with the documents they record.

Each document calls for certain journal entries. Expected and stored entries go
into one tagged table that is grouped once by what they refer to, so no side is
joined with the other, and partial sums are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.values import BALANCE, MONEY
from ..sources.tables import Tables, union_all
from .sides import LIVE_EXCLUDED_STATUS, PURCHASES, SALES

#: Ledger entries that are debits; all others are credits.
DEBITS = ("SALE_INVOICE", "PURCHASE_BILL")


def _cancelled() -> F.Column:
    return F.col("status") == F.lit(LIVE_EXCLUDED_STATUS)


def reconcile_ledgers(t: Tables) -> DataFrame:
    """One row per ledger entry that is expected or stored, with its ``status``.

    Every invoice or bill expects an entry of its total, and a cancelled one a
    second entry that takes it back; returns and payments expect one each. The status is the
    first that applies: ``missing``, ``orphan`` (nothing calls for the entry),
    ``repeated``, ``other_party`` (the document names none or another one),
    ``amount`` or ``matched``.
    """
    rows = []
    for ledger, side, journal, document, payment in (
            ("customer", SALES, t.customer_ledger, ("SALE_INVOICE", "SALES_INVOICE_CANCEL"), "CUSTOMER_PAYMENT"),
            ("supplier", PURCHASES, t.supplier_ledger, ("PURCHASE_BILL", "PURCHASE_BILL_CANCEL"), "SUPPLIER_PAYMENT")):
        docs = side.documents(t)
        due = [(docs, document[0], "total_amount"), (docs.where(_cancelled()), document[1], "total_amount"),
               (t.payments.where(F.col("payment_type") == F.lit(side.payment_type)), payment, "amount")]
        if side is SALES:
            due.append((t.sales_returns, "SALES_RETURN", "total_amount"))
        for df, kind, amount in due:
            rows.append(df.select(F.lit(ledger).alias("ledger"), F.lit(kind).alias("reference_type"),
                                  F.col("id").alias("reference_id"), F.lit(True).alias("due"),
                                  F.col(side.party_id).alias("party"), F.col(amount).alias("amount")))
        rows.append(journal.select(
            F.lit(ledger).alias("ledger"), "reference_type", "reference_id", F.lit(False).alias("due"),
            F.col(side.party_id).alias("party"),
            F.when(F.col("reference_type").isin(*DEBITS), F.col("debit")).otherwise(F.col("credit")).alias("amount")))
    due, party = F.col("due"), F.col("party")
    found = union_all(rows).groupBy("ledger", "reference_type", "reference_id").agg(
        F.max(F.when(due, F.col("amount"))).cast(MONEY).alias("expected_amount"),
        F.sum(F.when(~due, F.col("amount"))).cast(BALANCE).alias("posted_amount"),
        F.count(F.when(due, 1)).alias("_due"), F.count(F.when(~due, 1)).alias("_stored"),
        F.max(F.when(due, party)).alias("_party"), F.min(F.when(~due, party)).alias("_stored_party"))
    status = (F.when(F.col("_stored") == 0, F.lit("missing")).when(F.col("_due") == 0, F.lit("orphan"))
              .when(F.col("_stored") > 1, F.lit("repeated"))
              .when(~F.coalesce(F.col("_party") == F.col("_stored_party"), F.lit(False)), F.lit("other_party"))
              .when(~F.col("expected_amount").eqNullSafe(F.col("posted_amount")), F.lit("amount")).otherwise(F.lit("matched")))
    return found.select("ledger", "reference_type", "reference_id", "expected_amount", "posted_amount", status.alias("status"))


def reconcile_stock(t: Tables) -> DataFrame:
    """One row per document and product whose movement is expected or stored, with its ``status``.

    Quantities are stock in minus stock out. Lines of one product add up. Opening stock counts as a document
    of its product; manual adjustments have none and are left out. The status is
    ``missing``, ``orphan`` (no line calls for the movement), ``quantity`` or ``matched``.
    """
    items = t.sales_returns.select("id", F.explode("items").alias("i")).select("id", "i.product_id", "i.quantity").dropna()

    def cancelled(lines: DataFrame, docs: DataFrame, key: str) -> DataFrame:
        return lines.join(docs.where(_cancelled()).select(F.col("id").alias(key)), key, "left_semi")

    rows = []
    for lines, kind, key, quantity in (
            (t.sales_invoice_items, "SALE_INVOICE", "invoice_id", -F.col("quantity")),
            (cancelled(t.sales_invoice_items, t.sales_invoices, "invoice_id"), "SALES_INVOICE_CANCEL", "invoice_id",
             F.col("quantity")),
            (t.purchase_bill_items, "PURCHASE_BILL", "bill_id", F.col("quantity")),
            (cancelled(t.purchase_bill_items, t.purchase_bills, "bill_id"), "PURCHASE_BILL_CANCEL", "bill_id",
             -F.col("quantity")),
            (items, "SALES_RETURN", "id", F.col("quantity")),
            (t.products.where(F.col("opening_stock") > 0).withColumn("product_id", F.col("id")), "OPENING_STOCK", "id",
             F.col("opening_stock"))):
        rows.append(lines.select(F.lit(kind).alias("reference_type"), F.col(key).alias("reference_id"), "product_id",
                                 quantity.cast(BALANCE).alias("expected"), F.lit(None).cast(BALANCE).alias("moved")))
    rows.append(t.stock_movements.where(F.col("reference_type") != F.lit("STOCK_ADJUSTMENT")).select(
        "reference_type", "reference_id", "product_id", F.lit(None).cast(BALANCE).alias("expected"),
        (F.col("quantity_in") - F.col("quantity_out")).cast(BALANCE).alias("moved")))
    found = union_all(rows).groupBy("reference_type", "reference_id", "product_id").agg(
        F.sum("expected").cast(BALANCE).alias("expected_quantity"), F.sum("moved").cast(BALANCE).alias("moved_quantity"))
    return found.withColumn("status", F.when(F.col("moved_quantity").isNull(), F.lit("missing"))
                            .when(F.col("expected_quantity").isNull(), F.lit("orphan"))
                            .when(F.col("expected_quantity") != F.col("moved_quantity"), F.lit("quantity"))
                            .otherwise(F.lit("matched")))
