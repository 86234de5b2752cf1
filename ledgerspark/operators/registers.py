"""Registers, detail views, open items and recent activity.

Numbered listings (line numbers, item numbers, register numbers) use the
skew-safe numbering in :mod:`ledgerspark.functions.windows`, so a very busy
customer or product never lands on a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.windows import row_numbers
from ..sources.tables import Tables
from .sides import PURCHASES, SALES, Side, is_live


def document_register(t: Tables, side: Side) -> DataFrame:
    """Every document of ``side`` whose party exists, with the party name; cancelled ones included."""
    parties = side.parties(t).select(F.col("id").alias(side.party_id), side.party_name)
    cols = ["id", side.doc_no, side.party_id, side.party_name, side.doc_date, "subtotal", "tax_amount",
            "discount_amount", "total_amount", "paid_amount", "due_amount", "status", "notes", "created_at"]
    if side is SALES:
        cols.append("invoice_type")
    return side.documents(t).join(parties, side.party_id, "inner").select(*cols)


def invoice_detail(t: Tables) -> DataFrame:
    """Printable invoice lines: header, customer contact fields, product code and title, in line order."""
    inv = t.sales_invoices.select(F.col("id").alias("invoice_id"), "invoice_no", "invoice_date", "invoice_type",
                                  "status", "total_amount", "customer_id")
    cust = t.customers.select(F.col("id").alias("customer_id"), "customer_name", "customer_code", "phone", "address")
    prods = t.products.select(F.col("id").alias("product_id"), "product_code", "title")
    lines = t.sales_invoice_items.select(F.col("id").alias("line_id"), "invoice_id", "product_id", "quantity",
                                         "unit_price", "tax_percent", "tax_amount", "line_total")
    lines = lines.join(inv, "invoice_id").join(cust, "customer_id").join(prods, "product_id", "left")
    lines = row_numbers(lines, ["invoice_id"], [F.col("line_id")], "line_no", F.col("line_id"))
    return lines.select("invoice_id", "invoice_no", "invoice_date", "invoice_type", "status", "total_amount",
                        "customer_name", "customer_code", "phone", "address", "line_no", "line_id", "product_code",
                        "title", "quantity", "unit_price", "tax_percent", "tax_amount", "line_total")


def bill_detail(t: Tables) -> DataFrame:
    """Printable bill lines: header, supplier contact fields, product code and title, cost and tax, in line order."""
    bills = t.purchase_bills.select(F.col("id").alias("bill_id"), "bill_no", "bill_date", "status", "total_amount",
                                    "supplier_id")
    sup = t.suppliers.select(F.col("id").alias("supplier_id"), "supplier_name", "supplier_code", "phone", "address")
    prods = t.products.select(F.col("id").alias("product_id"), "product_code", "title")
    lines = t.purchase_bill_items.select(F.col("id").alias("line_id"), "bill_id", "product_id", "quantity", "unit_cost",
                                         "tax_percent", "tax_amount", "line_total")
    lines = row_numbers(lines, ["bill_id"], [F.col("line_id")], "line_no", F.col("line_id"))
    lines = lines.join(bills, "bill_id").join(sup, "supplier_id").join(prods, "product_id", "left")
    return lines.select("bill_id", "bill_no", "bill_date", "status", "total_amount", "supplier_name", "supplier_code",
                        "phone", "address", "line_no", "line_id", "product_code", "title", "quantity", "unit_cost",
                        "tax_percent", "tax_amount", "line_total")


def expense_register(t: Tables) -> DataFrame:
    """Every expense numbered newest first by date, then id."""
    e = t.expenses
    numbered = row_numbers(e, [], [F.col("expense_date").desc(), F.col("id").desc()], "register_no",
                           -F.unix_date("expense_date"))
    return numbered.select("register_no", "id", "category", "description", "amount", "expense_date",
                           "payment_method", "reference_no", "notes", "created_by")


def payment_register(t: Tables) -> DataFrame:
    """Every payment of both directions with customer and supplier names where they resolve."""
    cust = t.customers.select(F.col("id").alias("customer_id"), "customer_name")
    sup = t.suppliers.select(F.col("id").alias("supplier_id"), "supplier_name")
    p = t.payments.join(cust, "customer_id", "left").join(sup, "supplier_id", "left")
    return p.select("id", "payment_type", "reference_type", "customer_id", "customer_name", "supplier_id",
                    "supplier_name", "amount", "payment_method", "payment_date", "reference_no", "remarks",
                    F.coalesce(F.size("allocations"), F.lit(0)).cast("int").alias("allocation_count"))


def invoice_payment_history(t: Tables) -> DataFrame:
    """Every receipt allocation with the payment's date, method, reference and remarks."""
    from .reports import receipt_allocations
    return receipt_allocations(t).select("payment_id", "alloc_no", F.col("document_id").alias("invoice_id"),
                                         "allocated_amount", "allocated_at", "payment_date", "payment_method",
                                         "reference_no", "remarks")


def stock_movement_register(t: Tables) -> DataFrame:
    """Every movement of a known product with its code and title."""
    prods = t.products.select(F.col("id").alias("product_id"), "product_code", "title")
    return t.stock_movements.join(prods, "product_id").select(
        "id", "product_id", "product_code", "title", "movement_type", "reference_type", "reference_id",
        "quantity_in", "quantity_out", "balance_after", "remarks", "created_by", "created_at")


def product_stock_card(t: Tables) -> DataFrame:
    """Each product with its movements numbered newest first; products without movements kept once."""
    mv = t.stock_movements.select("product_id", F.col("id").alias("movement_id"), "movement_type",
                                  "reference_type", "reference_id", "quantity_in", "quantity_out", "balance_after",
                                  "created_at")
    mv = row_numbers(mv, ["product_id"], [F.col("movement_id").desc()], "card_line", -F.col("movement_id"))
    prods = t.products.select(F.col("id").alias("product_id"), "product_code", "title", "current_stock")
    # Two joins instead of an outer one, which could not split the movements of a staple product.
    idle = prods.join(t.stock_movements.select("product_id").distinct(), "product_id", "left_anti")
    return prods.join(mv, "product_id").unionByName(idle, allowMissingColumns=True).select(
        "product_id", "product_code", "title", "current_stock", "card_line", "movement_id", "movement_type",
        "reference_type", "reference_id", "quantity_in", "quantity_out", "balance_after", "created_at")


def recent_documents(t: Tables, side: Side, k: int = 10) -> DataFrame:
    """The ``k`` highest-id documents, then their party names (an unknown party drops the row)."""
    top = side.documents(t).orderBy(F.col("id").desc()).limit(k)
    parties = side.parties(t).select(F.col("id").alias(side.party_id), side.party_name)
    return top.join(parties, side.party_id).select(
        "id", side.doc_no, side.doc_date, "total_amount", "paid_amount", "due_amount", "status", side.party_name)


def recent_payments(t: Tables, k: int = 8) -> DataFrame:
    """The ``k`` highest-id payments of either direction with resolvable party names."""
    top = t.payments.orderBy(F.col("id").desc()).limit(k)
    cust = t.customers.select(F.col("id").alias("customer_id"), "customer_name")
    sup = t.suppliers.select(F.col("id").alias("supplier_id"), "supplier_name")
    return top.join(cust, "customer_id", "left").join(sup, "supplier_id", "left").select(
        "id", "payment_type", "payment_date", "amount", "payment_method", "customer_name", "supplier_name")


def open_items(t: Tables, side: Side) -> DataFrame:
    """Live documents with a positive due, numbered per party oldest first by (date, id)."""
    docs = side.documents(t).filter(is_live() & (F.col("due_amount") > 0)).select(
        "id", side.party_id, side.doc_no, side.doc_date, "total_amount", "paid_amount", "due_amount", "status")
    docs = row_numbers(docs, [side.party_id], [F.col(side.doc_date), F.col("id")], "item_no",
                       F.unix_date(side.doc_date))
    return docs.select("id", side.party_id, "item_no", side.doc_no, side.doc_date, "total_amount", "paid_amount",
                       "due_amount", "status")


__all__ = ["document_register", "invoice_detail", "bill_detail", "expense_register", "payment_register",
           "invoice_payment_history", "stock_movement_register", "product_stock_card", "recent_documents",
           "recent_payments", "open_items", "SALES", "PURCHASES"]
