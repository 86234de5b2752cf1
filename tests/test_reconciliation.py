"""Planted gaps between documents and journals; the rows are made up for the test."""

from comparison import frame

from ledgerspark.operators.reconciliation import reconcile_ledgers, reconcile_stock
from ledgerspark.sources.tables import Tables


def test_ledger_gaps(spark):
    invoices = [dict(id=i, customer_id=1, total_amount=10 * i, status="CANCELLED" if i == 2 else "PAID") for i in range(1, 7)]
    entries = [(1, 1, "SALE_INVOICE", 1, 10, 10), (2, 1, "SALE_INVOICE", 2, 20, 0), (3, 1, "SALES_INVOICE_CANCEL", 2, 0, 20),
               (4, 1, "SALE_INVOICE", 3, 30, 0), (5, 1, "SALE_INVOICE", 3, 30, 0), (6, 2, "SALE_INVOICE", 4, 40, 0),
               (7, 1, "SALE_INVOICE", 5, 51, 0), (8, 1, "CUSTOMER_PAYMENT", 9, 0, 5), (9, 1, "CUSTOMER_PAYMENT", 10, 0, 7)]
    names = ("id", "customer_id", "reference_type", "reference_id", "debit", "credit")
    t = Tables(spark, frames={
        "sales_invoices": frame(spark, "sales_invoices", invoices),
        "payments": frame(spark, "payments", [dict(id=10, payment_type="CUSTOMER_RECEIPT", amount=7)]),
        "customer_ledger": frame(spark, "customer_ledger", [dict(zip(names, e)) for e in entries])})
    got = {(r["reference_type"], r["reference_id"]): (r["status"], r["expected_amount"], r["posted_amount"])
           for r in reconcile_ledgers(t).collect()}
    assert got == {
        ("SALE_INVOICE", 1): ("matched", 10, 10), ("SALE_INVOICE", 2): ("matched", 20, 20),
        ("SALES_INVOICE_CANCEL", 2): ("matched", 20, 20), ("SALE_INVOICE", 3): ("repeated", 30, 60),
        ("SALE_INVOICE", 4): ("other_party", 40, 40), ("SALE_INVOICE", 5): ("amount", 50, 51),
        ("SALE_INVOICE", 6): ("missing", 60, None), ("CUSTOMER_PAYMENT", 9): ("orphan", None, 5),
        ("CUSTOMER_PAYMENT", 10): ("other_party", 7, 7)}


def test_stock_gaps(spark):
    items = [dict(id=i, bill_id=b, product_id=p, quantity=q) for i, (b, p, q) in enumerate([(1, 1, 2), (1, 1, 3), (1, 2, 4), (2, 1, 1)])]
    moves = [dict(id=i, product_id=p, reference_type=t, reference_id=r, quantity_in=a, quantity_out=b)
             for i, (p, t, r, a, b) in enumerate([(1, "PURCHASE_BILL", 1, 5, 0), (2, "PURCHASE_BILL", 1, 3, 0),
                                                  (1, "PURCHASE_BILL_CANCEL", 2, 0, 1), (3, "PURCHASE_BILL", 1, 1, 0),
                                                  (1, "STOCK_ADJUSTMENT", 0, 1, 0)])]
    t = Tables(spark, frames={
        "purchase_bills": frame(spark, "purchase_bills", [dict(id=1), dict(id=2, status="CANCELLED")]),
        "purchase_bill_items": frame(spark, "purchase_bill_items", items),
        "products": frame(spark, "products", [dict(id=5, opening_stock=8), dict(id=6, opening_stock=0)]),
        "stock_movements": frame(spark, "stock_movements", moves)})
    assert {tuple(r) for r in reconcile_stock(t).collect()} == {
        ("PURCHASE_BILL", 1, 1, 5, 5, "matched"), ("PURCHASE_BILL", 1, 2, 4, 3, "quantity"),
        ("PURCHASE_BILL", 1, 3, None, 1, "orphan"), ("PURCHASE_BILL", 2, 1, 1, None, "missing"),
        ("PURCHASE_BILL_CANCEL", 2, 1, -1, -1, "matched"), ("OPENING_STOCK", 5, 5, 8, None, "missing")}
