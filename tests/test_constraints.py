"""A snapshot that breaks every kind of rule; the rows are made up for the test."""

from comparison import frame

from ledgerspark.operators.checks import constraint_violations
from ledgerspark.sources.tables import SCHEMAS, Tables


def filled(table: str, rows: list[dict]) -> list[dict]:
    """Rows with harmless values in required columns that they don't give."""
    import datetime
    harmless = {"string": "x", "boolean": True, "bigint": 1, "date": datetime.date(2024, 1, 1), "array": []}
    required = {f.name: harmless.get(f.dataType.simpleString().split("<")[0], 1) for f in SCHEMAS[table].fields if not f.nullable}
    return [required | r for r in rows]


def test_every_rule(spark):
    item = dict(product_id=1, quantity=1, unit_price=1)
    rows = {
        "customers": [dict(id=1, customer_code="a"), dict(id=2, customer_code="b"), dict(id=2, customer_code="c"),
                      dict(id=None, customer_code="d"), dict(id=4, customer_code="a"), dict(id=5, customer_code="A", customer_name=None)],
        "suppliers": [dict(id=1)],
        "products": [dict(id=i, product_code=f"P{i}", sku=s) for i, s in enumerate(["s", "s", "", "", None, "S"], 1)],
        "sales_invoices": [dict(id=1, invoice_no="1", customer_id=1, invoice_type="TAX", status="PAID"),
                           dict(id=2, invoice_no="2", customer_id=9, invoice_type="tax", status="PAID")],
        "purchase_bills": [dict(id=1, supplier_id=1, status="paid")],
        "sales_invoice_items": [dict(id=1), dict(id=2, quantity=0), dict(id=3, unit_price=-1), dict(id=4, product_id=99),
                                dict(id=5, invoice_id=99)],
        "sales_returns": [dict(id=1, return_no="1", items=[item]), dict(id=2, return_no="2", items=[item, item | {"product_id": 99}]),
                          dict(id=3, return_no="3", items=[item | {"quantity": 0}])],
        "payments": [dict(id=1, payment_type="CUSTOMER_RECEIPT", allocations=[dict(document_id=2, allocated_amount=1)]),
                     dict(id=2, payment_type="SUPPLIER_PAYMENT", allocations=[dict(document_id=2, allocated_amount=1)]),
                     dict(id=3, payment_type="other", allocations=[dict(document_id=99, allocated_amount=0)]),
                     dict(id=4, customer_id=9)],
        "expenses": [dict(id=1, amount=0)], "customer_ledger": [dict(id=1, customer_id=9)], "stock_movements": [dict(id=1)]}
    t = Tables(spark, frames={name: frame(spark, name, filled(name, r)) for name, r in rows.items()})
    got = {}
    for r in constraint_violations(t).collect():
        got.setdefault((r["table_name"], r["rule"]), set()).add(r["id"])
    assert got == {
        ("customers", "primary_key"): {2, None}, ("customers", "not_null"): {None, 5}, ("customers", "unique"): {1, 4},
        ("products", "sku_unique"): {1, 2}, ("sales_invoices", "foreign_key"): {2}, ("sales_invoices", "check"): {2},
        ("purchase_bills", "check"): {1}, ("sales_invoice_items", "check"): {2, 3}, ("sales_invoice_items", "foreign_key"): {4, 5},
        ("sales_returns", "foreign_key"): {2}, ("sales_returns", "check"): {3}, ("payments", "foreign_key"): {2, 4},
        ("payments", "check"): {3}, ("expenses", "check"): {1}, ("customer_ledger", "foreign_key"): {1}}
