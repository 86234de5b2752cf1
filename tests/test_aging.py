"""Aging against reference SQL, plus the bucket edge ages."""

import datetime as dt

import pytest

from comparison import assert_same, data_dir, duck, frame
from ledgerspark.operators import aging
from ledgerspark.operators.sides import SALES
from ledgerspark.plans import reporting
from ledgerspark.sources.tables import Tables

CASES = [
    (reporting.aging_detail_customers, reporting.AGING_DETAIL_CUSTOMERS_SQL),
    (reporting.aging_detail_suppliers, reporting.AGING_DETAIL_SUPPLIERS_SQL),
    (reporting.aging_summary_customers, reporting.AGING_SUMMARY_CUSTOMERS_SQL),
    (reporting.aging_summary_suppliers, reporting.AGING_SUMMARY_SUPPLIERS_SQL),
    (reporting.aging_by_customer, reporting.AGING_BY_CUSTOMER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_bucket_edges(spark):
    as_of = dt.date(2001, 6, 30)
    ages = [-1, 0, 30, 31, 60, 61, 90, 91]
    base = {"invoice_type": "TAX", "subtotal": 0, "tax_amount": 0, "discount_amount": 0, "total_amount": 10,
            "paid_amount": 0, "notes": None, "status": "COMPLETED", "created_by": None, "created_at": None,
            "updated_at": None}
    rows = []
    for i, a in enumerate(ages, start=1):
        rows.append({**base, "id": i, "invoice_no": f"INV-{i:05d}", "customer_id": 1,
                     "invoice_date": as_of - dt.timedelta(days=a), "due_amount": 10})
    rows.append({**base, "id": 99, "invoice_no": "INV-00099", "customer_id": 1, "invoice_date": as_of,
                 "due_amount": 10, "status": "CANCELLED"})
    inv = frame(spark, "sales_invoices", rows)
    cust = frame(spark, "customers", [{"id": 1, "customer_code": "CUST-0001", "customer_name": "Walk-in"}])
    t = Tables(spark, frames={"sales_invoices": inv, "customers": cust})
    got = {r["document_id"]: r for r in aging.aging_detail(t, SALES, as_of).collect()}
    assert 99 not in got
    bucket = {i: next(n for n in ("bucket_0_30", "bucket_31_60", "bucket_61_90", "bucket_90_plus")
                      if got[i][n] > 0) if any(got[i][n] > 0 for n in ("bucket_0_30", "bucket_31_60",
                                                                        "bucket_61_90", "bucket_90_plus")) else None
              for i in got}
    assert bucket == {1: None, 2: "bucket_0_30", 3: "bucket_0_30", 4: "bucket_31_60", 5: "bucket_31_60",
                      6: "bucket_61_90", 7: "bucket_61_90", 8: "bucket_90_plus"}
    assert got[1]["age_days"] == 0
    summary = aging.aging_summary(t, SALES, as_of).first()
    assert summary["total_due"] == 80 and summary["bucket_90_plus"] == 10
