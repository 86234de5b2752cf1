"""Edits and deletions against the same changes applied one by one."""

import datetime
import json
import random

from comparison import frame
from ledgerspark.operators.masterdata import change_parties
from ledgerspark.operators.sides import SALES
from ledgerspark.sources.tables import Tables

DAY = datetime.date(2026, 7, 1)
NOW = datetime.datetime(2026, 7, 2, 3)


def test_party_changes(spark):
    parties = [dict(id=i, customer_code=f"CUST-000{i}", customer_name=f"n{i}", phone="1", opening_balance=i) for i in range(1, 6)]
    t = Tables(spark, frames={
        "customers": frame(spark, "customers", parties),
        "sales_invoices": frame(spark, "sales_invoices", [dict(id=1, customer_id=1, status="CANCELLED")]),
        "customer_ledger": frame(spark, "customer_ledger", [dict(id=1, customer_id=2)])})
    changes = spark.createDataFrame(
        [(1, 1, "UPDATE", "  a ", "", "e", None, None), (2, 1, "DELETE", *[None] * 5), (3, 2, "DELETE", *[None] * 5),
         (4, 3, "DELETE", *[None] * 5), (5, 3, "UPDATE", "late", *[None] * 4), (6, 4, "UPDATE", "\t", *[None] * 4),
         (7, 9, "UPDATE", "x", *[None] * 4), (8, 9, "UPDATE", "", *[None] * 4)],
        "seq int, id long, action string, name string, phone string, email string, address string, opening_balance int")
    out = change_parties(t, SALES, changes, t.customer_ledger)
    assert [r["result"] for r in out["results"].orderBy("seq").collect()] == [
        "updated", "has_documents", "has_ledger", "deleted", "unknown_id", "blank_name", "unknown_id", "blank_name"]
    left = {r["id"]: (r["customer_code"], r["customer_name"], r["phone"], r["email"], r["opening_balance"], r["last_seq"])
            for r in out["last_changes"].collect()}
    assert left == {1: ("CUST-0001", "a", None, "e", 0, 1)} | {
        i: (f"CUST-000{i}", f"n{i}", "1", None, i, None) for i in (2, 4, 5)}
