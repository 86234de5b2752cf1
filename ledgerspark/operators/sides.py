"""The two sides of the business: sales (customers, invoices) and purchases (suppliers, bills).

Most reports exist once per side with the same logic; a :class:`Side` holds the
table and column names that differ, so one implementation serves both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ..sources.tables import Tables


@dataclass(frozen=True)
class Side:
    name: str
    party_table: str
    party_id: str
    party_code: str
    party_name: str
    doc_table: str
    doc_no: str
    doc_date: str
    payment_type: str
    doc_prefix: str

    def parties(self, t: Tables) -> DataFrame:
        return getattr(t, self.party_table)

    def documents(self, t: Tables) -> DataFrame:
        return getattr(t, self.doc_table)


SALES = Side("sales", "customers", "customer_id", "customer_code", "customer_name", "sales_invoices",
             "invoice_no", "invoice_date", "CUSTOMER_RECEIPT", "INV-")
PURCHASES = Side("purchases", "suppliers", "supplier_id", "supplier_code", "supplier_name", "purchase_bills",
                 "bill_no", "bill_date", "SUPPLIER_PAYMENT", "BILL-")

LIVE_EXCLUDED_STATUS = "CANCELLED"


def is_live(status_col: str = "status"):
    """Live documents: status is not exactly ``CANCELLED`` (a null status counts as live)."""
    from pyspark.sql import functions as F
    return ~F.coalesce(F.col(status_col) == F.lit(LIVE_EXCLUDED_STATUS), F.lit(False))
