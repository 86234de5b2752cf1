"""Ready-made posting jobs over a snapshot folder and its request batch.

Each job posts one kind of request against the snapshot and returns the
per-request result table; the operator it calls also returns the updated
tables, journal rows and audit rows for callers that write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import BALANCE
from ..operators import expenses, payments, stockops
from ..operators.sides import PURCHASES, SALES
from ..sources.tables import load_tables
from .intake import _REQ, _int, _num


def post_stock_adjustments(spark: SparkSession, root: str) -> DataFrame:
    res = stockops.post_stock_adjustments(load_tables(spark, root))["results"]
    return res.select("seq", "product_id", "result", "previous_stock", "new_stock")


def apply_expense_requests(spark: SparkSession, root: str) -> DataFrame:
    return expenses.apply_expense_requests(load_tables(spark, root))["results"]


_CATS = ", ".join(f"'{c}'" for c in expenses.EXPENSE_CATEGORIES)
_METHODS = ", ".join(f"'{m}'" for m in expenses.PAYMENT_METHODS)
_WS = r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

APPLY_EXPENSE_REQUESTS_SQL = f"""
WITH {_REQ},
     e AS (SELECT seq, user_id, posted_at, json_extract_string(body, '$.category') category,
                  json_extract_string(body, '$.description') d, {_num("json_extract_string(body, '$.amount')")} amount,
                  json_extract_string(body, '$.payment_method') m, json_extract_string(body, '$.expense_date') ed
           FROM okreq WHERE kind = 'EXPENSE'),
     r AS (SELECT *, CASE WHEN category IS NULL OR category NOT IN ({_CATS}) THEN 'bad_category'
                          WHEN d IS NULL OR regexp_replace(d, '^{_WS}+|{_WS}+$', '', 'g') = '' THEN 'blank_description'
                          WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount'
                          WHEN m IS NOT NULL AND m <> '' AND m NOT IN ({_METHODS}) THEN 'bad_method'
                          ELSE 'accepted' END result FROM e),
     a AS (SELECT seq, (SELECT coalesce(max(id), 0) FROM expenses) + row_number() OVER (ORDER BY seq) expense_id
           FROM r WHERE result = 'accepted')
SELECT r.seq, r.result, a.expense_id,
       CASE WHEN a.expense_id IS NOT NULL THEN r.category END category,
       CASE WHEN a.expense_id IS NOT NULL THEN regexp_replace(r.d, '^{_WS}+|{_WS}+$', '', 'g') END description,
       CASE WHEN a.expense_id IS NOT NULL THEN r.amount END amount,
       CASE WHEN a.expense_id IS NOT NULL THEN coalesce(
         CASE WHEN regexp_full_match(r.ed, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(r.ed AS DATE) END,
         CAST(r.posted_at AS DATE)) END expense_date,
       CASE WHEN a.expense_id IS NOT NULL THEN nullif(r.m, '') END payment_method,
       CASE WHEN a.expense_id IS NOT NULL THEN r.user_id END created_by
FROM r LEFT JOIN a USING (seq)"""


def cancel_invoices(spark: SparkSession, root: str) -> DataFrame:
    return stockops.cancel_invoices(load_tables(spark, root))["results"]


CANCEL_INVOICES_SQL = f"""
WITH {_REQ},
     c AS (SELECT seq, posted_at, {_int("json_extract_string(body, '$.invoice_id')")} invoice_id,
                  json_extract_string(body, '$.cancel_date') cd
           FROM okreq WHERE kind = 'INVOICE_CANCEL'),
     j AS (SELECT c.*, s.id sid, s.status, s.total_amount FROM c LEFT JOIN sales_invoices s ON s.id = c.invoice_id),
     f AS (SELECT invoice_id, min(seq) first_seq FROM j
           WHERE invoice_id IS NOT NULL AND sid IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED' GROUP BY 1),
     r AS (SELECT j.*, CASE WHEN j.invoice_id IS NULL THEN 'unresolved' WHEN sid IS NULL THEN 'unknown'
                            WHEN status = 'CANCELLED' OR j.seq <> f.first_seq THEN 'already_cancelled'
                            ELSE 'cancelled' END result
           FROM j LEFT JOIN f USING (invoice_id)),
     q AS (SELECT invoice_id, sum(quantity) q FROM sales_invoice_items GROUP BY 1)
SELECT r.seq, r.invoice_id, r.result,
       CASE WHEN result = 'cancelled' THEN coalesce(
         CASE WHEN regexp_full_match(cd, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(cd AS DATE) END,
         CAST(posted_at AS DATE)) END cancel_date,
       CASE WHEN result = 'cancelled' THEN total_amount END credit,
       CASE WHEN result = 'cancelled' THEN CAST(coalesce(q.q, 0) AS DECIMAL(22,2)) END restocked
FROM r LEFT JOIN q USING (invoice_id)"""


def cancel_bills(spark: SparkSession, root: str) -> DataFrame:
    return stockops.cancel_bills(load_tables(spark, root))["results"]


def receipt_request_validation(spark: SparkSession, root: str) -> DataFrame:
    checked, _ = payments.validate_payments(load_tables(spark, root), SALES)
    return checked.select("seq", "reason")


def post_customer_receipts(spark: SparkSession, root: str) -> DataFrame:
    return payments.post_payments(load_tables(spark, root), SALES)["results"]


def post_supplier_payments(spark: SparkSession, root: str) -> DataFrame:
    return payments.post_payments(load_tables(spark, root), PURCHASES)["results"]


def post_sales_invoices(spark: SparkSession, root: str) -> DataFrame:
    from ..operators import invoices
    return invoices.post_invoices(load_tables(spark, root))["results"]


def price_bill_requests(spark: SparkSession, root: str) -> DataFrame:
    from ..operators import bills
    _, priced = bills.price_bills(load_tables(spark, root))
    return priced.select("seq", "line_no", "product_id", "quantity", "unit_cost", "tax_percent", "base_amount",
                         "tax_amount", "line_total")


def post_purchase_bills(spark: SparkSession, root: str) -> DataFrame:
    from ..operators import bills
    return bills.post_bills(load_tables(spark, root))["results"]


def last_purchase_price(spark: SparkSession, root: str) -> DataFrame:
    """Every product with its purchase price after the batch's accepted bills."""
    from ..operators import bills
    out = bills.post_bills(load_tables(spark, root))["products"]
    return out.select(F.col("id").alias("product_id"), "purchase_price")


def post_sales_returns(spark: SparkSession, root: str) -> DataFrame:
    from ..operators import returns
    return returns.post_sales_returns(load_tables(spark, root))["results"]


def post_purchase_returns(spark: SparkSession, root: str) -> DataFrame:
    from ..operators import returns
    return returns.post_purchase_returns(load_tables(spark, root))["results"]


def post_request_batch(spark: SparkSession, root: str) -> DataFrame:
    """Post the whole request batch in seq order; returns one outcome row per request."""
    from ..operators import batch
    return batch.post_batch(load_tables(spark, root))["results"]


def posted_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """The priced lines of every invoice, bill and return that the batch posts, in the order of their requests."""
    from ..operators import batch
    return batch.post_batch(load_tables(spark, root))["lines"]


def posted_stock_journal(spark: SparkSession, root: str) -> DataFrame:
    """The stock movements that the batch writes, each with the product's running stock."""
    from ..operators import batch
    return batch.post_batch(load_tables(spark, root))["movements"].select(
        "id", "seq", "product_id", "movement_type", "reference_type", "reference_id", "quantity_in", "quantity_out",
        "balance_after", "remarks")


def posted_party_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The entries that the batch writes to both party ledgers, each with the party's running balance."""
    from ..operators import batch
    out = batch.post_batch(load_tables(spark, root))
    return out["customer_ledger"].select(*_ledger_columns("customer")).unionByName(
        out["supplier_ledger"].select(*_ledger_columns("supplier")))


def _ledger_columns(ledger: str) -> list:
    return ["seq", F.lit(ledger).alias("ledger"), F.col(f"{ledger}_id").alias("party_id"), "entry_date", "reference_type",
            "reference_id", "debit", "credit", "balance"]


def documents_after_posting(spark: SparkSession, root: str) -> DataFrame:
    """Every invoice and bill as it stands after the batch; ``seq`` names the request that made a new one."""
    from ..operators import batch
    out = batch.post_batch(load_tables(spark, root))
    made = out["made"].select("kind", F.col("doc_id").alias("document_id"), "seq")
    sides = []
    for name, key, side, kind in (("sales", "invoices", SALES, "INVOICE"), ("purchases", "bills", PURCHASES, "BILL")):
        docs = out[key].select(F.lit(name).alias("side"), F.col("id").alias("document_id"), F.col(side.doc_no).alias("document_no"),
                               F.col(side.party_id).alias("party_id"), "total_amount",
                               F.col("paid_amount").cast(BALANCE).alias("paid_amount"),
                               F.col("due_amount").cast(BALANCE).alias("due_amount"), "status")
        sides.append(docs.join(made.where(F.col("kind") == F.lit(kind)).drop("kind"), "document_id", "left"))
    return sides[0].unionByName(sides[1]).select("side", "document_id", "document_no", "party_id", "total_amount", "paid_amount",
                                                 "due_amount", "status", "seq")


def audit_events(spark: SparkSession, root: str) -> DataFrame:
    """The audit rows the batch posting writes, one per accepted posting event."""
    from ..operators import batch
    return batch.post_batch(load_tables(spark, root))["audit"]


def audit_trail(spark: SparkSession, root: str, limit: int = 500, users: DataFrame | None = None) -> DataFrame:
    """The newest rows of the audit log, stored ones and those of the batch, with the acting user's name.

    Ids follow the order of posting. Names are null when no user table is given.
    """
    from ..operators import batch
    t = load_tables(spark, root)
    top = t.audit_logs.unionByName(batch.post_batch(t)["audit"]).orderBy(F.col("id").desc()).limit(limit)
    if users is None:
        return top.withColumn("username", F.lit(None).cast("string")).withColumn("full_name",
                                                                                 F.lit(None).cast("string"))
    return top.join(users.select(F.col("id").alias("user_id"), "username", "full_name"), "user_id", "left")
