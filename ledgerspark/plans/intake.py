"""Ready-made jobs over the raw request batch: intake, pricing, validation, admission, numbering.

The SQL constants state the same results in DuckDB's dialect (JSON functions
instead of ``from_json``); they are test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import invoices
from ..sources import requests as rq
from ..sources.tables import load_tables


def request_intake(spark: SparkSession, root: str) -> DataFrame:
    return rq.intake_summary(rq.intake(load_tables(spark, root).posting_requests))


_KINDS = ", ".join(f"'{k}'" for k in rq.KINDS)
_ITEM_KINDS = ", ".join(f"'{k}'" for k in rq.ITEM_KINDS)
_ALLOC_KINDS = ", ".join(f"'{k}'" for k in rq.ALLOCATION_KINDS)

# One row per seq whose copies agree in every column, with a JSON-object body.
_REQ = """req AS (SELECT seq, any_value(kind) kind, any_value(user_id) user_id, any_value(posted_at) posted_at,
                    CASE WHEN json_valid(any_value(body)) THEN any_value(body) END body
             FROM (SELECT DISTINCT seq, kind, user_id, posted_at, body FROM posting_requests)
             GROUP BY seq HAVING count(*) = 1),
     okreq AS (SELECT * FROM req WHERE body IS NOT NULL AND json_type(body) = 'OBJECT')"""


def _num(expr: str) -> str:
    return f"TRY_CAST(round(TRY_CAST({expr} AS DECIMAL(38,18)), 2) AS DECIMAL(12,2))"


def _int(expr: str) -> str:
    return (f"CASE WHEN TRY_CAST({expr} AS DECIMAL(38,18)) = floor(TRY_CAST({expr} AS DECIMAL(38,18))) "
            f"THEN TRY_CAST(TRY_CAST({expr} AS DECIMAL(38,18)) AS BIGINT) END")


REQUEST_INTAKE_SQL = f"""
WITH d AS (SELECT DISTINCT seq, kind, user_id, posted_at, body FROM posting_requests),
     g AS (SELECT seq, count(*) nd, any_value(kind) kind,
                  CASE WHEN json_valid(any_value(body)) THEN any_value(body) END body FROM d GROUP BY seq),
     c AS (SELECT seq, count(*) copies FROM posting_requests GROUP BY seq),
     s AS (SELECT g.*, CASE WHEN nd > 1 THEN 'conflict'
                   WHEN body IS NULL OR json_type(body) <> 'OBJECT' THEN 'malformed'
                   WHEN kind NOT IN ({_KINDS}) THEN 'unknown_kind' ELSE 'ok' END status FROM g)
SELECT s.seq, CASE WHEN nd = 1 THEN kind END kind, status, c.copies,
       CAST(CASE WHEN status = 'ok' THEN
         CASE WHEN kind IN ({_ITEM_KINDS}) THEN
                coalesce(CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN json_array_length(body, '$.items') END, 0)
              WHEN kind IN ({_ALLOC_KINDS}) THEN
                coalesce(CASE WHEN json_type(body, '$.allocations') = 'ARRAY'
                              THEN json_array_length(body, '$.allocations') END, 0)
         END END AS INTEGER) line_count
FROM s JOIN c USING (seq)"""


def price_invoice_requests(spark: SparkSession, root: str) -> DataFrame:
    return invoices.price_invoice_requests(load_tables(spark, root))


_INVOICE_ITEMS = f"""inv AS (SELECT * FROM okreq WHERE kind = 'INVOICE'),
     items AS (SELECT inv.seq, CAST(r.i + 1 AS INTEGER) line_no, json_extract_string(inv.body, '$.invoice_type') itype,
                      {_int("json_extract_string(inv.body, '$.items[' || r.i || '].product_id')")} product_id,
                      {_num("json_extract_string(inv.body, '$.items[' || r.i || '].quantity')")} quantity,
                      {_num("json_extract_string(inv.body, '$.items[' || r.i || '].unit_price')")} given_price
               FROM inv, range(0, CAST(CASE WHEN json_type(inv.body, '$.items') = 'ARRAY'
                                       THEN json_array_length(inv.body, '$.items') ELSE 0 END AS BIGINT)) r(i)),
     priced AS (SELECT items.seq, items.line_no, items.product_id, items.quantity,
                       CAST(coalesce(items.given_price, p.sale_price) AS DECIMAL(12,2)) unit_price,
                       CAST(CASE WHEN itype = 'TAX' THEN coalesce(p.tax_percent, 0) ELSE 0 END AS DECIMAL(5,2))
                         tax_percent,
                       TRY_CAST(round(items.quantity * coalesce(items.given_price, p.sale_price), 2) AS DECIMAL(12,2))
                         base_amount
                FROM items JOIN products p ON p.id = items.product_id
                WHERE items.quantity > 0),
     priced2 AS (SELECT *, TRY_CAST(round(base_amount * tax_percent * 0.01, 2) AS DECIMAL(12,2)) tax_amount
                 FROM priced)"""

PRICE_INVOICE_REQUESTS_SQL = f"""
WITH {_REQ},
     {_INVOICE_ITEMS}
SELECT p.seq, p.line_no, p.product_id, p.quantity, p.unit_price, p.tax_percent, p.base_amount, p.tax_amount,
       TRY_CAST(p.base_amount + p.tax_amount AS DECIMAL(12,2)) line_total
FROM priced2 p JOIN items i USING (seq, line_no)
WHERE i.itype IN ('TAX', 'NON_TAX')"""


def invoice_request_validation(spark: SparkSession, root: str) -> DataFrame:
    return invoices.validate_invoice_requests(load_tables(spark, root)).select("seq", "reason", "total_amount")


INVOICE_REQUEST_VALIDATION_SQL = f"""
WITH {_REQ},
     {_INVOICE_ITEMS},
     heads AS (SELECT seq, {_int("json_extract_string(body, '$.customer_id')")} customer_id,
                      json_extract_string(body, '$.invoice_type') itype,
                      CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN json_array_length(body, '$.items') END n_items,
                      {_num("json_extract_string(body, '$.discount_amount')")} discount,
                      {_num("json_extract_string(body, '$.paid_amount')")} paid
               FROM inv),
     bad AS (SELECT seq, arg_min(r, line_no) r FROM (
               SELECT i.seq, i.line_no,
                      CASE WHEN i.product_id IS NULL OR i.quantity IS NULL OR NOT (i.quantity > 0)
                             THEN 'missing_product_or_quantity'
                           WHEN p.id IS NULL THEN 'unknown_product' END r
               FROM items i LEFT JOIN products p ON p.id = i.product_id) WHERE r IS NOT NULL GROUP BY seq),
     neg AS (SELECT seq, bool_or(given_price < 0) neg FROM items GROUP BY seq),
     tot AS (SELECT seq, sum(TRY_CAST(base_amount + tax_amount AS DECIMAL(12,2))) lines FROM priced2 GROUP BY seq),
     j AS (SELECT h.*, c.id cid, bad.r bad_r, coalesce(neg.neg, false) neg,
                  TRY_CAST(coalesce(tot.lines, 0) - coalesce(h.discount, 0) AS DECIMAL(12,2)) total
           FROM heads h LEFT JOIN (SELECT DISTINCT id FROM customers) c ON c.id = h.customer_id
           LEFT JOIN bad USING (seq) LEFT JOIN neg USING (seq) LEFT JOIN tot USING (seq)),
     v AS (SELECT seq, total, CASE WHEN customer_id IS NULL OR customer_id <= 0 THEN 'missing_customer'
                   WHEN itype IS NULL OR itype NOT IN ('TAX', 'NON_TAX') THEN 'bad_invoice_type'
                   WHEN coalesce(n_items, 0) = 0 THEN 'no_items'
                   WHEN cid IS NULL THEN 'unknown_customer'
                   WHEN bad_r IS NOT NULL THEN bad_r
                   WHEN coalesce(paid, 0) > total THEN 'paid_exceeds_total'
                   WHEN neg THEN 'negative_price' END reason FROM j)
SELECT seq, reason, CASE WHEN reason IS NULL OR reason IN ('paid_exceeds_total', 'negative_price') THEN total END
         total_amount
FROM v"""


def admit_invoices_strict(spark: SparkSession, root: str) -> DataFrame:
    return invoices.admit_invoices(load_tables(spark, root))


def assign_invoice_numbers(spark: SparkSession, root: str) -> DataFrame:
    return invoices.assign_invoice_numbers(load_tables(spark, root))
