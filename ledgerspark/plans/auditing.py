"""Ready-made integrity-check jobs over a snapshot folder, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import checks, reconciliation
from ..sources.tables import SCHEMAS, SNAPSHOT_TABLES, load_tables


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return checks.constraint_violations(load_tables(spark, root))


def _constraint_sql() -> str:
    parts = []
    for table in SNAPSHOT_TABLES:
        parts.append(f"SELECT '{table}' table_name, 'primary_key' rule, id FROM {table} WHERE id IS NULL "
                     f"OR id IN (SELECT id FROM {table} GROUP BY id HAVING count(*) > 1)")
        required = [f.name for f in SCHEMAS[table].fields if not f.nullable]
        parts.append(f"SELECT '{table}', 'not_null', id FROM {table} WHERE "
                     + " OR ".join(f"{c} IS NULL" for c in required))
        code = checks.UNIQUE_CODES.get(table)
        if code:
            parts.append(f"SELECT '{table}', 'unique', id FROM {table} WHERE {code} IN "
                         f"(SELECT {code} FROM {table} WHERE {code} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)")
    parts.append("SELECT 'products', 'sku_unique', id FROM products WHERE sku IN (SELECT sku FROM products "
                 "WHERE sku IS NOT NULL AND sku <> '' GROUP BY 1 HAVING count(*) > 1)")
    parts.append("SELECT 'sales_invoice_items', 'check', id FROM sales_invoice_items "
                 "WHERE quantity <= 0 OR unit_price < 0")
    parts.append("SELECT 'sales_returns', 'check', id FROM sales_returns "
                 "WHERE list_bool_or([i.quantity <= 0 OR i.unit_price < 0 FOR i IN items])")
    parts.append("SELECT 'payments', 'check', id FROM payments "
                 "WHERE amount <= 0 OR list_bool_or([a.allocated_amount <= 0 FOR a IN allocations])")
    parts.append("SELECT 'expenses', 'check', id FROM expenses WHERE amount <= 0")
    statuses = ", ".join(f"'{s}'" for s in checks.STATUSES)
    parts.append(f"SELECT 'sales_invoices', 'check', id FROM sales_invoices WHERE status NOT IN ({statuses}) "
                 "OR invoice_type NOT IN ('TAX', 'NON_TAX')")
    parts.append(f"SELECT 'purchase_bills', 'check', id FROM purchase_bills WHERE status NOT IN ({statuses})")
    for table, col, ref in checks.FOREIGN_KEYS:
        parts.append(f"SELECT '{table}', 'foreign_key', id FROM {table} x WHERE {col} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {ref} r WHERE r.id = x.{col})")
    parts.append("SELECT 'sales_returns', 'foreign_key', r.id FROM sales_returns r, unnest(r.items) u(i) "
                 "WHERE u.i.product_id IS NOT NULL AND u.i.product_id NOT IN (SELECT id FROM products "
                 "WHERE id IS NOT NULL)")
    for ptype, ref in (("CUSTOMER_RECEIPT", "sales_invoices"), ("SUPPLIER_PAYMENT", "purchase_bills")):
        parts.append(f"SELECT 'payments', 'foreign_key', p.id FROM payments p, unnest(p.allocations) u(a) "
                     f"WHERE p.payment_type = '{ptype}' AND u.a.document_id IS NOT NULL AND u.a.document_id "
                     f"NOT IN (SELECT id FROM {ref} WHERE id IS NOT NULL)")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) v"


CONSTRAINT_VIOLATIONS_SQL = _constraint_sql()


def invoice_totals_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.invoice_totals_check(load_tables(spark, root))


INVOICE_TOTALS_CHECK_SQL = """
WITH l AS (SELECT invoice_id, sum(line_total - tax_amount) sub, sum(tax_amount) tax,
                  bool_or(line_total IS DISTINCT FROM round(quantity * unit_price, 2) + tax_amount) bad
           FROM sales_invoice_items GROUP BY 1),
     j AS (SELECT s.*, coalesce(l.sub, 0) sub, coalesce(l.tax, 0) tax, coalesce(l.bad, false) bad
           FROM sales_invoices s LEFT JOIN l ON l.invoice_id = s.id),
     r AS (SELECT id, 'subtotal' r, sub e, subtotal a FROM j
           UNION ALL SELECT id, 'tax', tax, tax_amount FROM j
           UNION ALL SELECT id, 'total', subtotal + tax_amount - discount_amount, total_amount FROM j
           UNION ALL SELECT id, 'due', total_amount - paid_amount, due_amount FROM j)
SELECT id invoice_id, r rule, CAST(e AS DECIMAL(22,2)) expected, CAST(a AS DECIMAL(12,2)) actual FROM r
WHERE e IS DISTINCT FROM a OR e IS NULL OR a IS NULL
UNION ALL
SELECT id, 'line', NULL, NULL FROM j WHERE bad"""


def customer_ledger_chain_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.customer_ledger_chain_check(load_tables(spark, root))


CUSTOMER_LEDGER_CHAIN_CHECK_SQL = """
WITH x AS (SELECT id, customer_id, balance, debit, credit,
                  lag(balance) OVER (PARTITION BY customer_id ORDER BY id) pb,
                  row_number() OVER (PARTITION BY customer_id ORDER BY id) rn FROM customer_ledger)
SELECT id, customer_id,
       CAST(CASE WHEN rn = 1 THEN 0 ELSE pb END + coalesce(debit, 0) - coalesce(credit, 0) AS DECIMAL(22,2))
         expected_balance, balance
FROM x
WHERE balance IS NULL OR balance IS DISTINCT FROM
      CAST(CASE WHEN rn = 1 THEN 0 ELSE pb END + coalesce(debit, 0) - coalesce(credit, 0) AS DECIMAL(22,2))"""


def stock_journal_chain_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.stock_journal_chain_check(load_tables(spark, root))


STOCK_JOURNAL_CHAIN_CHECK_SQL = """
WITH x AS (SELECT id, product_id, balance_after, quantity_in, quantity_out,
                  lag(balance_after) OVER (PARTITION BY product_id ORDER BY id) pb,
                  row_number() OVER (PARTITION BY product_id ORDER BY id) rn FROM stock_movements)
SELECT id, product_id,
       CAST(CASE WHEN rn = 1 THEN 0 ELSE pb END + coalesce(quantity_in, 0) - coalesce(quantity_out, 0)
            AS DECIMAL(22,2)) expected_balance, balance_after
FROM x
WHERE balance_after IS NULL OR balance_after IS DISTINCT FROM
      CAST(CASE WHEN rn = 1 THEN 0 ELSE pb END + coalesce(quantity_in, 0) - coalesce(quantity_out, 0)
           AS DECIMAL(22,2))"""


def current_stock_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.current_stock_check(load_tables(spark, root))


CURRENT_STOCK_CHECK_SQL = """
SELECT p.id product_id, p.current_stock, m.b journal_stock
FROM products p LEFT JOIN (SELECT product_id, arg_max(balance_after, id) b FROM stock_movements GROUP BY 1) m
  ON m.product_id = p.id
WHERE p.current_stock IS DISTINCT FROM coalesce(m.b, 0)"""


def stock_shortfall_replay(spark: SparkSession, root: str) -> DataFrame:
    return checks.stock_shortfall_replay(load_tables(spark, root))


STOCK_SHORTFALL_REPLAY_SQL = """
WITH x AS (SELECT id, product_id, quantity_out,
                  coalesce(sum(coalesce(quantity_in, 0) - coalesce(quantity_out, 0)) OVER
                    (PARTITION BY product_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) sb
           FROM stock_movements)
SELECT id, product_id, CAST(sb AS DECIMAL(22,2)) stock_before, quantity_out,
       CAST(quantity_out - sb AS DECIMAL(22,2)) shortfall
FROM x WHERE coalesce(quantity_out, 0) > 0 AND quantity_out > sb"""


def invoice_settlement_recompute(spark: SparkSession, root: str) -> DataFrame:
    return checks.invoice_settlement_recompute(load_tables(spark, root))


INVOICE_SETTLEMENT_RECOMPUTE_SQL = """
WITH cp AS (SELECT reference_id invoice_id, sum(credit) v FROM customer_ledger
            WHERE reference_type = 'SALE_INVOICE' GROUP BY 1),
     al AS (SELECT u.a.document_id invoice_id, sum(u.a.allocated_amount) v
            FROM payments p, unnest(p.allocations) u(a) WHERE p.payment_type = 'CUSTOMER_RECEIPT' GROUP BY 1),
     x AS (SELECT s.id, s.status, s.paid_amount, s.due_amount, coalesce(al.v, 0) alloc,
                  CAST(coalesce(cp.v, 0) + coalesce(al.v, 0) AS DECIMAL(22,2)) paid,
                  CAST(s.total_amount - (coalesce(cp.v, 0) + coalesce(al.v, 0)) AS DECIMAL(22,2)) due
           FROM sales_invoices s LEFT JOIN cp ON cp.invoice_id = s.id LEFT JOIN al ON al.invoice_id = s.id),
     y AS (SELECT *, CASE WHEN status = 'CANCELLED' OR alloc = 0 THEN status WHEN due <= 0 THEN 'PAID'
                          WHEN paid > 0 THEN 'PARTIAL' ELSE status END st FROM x)
SELECT id invoice_id, paid paid_amount, due due_amount, st status,
       paid IS NOT DISTINCT FROM paid_amount AND due IS NOT DISTINCT FROM due_amount
         AND st IS NOT DISTINCT FROM status matches
FROM y"""


def ledger_document_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.reconcile_ledgers(load_tables(spark, root))


LEDGER_DOCUMENT_RECONCILIATION_SQL = """
WITH due AS (
       SELECT 'customer' ledger, 'SALE_INVOICE' rt, id, customer_id party, total_amount amount FROM sales_invoices
       UNION ALL SELECT 'customer', 'SALES_INVOICE_CANCEL', id, customer_id, total_amount FROM sales_invoices
                 WHERE status = 'CANCELLED'
       UNION ALL SELECT 'customer', 'SALES_RETURN', id, customer_id, total_amount FROM sales_returns
       UNION ALL SELECT 'customer', 'CUSTOMER_PAYMENT', id, customer_id, amount FROM payments
                 WHERE payment_type = 'CUSTOMER_RECEIPT'
       UNION ALL SELECT 'supplier', 'PURCHASE_BILL', id, supplier_id, total_amount FROM purchase_bills
       UNION ALL SELECT 'supplier', 'PURCHASE_BILL_CANCEL', id, supplier_id, total_amount FROM purchase_bills
                 WHERE status = 'CANCELLED'
       UNION ALL SELECT 'supplier', 'SUPPLIER_PAYMENT', id, supplier_id, amount FROM payments
                 WHERE payment_type = 'SUPPLIER_PAYMENT'),
     entries AS (
       SELECT 'customer' ledger, reference_type rt, reference_id id, customer_id party, debit, credit FROM customer_ledger
       UNION ALL SELECT 'supplier', reference_type, reference_id, supplier_id, debit, credit FROM supplier_ledger),
     stored AS (
       SELECT ledger, rt, id, count(*) n, min(party) party,
              sum(CASE WHEN rt IN ('SALE_INVOICE', 'PURCHASE_BILL') THEN debit ELSE credit END) amount
       FROM entries GROUP BY ALL)
SELECT ledger, rt reference_type, id reference_id, d.amount expected_amount, s.amount posted_amount,
       CASE WHEN s.n IS NULL THEN 'missing' WHEN d.rt IS NULL THEN 'orphan' WHEN s.n > 1 THEN 'repeated'
            WHEN d.party IS DISTINCT FROM s.party THEN 'other_party' WHEN d.amount <> s.amount THEN 'amount'
            ELSE 'matched' END status
FROM due d FULL JOIN stored s USING (ledger, rt, id)"""


def stock_document_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.reconcile_stock(load_tables(spark, root))


STOCK_DOCUMENT_RECONCILIATION_SQL = """
WITH lines AS (
       SELECT 'SALE_INVOICE' rt, invoice_id id, product_id, -quantity q FROM sales_invoice_items
       UNION ALL SELECT 'SALES_INVOICE_CANCEL', invoice_id, product_id, quantity FROM sales_invoice_items
                 WHERE invoice_id IN (SELECT id FROM sales_invoices WHERE status = 'CANCELLED')
       UNION ALL SELECT 'PURCHASE_BILL', bill_id, product_id, quantity FROM purchase_bill_items
       UNION ALL SELECT 'PURCHASE_BILL_CANCEL', bill_id, product_id, -quantity FROM purchase_bill_items
                 WHERE bill_id IN (SELECT id FROM purchase_bills WHERE status = 'CANCELLED')
       UNION ALL SELECT 'SALES_RETURN', id, i.product_id, i.quantity FROM (SELECT id, unnest(items) i FROM sales_returns)
                 WHERE i.product_id IS NOT NULL AND i.quantity IS NOT NULL
       UNION ALL SELECT 'OPENING_STOCK', id, id, opening_stock FROM products WHERE opening_stock > 0),
     due AS (SELECT rt, id, product_id, sum(q) q FROM lines GROUP BY ALL),
     moved AS (SELECT reference_type rt, reference_id id, product_id, sum(quantity_in - quantity_out) q
               FROM stock_movements WHERE reference_type <> 'STOCK_ADJUSTMENT' GROUP BY ALL)
SELECT rt reference_type, id reference_id, product_id, d.q expected_quantity, m.q moved_quantity,
       CASE WHEN m.rt IS NULL THEN 'missing' WHEN d.rt IS NULL THEN 'orphan' WHEN d.q <> m.q THEN 'quantity'
            ELSE 'matched' END status
FROM due d FULL JOIN moved m USING (rt, id, product_id)"""
