"""Ready-made jobs for registers, statements, master-data listings and open items.

Each job takes ``(spark, root)`` and returns a lazy DataFrame; the SQL
constants beside them state the same results in DuckDB's dialect and serve as
test oracles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import ledger, masterdata, registers
from ..operators.sides import PURCHASES, SALES
from ..sources.tables import load_tables

PERIOD_FROM = dt.date(2025, 1, 1)
PERIOD_TO = dt.date(2025, 12, 31)
LIVE = "status IS DISTINCT FROM 'CANCELLED'"

# ---------------------------------------------------------------- master data


def customer_list(spark: SparkSession, root: str) -> DataFrame:
    return masterdata.list_master(load_tables(spark, root), "customers")


def supplier_list(spark: SparkSession, root: str) -> DataFrame:
    return masterdata.list_master(load_tables(spark, root), "suppliers")


def product_list(spark: SparkSession, root: str) -> DataFrame:
    return masterdata.list_master(load_tables(spark, root), "products")


CUSTOMER_LIST_SQL = "SELECT * FROM customers"
SUPPLIER_LIST_SQL = "SELECT * FROM suppliers"
PRODUCT_LIST_SQL = f"SELECT {', '.join(masterdata.PRODUCT_LIST_COLUMNS)} FROM products"


def normalize_customer_records(spark: SparkSession, root: str) -> DataFrame:
    return masterdata.normalize_party_records(load_tables(spark, root), SALES)


_WS = r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

NORMALIZE_CUSTOMER_RECORDS_SQL = f"""
SELECT id, regexp_replace(customer_name, '^{_WS}+|{_WS}+$', '', 'g') customer_name,
       nullif(phone, '') phone, nullif(email, '') email, nullif(address, '') address,
       CAST(coalesce(opening_balance, 0) AS DECIMAL(12,2)) opening_balance,
       coalesce(regexp_replace(customer_name, '^{_WS}+|{_WS}+$', '', 'g') = '', true) name_blank
FROM customers"""


def customer_deletion_check(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return masterdata.deletion_check(t, SALES, t.customer_ledger)


def supplier_deletion_check(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return masterdata.deletion_check(t, PURCHASES, t.supplier_ledger)


CUSTOMER_DELETION_CHECK_SQL = """
SELECT c.id customer_id,
       CASE WHEN EXISTS (SELECT 1 FROM sales_invoices s WHERE s.customer_id = c.id) THEN 'has_documents'
            WHEN EXISTS (SELECT 1 FROM customer_ledger l WHERE l.customer_id = c.id) THEN 'has_ledger' END reason
FROM customers c"""

SUPPLIER_DELETION_CHECK_SQL = """
SELECT s.id supplier_id,
       CASE WHEN EXISTS (SELECT 1 FROM purchase_bills b WHERE b.supplier_id = s.id) THEN 'has_documents' END reason
FROM suppliers s"""


def opening_stock_movements(spark: SparkSession, root: str) -> DataFrame:
    return masterdata.opening_stock_movements(load_tables(spark, root).products)


OPENING_STOCK_MOVEMENTS_SQL = """
SELECT id product_id, 'IN' movement_type, 'OPENING_STOCK' reference_type, id reference_id,
       opening_stock quantity_in, CAST(0 AS DECIMAL(12,2)) quantity_out, opening_stock balance_after,
       'Opening stock' remarks
FROM products WHERE opening_stock > 0"""

# ---------------------------------------------------------------- registers


def invoice_register(spark: SparkSession, root: str) -> DataFrame:
    return registers.document_register(load_tables(spark, root), SALES)


def bill_register(spark: SparkSession, root: str) -> DataFrame:
    return registers.document_register(load_tables(spark, root), PURCHASES)


INVOICE_REGISTER_SQL = """
SELECT s.id, s.invoice_no, s.customer_id, c.customer_name, s.invoice_date, s.subtotal, s.tax_amount,
       s.discount_amount, s.total_amount, s.paid_amount, s.due_amount, s.status, s.notes, s.created_at,
       s.invoice_type
FROM sales_invoices s JOIN customers c ON c.id = s.customer_id"""

BILL_REGISTER_SQL = """
SELECT b.id, b.bill_no, b.supplier_id, s.supplier_name, b.bill_date, b.subtotal, b.tax_amount,
       b.discount_amount, b.total_amount, b.paid_amount, b.due_amount, b.status, b.notes, b.created_at
FROM purchase_bills b JOIN suppliers s ON s.id = b.supplier_id"""


def invoice_detail(spark: SparkSession, root: str) -> DataFrame:
    return registers.invoice_detail(load_tables(spark, root))


INVOICE_DETAIL_SQL = """
SELECT s.id invoice_id, s.invoice_no, s.invoice_date, s.invoice_type, s.status, s.total_amount, c.customer_name,
       c.customer_code, c.phone, c.address, row_number() OVER (PARTITION BY i.invoice_id ORDER BY i.id) line_no,
       i.id line_id, p.product_code, p.title, i.quantity, i.unit_price, i.tax_percent, i.tax_amount, i.line_total
FROM sales_invoice_items i JOIN sales_invoices s ON s.id = i.invoice_id JOIN customers c ON c.id = s.customer_id
LEFT JOIN products p ON p.id = i.product_id"""


def bill_detail(spark: SparkSession, root: str) -> DataFrame:
    return registers.bill_detail(load_tables(spark, root))


BILL_DETAIL_SQL = """
SELECT b.id bill_id, b.bill_no, b.bill_date, b.status, b.total_amount, s.supplier_name, s.supplier_code, s.phone, s.address,
       row_number() OVER (PARTITION BY i.bill_id ORDER BY i.id) line_no, i.id line_id, p.product_code, p.title, i.quantity,
       i.unit_cost, i.tax_percent, i.tax_amount, i.line_total
FROM purchase_bill_items i JOIN purchase_bills b ON b.id = i.bill_id JOIN suppliers s ON s.id = b.supplier_id
LEFT JOIN products p ON p.id = i.product_id"""


def expense_register(spark: SparkSession, root: str) -> DataFrame:
    return registers.expense_register(load_tables(spark, root))


EXPENSE_REGISTER_SQL = """
SELECT row_number() OVER (ORDER BY expense_date DESC, id DESC) register_no, id, category, description, amount,
       expense_date, payment_method, reference_no, notes, created_by
FROM expenses"""


def payment_register(spark: SparkSession, root: str) -> DataFrame:
    return registers.payment_register(load_tables(spark, root))


PAYMENT_REGISTER_SQL = """
SELECT p.id, p.payment_type, p.reference_type, p.customer_id, c.customer_name, p.supplier_id, s.supplier_name,
       p.amount, p.payment_method, p.payment_date, p.reference_no, p.remarks,
       CAST(coalesce(len(p.allocations), 0) AS INTEGER) allocation_count
FROM payments p LEFT JOIN customers c ON c.id = p.customer_id LEFT JOIN suppliers s ON s.id = p.supplier_id"""


def invoice_payment_history(spark: SparkSession, root: str) -> DataFrame:
    return registers.invoice_payment_history(load_tables(spark, root))


INVOICE_PAYMENT_HISTORY_SQL = """
SELECT p.id payment_id, CAST(u.n AS INTEGER) alloc_no, p.allocations[u.n].document_id invoice_id,
       p.allocations[u.n].allocated_amount allocated_amount, p.allocations[u.n].created_at allocated_at,
       p.payment_date, p.payment_method, p.reference_no, p.remarks
FROM payments p, range(1, len(p.allocations) + 1) u(n)
WHERE p.payment_type = 'CUSTOMER_RECEIPT'"""


def stock_movement_register(spark: SparkSession, root: str) -> DataFrame:
    return registers.stock_movement_register(load_tables(spark, root))


STOCK_MOVEMENT_REGISTER_SQL = """
SELECT m.id, m.product_id, p.product_code, p.title, m.movement_type, m.reference_type, m.reference_id,
       m.quantity_in, m.quantity_out, m.balance_after, m.remarks, m.created_by, m.created_at
FROM stock_movements m JOIN products p ON p.id = m.product_id"""


def product_stock_card(spark: SparkSession, root: str) -> DataFrame:
    return registers.product_stock_card(load_tables(spark, root))


PRODUCT_STOCK_CARD_SQL = """
SELECT p.id product_id, p.product_code, p.title, p.current_stock,
       CASE WHEN m.id IS NOT NULL THEN row_number() OVER (PARTITION BY p.id, m.id IS NULL ORDER BY m.id DESC) END
         card_line,
       m.id movement_id, m.movement_type, m.reference_type, m.reference_id, m.quantity_in, m.quantity_out,
       m.balance_after, m.created_at
FROM products p LEFT JOIN stock_movements m ON m.product_id = p.id"""


def recent_invoices(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return registers.recent_documents(load_tables(spark, root), SALES, k)


def recent_bills(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return registers.recent_documents(load_tables(spark, root), PURCHASES, k)


def recent_payments(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    return registers.recent_payments(load_tables(spark, root), k)


RECENT_INVOICES_SQL = """
SELECT s.id, s.invoice_no, s.invoice_date, s.total_amount, s.paid_amount, s.due_amount, s.status, c.customer_name
FROM (SELECT * FROM sales_invoices ORDER BY id DESC LIMIT 10) s JOIN customers c ON c.id = s.customer_id"""

RECENT_BILLS_SQL = """
SELECT b.id, b.bill_no, b.bill_date, b.total_amount, b.paid_amount, b.due_amount, b.status, s.supplier_name
FROM (SELECT * FROM purchase_bills ORDER BY id DESC LIMIT 10) b JOIN suppliers s ON s.id = b.supplier_id"""

RECENT_PAYMENTS_SQL = """
SELECT p.id, p.payment_type, p.payment_date, p.amount, p.payment_method, c.customer_name, s.supplier_name
FROM (SELECT * FROM payments ORDER BY id DESC LIMIT 8) p LEFT JOIN customers c ON c.id = p.customer_id
LEFT JOIN suppliers s ON s.id = p.supplier_id"""


def open_items_customers(spark: SparkSession, root: str) -> DataFrame:
    return registers.open_items(load_tables(spark, root), SALES)


def open_items_suppliers(spark: SparkSession, root: str) -> DataFrame:
    return registers.open_items(load_tables(spark, root), PURCHASES)


OPEN_ITEMS_CUSTOMERS_SQL = f"""
SELECT id, customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY invoice_date, id) item_no, invoice_no,
       invoice_date, total_amount, paid_amount, due_amount, status
FROM sales_invoices WHERE {LIVE} AND due_amount > 0"""

OPEN_ITEMS_SUPPLIERS_SQL = f"""
SELECT id, supplier_id, row_number() OVER (PARTITION BY supplier_id ORDER BY bill_date, id) item_no, bill_no,
       bill_date, total_amount, paid_amount, due_amount, status
FROM purchase_bills WHERE {LIVE} AND due_amount > 0"""

# ---------------------------------------------------------------- party journals


def customer_balances(spark: SparkSession, root: str) -> DataFrame:
    return ledger.party_balances(load_tables(spark, root), SALES)


CUSTOMER_BALANCES_SQL = """
SELECT c.id customer_id, c.customer_code, c.customer_name,
       CAST(coalesce(l.b, c.opening_balance, 0) AS DECIMAL(12,2)) current_balance
FROM customers c LEFT JOIN (SELECT customer_id, arg_max(balance, (entry_date, id)) b FROM customer_ledger
                            GROUP BY 1) l ON l.customer_id = c.id"""


def customer_opening_balance(spark: SparkSession, root: str, from_date: dt.date = PERIOD_FROM) -> DataFrame:
    return ledger.period_opening_balance(load_tables(spark, root), SALES, from_date)


CUSTOMER_OPENING_BALANCE_SQL = f"""
SELECT c.id customer_id, CAST(coalesce(l.b, c.opening_balance, 0) AS DECIMAL(12,2)) opening_balance
FROM customers c LEFT JOIN (SELECT customer_id, arg_max(balance, (entry_date, id)) b FROM customer_ledger
                            WHERE entry_date < DATE '{PERIOD_FROM}' GROUP BY 1) l ON l.customer_id = c.id"""


def customer_statement_summary(spark: SparkSession, root: str, from_date: dt.date = PERIOD_FROM,
                               to_date: dt.date = PERIOD_TO) -> DataFrame:
    return ledger.statement_summary(load_tables(spark, root), SALES, from_date, to_date)


CUSTOMER_STATEMENT_SUMMARY_SQL = f"""
WITH o AS ({CUSTOMER_OPENING_BALANCE_SQL}),
     e AS (SELECT customer_id, sum(coalesce(debit, 0)) d, sum(coalesce(credit, 0)) c, count(*) n,
                  arg_max(balance, (entry_date, id)) last_b
           FROM customer_ledger WHERE entry_date BETWEEN DATE '{PERIOD_FROM}' AND DATE '{PERIOD_TO}' GROUP BY 1)
SELECT o.customer_id, o.opening_balance, CAST(coalesce(e.d, 0) AS DECIMAL(22,2)) total_debit,
       CAST(coalesce(e.c, 0) AS DECIMAL(22,2)) total_credit,
       CAST(CASE WHEN e.n > 0 THEN e.last_b ELSE o.opening_balance END AS DECIMAL(12,2)) closing_balance,
       coalesce(e.n, 0) entry_count
FROM o LEFT JOIN e USING (customer_id)"""


def customer_statement_lines(spark: SparkSession, root: str, from_date: dt.date = PERIOD_FROM,
                             to_date: dt.date = PERIOD_TO) -> DataFrame:
    return ledger.statement_lines(load_tables(spark, root), SALES, from_date, to_date)


CUSTOMER_STATEMENT_LINES_SQL = f"""
SELECT l.id, l.customer_id, c.customer_name,
       row_number() OVER (PARTITION BY l.customer_id ORDER BY l.entry_date, l.id) line_no, l.entry_date,
       l.reference_type, l.reference_id, l.debit, l.credit, l.balance, l.remarks
FROM customer_ledger l LEFT JOIN customers c ON c.id = l.customer_id
WHERE l.entry_date BETWEEN DATE '{PERIOD_FROM}' AND DATE '{PERIOD_TO}'"""


def receivables_rollforward(spark: SparkSession, root: str) -> DataFrame:
    return ledger.rollforward(load_tables(spark, root), SALES)


RECEIVABLES_ROLLFORWARD_SQL = """
SELECT customer_id, CAST(date_trunc('month', entry_date) AS DATE) month_start,
       CAST(coalesce(sum(coalesce(debit, 0)), 0) AS DECIMAL(22,2)) debit,
       CAST(coalesce(sum(coalesce(credit, 0)), 0) AS DECIMAL(22,2)) credit, count(*) entry_count,
       CAST(arg_max(balance, (entry_date, id)) AS DECIMAL(12,2)) closing_balance
FROM customer_ledger GROUP BY 1, 2"""


def supplier_balances(spark: SparkSession, root: str, from_date: dt.date = PERIOD_FROM,
                      to_date: dt.date = PERIOD_TO) -> DataFrame:
    return ledger.supplier_balances(load_tables(spark, root), from_date, to_date)
