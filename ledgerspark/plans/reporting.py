"""Ready-made reporting jobs over a snapshot folder.

Each job takes ``(spark, root)``, where ``root`` holds one Parquet file per
table, plus keyword parameters with the defaults a standard month-end run
uses. Jobs return lazy DataFrames; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import aging, reports
from ..operators.sides import PURCHASES, SALES
from ..sources.tables import load_tables

AGING_AS_OF = dt.date(2026, 6, 30)

AGING_DETAIL_CUSTOMERS_SQL = aging.AGING_DETAIL_CUSTOMERS_SQL.format(as_of=AGING_AS_OF)
AGING_DETAIL_SUPPLIERS_SQL = aging.AGING_DETAIL_SUPPLIERS_SQL.format(as_of=AGING_AS_OF)
AGING_SUMMARY_CUSTOMERS_SQL = aging.AGING_SUMMARY_CUSTOMERS_SQL.format(as_of=AGING_AS_OF)
AGING_SUMMARY_SUPPLIERS_SQL = aging.AGING_SUMMARY_SUPPLIERS_SQL.format(as_of=AGING_AS_OF)
AGING_BY_CUSTOMER_SQL = aging.AGING_BY_CUSTOMER_SQL.format(as_of=AGING_AS_OF)


def aging_detail_customers(spark: SparkSession, root: str, as_of: dt.date = AGING_AS_OF) -> DataFrame:
    return aging.aging_detail(load_tables(spark, root), SALES, as_of)


def aging_detail_suppliers(spark: SparkSession, root: str, as_of: dt.date = AGING_AS_OF) -> DataFrame:
    return aging.aging_detail(load_tables(spark, root), PURCHASES, as_of)


def aging_summary_customers(spark: SparkSession, root: str, as_of: dt.date = AGING_AS_OF) -> DataFrame:
    return aging.aging_summary(load_tables(spark, root), SALES, as_of)


def aging_summary_suppliers(spark: SparkSession, root: str, as_of: dt.date = AGING_AS_OF) -> DataFrame:
    return aging.aging_summary(load_tables(spark, root), PURCHASES, as_of)


def aging_by_customer(spark: SparkSession, root: str, as_of: dt.date = AGING_AS_OF) -> DataFrame:
    return aging.aging_by_party(load_tables(spark, root), SALES, as_of)


# ---------------------------------------------------------------- period reports

PERIOD_FROM = dt.date(2025, 1, 1)
PERIOD_TO = dt.date(2025, 12, 31)
SERIES_AS_OF = dt.date(2026, 6, 15)
LIVE = "status IS DISTINCT FROM 'CANCELLED'"


def profit_and_loss(spark: SparkSession, root: str, from_date: dt.date = PERIOD_FROM,
                    to_date: dt.date = PERIOD_TO) -> DataFrame:
    return reports.profit_and_loss(load_tables(spark, root), from_date, to_date)


PROFIT_AND_LOSS_SQL = f"""
WITH s AS (SELECT coalesce(sum(total_amount), 0) v FROM sales_invoices
           WHERE {LIVE} AND invoice_date BETWEEN DATE '{PERIOD_FROM}' AND DATE '{PERIOD_TO}'),
     r AS (SELECT coalesce(sum(total_amount), 0) v FROM sales_returns
           WHERE return_date BETWEEN DATE '{PERIOD_FROM}' AND DATE '{PERIOD_TO}'),
     p AS (SELECT coalesce(sum(total_amount), 0) v FROM purchase_bills
           WHERE {LIVE} AND bill_date BETWEEN DATE '{PERIOD_FROM}' AND DATE '{PERIOD_TO}'),
     e AS (SELECT coalesce(sum(amount), 0) v FROM expenses
           WHERE expense_date BETWEEN DATE '{PERIOD_FROM}' AND DATE '{PERIOD_TO}')
SELECT CAST(s.v AS DECIMAL(22,2)) sales, CAST(r.v AS DECIMAL(22,2)) sales_returns,
       CAST(s.v - r.v AS DECIMAL(22,2)) net_sales, CAST(p.v AS DECIMAL(22,2)) purchases,
       CAST(0 AS DECIMAL(22,2)) purchase_returns, CAST(p.v AS DECIMAL(22,2)) net_purchases,
       CAST(s.v - r.v - p.v AS DECIMAL(22,2)) gross_profit, CAST(e.v AS DECIMAL(22,2)) expenses,
       CAST(s.v - r.v - p.v - e.v AS DECIMAL(22,2)) net_profit
FROM s, r, p, e"""


def expense_breakdown(spark: SparkSession, root: str, from_date: dt.date = PERIOD_FROM,
                      to_date: dt.date = PERIOD_TO) -> DataFrame:
    return reports.expense_breakdown(load_tables(spark, root), from_date, to_date)


EXPENSE_BREAKDOWN_SQL = f"""
SELECT category, CAST(sum(amount) AS DECIMAL(22,2)) total_amount, count(*) expense_count,
       CAST(row_number() OVER (ORDER BY sum(amount) DESC, category COLLATE "C") AS INTEGER) rank_no
FROM expenses WHERE expense_date BETWEEN DATE '{PERIOD_FROM}' AND DATE '{PERIOD_TO}' GROUP BY category"""


def dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.dashboard_summary(load_tables(spark, root))


_LOW = "is_active AND min_stock_alert > 0 AND current_stock <= min_stock_alert"

DASHBOARD_SUMMARY_SQL = f"""
SELECT (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) FROM sales_invoices WHERE {LIVE}) total_sales,
       (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) FROM purchase_bills WHERE {LIVE}) total_purchases,
       (SELECT CAST(coalesce(sum(due_amount), 0) AS DECIMAL(22,2)) FROM sales_invoices WHERE {LIVE}) total_customer_due,
       (SELECT CAST(coalesce(sum(due_amount), 0) AS DECIMAL(22,2)) FROM purchase_bills WHERE {LIVE}) total_supplier_due,
       (SELECT count(*) FROM products WHERE {_LOW}) low_stock_count"""


def today_totals(spark: SparkSession, root: str, as_of: dt.date = SERIES_AS_OF) -> DataFrame:
    return reports.today_totals(load_tables(spark, root), as_of)


TODAY_TOTALS_SQL = f"""
SELECT (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) FROM sales_invoices
        WHERE {LIVE} AND invoice_date = DATE '{SERIES_AS_OF}') today_sales,
       (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) FROM purchase_bills
        WHERE {LIVE} AND bill_date = DATE '{SERIES_AS_OF}') today_purchases,
       (SELECT CAST(coalesce(sum(due_amount), 0) AS DECIMAL(22,2)) FROM sales_invoices WHERE {LIVE}) receivables,
       (SELECT CAST(coalesce(sum(due_amount), 0) AS DECIMAL(22,2)) FROM purchase_bills WHERE {LIVE}) payables,
       (SELECT count(*) FROM products WHERE {_LOW}) low_stock_count"""


def period_totals(spark: SparkSession, root: str, from_date: dt.date = PERIOD_FROM,
                  to_date: dt.date = PERIOD_TO) -> DataFrame:
    return reports.period_totals(load_tables(spark, root), from_date, to_date)


PERIOD_TOTALS_SQL = f"""
WITH s AS (SELECT coalesce(sum(total_amount), 0) t, coalesce(sum(paid_amount), 0) p, coalesce(sum(due_amount), 0) d,
                  count(*) n FROM sales_invoices
           WHERE {LIVE} AND invoice_date BETWEEN DATE '{PERIOD_FROM}' AND DATE '{PERIOD_TO}'),
     b AS (SELECT coalesce(sum(total_amount), 0) t, coalesce(sum(paid_amount), 0) p, coalesce(sum(due_amount), 0) d,
                  count(*) n FROM purchase_bills
           WHERE {LIVE} AND bill_date BETWEEN DATE '{PERIOD_FROM}' AND DATE '{PERIOD_TO}'),
     e AS (SELECT coalesce(sum(amount), 0) t, count(*) n FROM expenses
           WHERE expense_date BETWEEN DATE '{PERIOD_FROM}' AND DATE '{PERIOD_TO}')
SELECT CAST(s.t AS DECIMAL(22,2)), CAST(s.p AS DECIMAL(22,2)), CAST(s.d AS DECIMAL(22,2)), s.n,
       CAST(b.t AS DECIMAL(22,2)), CAST(b.p AS DECIMAL(22,2)), CAST(b.d AS DECIMAL(22,2)), b.n,
       CAST(e.t AS DECIMAL(22,2)), e.n, CAST(s.t - b.t AS DECIMAL(22,2)), CAST(s.t - b.t - e.t AS DECIMAL(22,2))
FROM s, b, e"""


def outstanding_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.outstanding_totals(load_tables(spark, root))


OUTSTANDING_TOTALS_SQL = f"""
SELECT 'sales' side, CAST(coalesce(sum(due_amount), 0) AS DECIMAL(22,2)) open_due, count(*) open_count
FROM sales_invoices WHERE {LIVE} AND due_amount > 0
UNION ALL
SELECT 'purchases', CAST(coalesce(sum(due_amount), 0) AS DECIMAL(22,2)), count(*)
FROM purchase_bills WHERE {LIVE} AND due_amount > 0"""


def monthly_sales_series(spark: SparkSession, root: str, as_of: dt.date = SERIES_AS_OF) -> DataFrame:
    return reports.monthly_series(load_tables(spark, root), SALES, as_of)


def monthly_purchase_series(spark: SparkSession, root: str, as_of: dt.date = SERIES_AS_OF) -> DataFrame:
    return reports.monthly_series(load_tables(spark, root), PURCHASES, as_of)


def _series_sql(table: str, date_col: str) -> str:
    return f"""
WITH spine AS (SELECT CAST(m AS DATE) month_start FROM generate_series(
                 date_trunc('month', DATE '{SERIES_AS_OF}') - INTERVAL 5 MONTH,
                 date_trunc('month', DATE '{SERIES_AS_OF}'), INTERVAL 1 MONTH) g(m)),
     agg AS (SELECT CAST(date_trunc('month', {date_col}) AS DATE) month_start, sum(total_amount) total, count(*) n
             FROM {table} WHERE {LIVE} GROUP BY 1)
SELECT spine.month_start, strftime(spine.month_start, '%b %Y') label,
       CAST(coalesce(agg.total, 0) AS DECIMAL(22,2)) total, coalesce(agg.n, 0) document_count
FROM spine LEFT JOIN agg USING (month_start)"""


MONTHLY_SALES_SERIES_SQL = _series_sql("sales_invoices", "invoice_date")
MONTHLY_PURCHASE_SERIES_SQL = _series_sql("purchase_bills", "bill_date")


def monthly_trend(spark: SparkSession, root: str, as_of: dt.date = SERIES_AS_OF) -> DataFrame:
    return reports.monthly_trend(load_tables(spark, root), as_of)


MONTHLY_TREND_SQL = f"""
SELECT s.month_start, strftime(s.month_start, '%b %y') label, s.total sales, p.total purchases
FROM ({MONTHLY_SALES_SERIES_SQL}) s JOIN ({MONTHLY_PURCHASE_SERIES_SQL}) p USING (month_start)"""


def top_products(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return reports.top_products(load_tables(spark, root), k)


TOP_PRODUCTS_SQL = f"""
WITH sold AS (SELECT i.product_id, sum(i.quantity) total_sold FROM sales_invoice_items i
              WHERE i.invoice_id IN (SELECT id FROM sales_invoices WHERE {LIVE}) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_sold DESC, p.title COLLATE "C", p.id) AS INTEGER) rank_no,
       p.id product_id, p.product_code, p.title, CAST(total_sold AS DECIMAL(22,2)) total_sold
FROM sold JOIN products p ON p.id = sold.product_id
ORDER BY rank_no LIMIT 5"""


def top_products_period(spark: SparkSession, root: str, from_date: dt.date = PERIOD_FROM,
                        to_date: dt.date = PERIOD_TO, k: int = 5) -> DataFrame:
    return reports.top_products_period(load_tables(spark, root), from_date, to_date, k)


TOP_PRODUCTS_PERIOD_SQL = f"""
WITH sold AS (SELECT i.product_id, sum(i.quantity) q, sum(i.line_total) r FROM sales_invoice_items i
              WHERE i.invoice_id IN (SELECT id FROM sales_invoices WHERE {LIVE}
                                     AND invoice_date BETWEEN DATE '{PERIOD_FROM}' AND DATE '{PERIOD_TO}')
              GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY q DESC, p.title COLLATE "C", p.id) AS INTEGER) rank_no,
       p.id product_id, p.product_code, p.title, CAST(q AS DECIMAL(22,2)) total_qty,
       CAST(r AS DECIMAL(22,2)) total_revenue
FROM sold JOIN products p ON p.id = sold.product_id
ORDER BY rank_no LIMIT 5"""


def top_customers(spark: SparkSession, root: str, from_date: dt.date = PERIOD_FROM,
                  to_date: dt.date = PERIOD_TO, k: int = 5) -> DataFrame:
    return reports.top_customers(load_tables(spark, root), from_date, to_date, k)


TOP_CUSTOMERS_SQL = f"""
WITH per AS (SELECT customer_id, sum(total_amount) s, count(*) n FROM sales_invoices
             WHERE {LIVE} AND invoice_date BETWEEN DATE '{PERIOD_FROM}' AND DATE '{PERIOD_TO}' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY s DESC, c.id) AS INTEGER) rank_no, c.id customer_id, c.customer_code,
       c.customer_name, CAST(s AS DECIMAL(22,2)) total_sales, n invoice_count
FROM per JOIN customers c ON c.id = per.customer_id
ORDER BY rank_no LIMIT 5"""


def low_stock(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return reports.low_stock(load_tables(spark, root), k)


LOW_STOCK_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY current_stock, title COLLATE "C", id) AS INTEGER) rank_no, id,
       product_code, title, category, sku, unit, current_stock, min_stock_alert, sale_price, purchase_price
FROM products WHERE {_LOW} ORDER BY rank_no LIMIT 20"""


def stock_valuation(spark: SparkSession, root: str) -> DataFrame:
    return reports.stock_valuation(load_tables(spark, root))


STOCK_VALUATION_SQL = """
SELECT id, product_code, title, unit, opening_stock, opening_stock_rate,
       CAST(opening_stock * opening_stock_rate AS DECIMAL(25,4)) opening_value, current_stock, purchase_price,
       CAST(current_stock * purchase_price AS DECIMAL(25,4)) current_value
FROM products WHERE is_active"""


def product_categories(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_categories(load_tables(spark, root))


PRODUCT_CATEGORIES_SQL = """
SELECT category, CAST(row_number() OVER (ORDER BY category COLLATE "C") AS INTEGER) position_no
FROM (SELECT DISTINCT category FROM products WHERE is_active AND category IS NOT NULL AND category <> '')"""


def product_sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_sales_by_month(load_tables(spark, root))


PRODUCT_SALES_BY_MONTH_SQL = f"""
SELECT i.product_id, CAST(date_trunc('month', s.invoice_date) AS DATE) month_start,
       CAST(sum(i.quantity) AS DECIMAL(22,2)) quantity, CAST(sum(i.line_total) AS DECIMAL(22,2)) revenue,
       count(*) line_count, count(DISTINCT i.invoice_id) invoice_count
FROM sales_invoice_items i JOIN sales_invoices s ON s.id = i.invoice_id
WHERE s.{LIVE} GROUP BY 1, 2"""


def customer_sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_sales_by_month(load_tables(spark, root))


CUSTOMER_SALES_BY_MONTH_SQL = f"""
SELECT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) month_start,
       CAST(sum(total_amount) AS DECIMAL(22,2)) total, CAST(sum(due_amount) AS DECIMAL(22,2)) due,
       count(*) invoice_count
FROM sales_invoices WHERE {LIVE} GROUP BY 1, 2"""


def stock_flow_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.stock_flow_by_month(load_tables(spark, root))


STOCK_FLOW_BY_MONTH_SQL = """
SELECT product_id, CAST(date_trunc('month', created_at) AS DATE) month_start, movement_type,
       CAST(coalesce(sum(quantity_in), 0) AS DECIMAL(22,2)) quantity_in,
       CAST(coalesce(sum(quantity_out), 0) AS DECIMAL(22,2)) quantity_out, count(*) movement_count
FROM stock_movements GROUP BY 1, 2, 3"""


def collections_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.collections_by_month(load_tables(spark, root))


COLLECTIONS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', payment_date) AS DATE) month_start, payment_type, payment_method,
       CAST(sum(amount) AS DECIMAL(22,2)) amount, count(*) payment_count
FROM payments GROUP BY 1, 2, 3"""


def invoice_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return reports.invoice_lifecycle(load_tables(spark, root))


_RECEIPT_ALLOCS = """(SELECT p.id payment_id, p.payment_date, a.document_id, a.allocated_amount
                      FROM payments p, unnest(p.allocations) u(a) WHERE p.payment_type = 'CUSTOMER_RECEIPT')"""

INVOICE_LIFECYCLE_SQL = f"""
WITH cp AS (SELECT reference_id invoice_id, sum(credit) v FROM customer_ledger
            WHERE reference_type = 'SALE_INVOICE' GROUP BY 1),
     rc AS (SELECT document_id invoice_id, sum(allocated_amount) v, count(*) n, max(payment_date) d
            FROM {_RECEIPT_ALLOCS} x GROUP BY 1),
     rt AS (SELECT invoice_id, sum(total_amount) v, count(*) n FROM sales_returns GROUP BY 1)
SELECT s.id invoice_id, s.customer_id, s.total_amount, CAST(coalesce(cp.v, 0) AS DECIMAL(22,2)) creation_paid,
       CAST(coalesce(rc.v, 0) AS DECIMAL(22,2)) receipts_total, coalesce(rc.n, 0) receipt_count,
       rc.d last_payment_date, CAST(coalesce(rt.v, 0) AS DECIMAL(22,2)) returns_total, coalesce(rt.n, 0) return_count,
       coalesce(s.status = 'CANCELLED', false) cancelled
FROM sales_invoices s LEFT JOIN cp ON cp.invoice_id = s.id LEFT JOIN rc ON rc.invoice_id = s.id
LEFT JOIN rt ON rt.invoice_id = s.id"""


def product_returns_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_returns_summary(load_tables(spark, root))


PRODUCT_RETURNS_SUMMARY_SQL = f"""
WITH x AS (
  SELECT i.product_id, i.quantity sq, 0 rq, 0 rv FROM sales_invoice_items i
  WHERE i.invoice_id IN (SELECT id FROM sales_invoices WHERE {LIVE})
  UNION ALL
  SELECT u.i.product_id, 0, coalesce(u.i.quantity, 0), coalesce(u.i.line_total, 0)
  FROM sales_returns r, unnest(r.items) u(i))
SELECT product_id, CAST(coalesce(sum(sq), 0) AS DECIMAL(22,2)) sold_qty,
       CAST(coalesce(sum(rq), 0) AS DECIMAL(22,2)) returned_qty,
       CAST(coalesce(sum(rv), 0) AS DECIMAL(22,2)) returned_value
FROM x GROUP BY 1"""


def dashboard_analytics(spark: SparkSession, root: str, as_of: dt.date = SERIES_AS_OF) -> DataFrame:
    return reports.dashboard_analytics(load_tables(spark, root), as_of)


def dashboard_overview(spark: SparkSession, root: str, as_of: dt.date = SERIES_AS_OF) -> DataFrame:
    return reports.dashboard_overview(load_tables(spark, root), as_of)
