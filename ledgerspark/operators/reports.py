"""Period and all-time business reports: P&L, KPIs, monthly series, rankings, stock reports.

Scalar reports are one conditional aggregate per fact table (one scan each,
partial aggregation on the executors) joined as single rows. Rankings use
``orderBy(...).limit(k)``, which plans a distributed top-k, and number only
the k survivors. Monthly series left-join a small month spine to a monthly
aggregate that was computed before the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import BALANCE
from ..sources.tables import Tables
from .sides import PURCHASES, SALES, Side, is_live

def _zero() -> F.Column:
    return F.lit(0).cast(BALANCE)


def _sum0(c) -> F.Column:
    return F.coalesce(F.sum(c), _zero()).cast(BALANCE)


def _in_range(col: str, from_date: dt.date, to_date: dt.date) -> F.Column:
    return (F.col(col) >= F.lit(from_date)) & (F.col(col) <= F.lit(to_date))


def _live_docs(t: Tables, side: Side) -> DataFrame:
    return side.documents(t).filter(is_live())


def _low_stock_filter() -> F.Column:
    return (F.col("is_active") == F.lit(True)) & (F.col("min_stock_alert") > 0) & \
        (F.col("current_stock") <= F.col("min_stock_alert"))


def low_stock_count(t: Tables) -> DataFrame:
    return t.products.filter(_low_stock_filter()).agg(F.count(F.lit(1)).alias("low_stock_count"))


def profit_and_loss(t: Tables, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Live sales net of sales returns, live purchases net of purchase returns, expenses."""
    sales = _live_docs(t, SALES).filter(_in_range("invoice_date", from_date, to_date)) \
        .agg(_sum0("total_amount").alias("sales"))
    sret = t.sales_returns.filter(_in_range("return_date", from_date, to_date)) \
        .agg(_sum0("total_amount").alias("sales_returns"))
    purchases = _live_docs(t, PURCHASES).filter(_in_range("bill_date", from_date, to_date)) \
        .agg(_sum0("total_amount").alias("purchases"))
    pret = t.purchase_returns.filter(_in_range("return_date", from_date, to_date)) \
        .agg(_sum0("total_amount").alias("purchase_returns"))
    exp = t.expenses.filter(_in_range("expense_date", from_date, to_date)).agg(_sum0("amount").alias("expenses"))
    row = sales.crossJoin(sret).crossJoin(purchases).crossJoin(pret).crossJoin(exp)
    net_sales = (F.col("sales") - F.col("sales_returns")).cast(BALANCE)
    net_purchases = (F.col("purchases") - F.col("purchase_returns")).cast(BALANCE)
    gross = (net_sales - net_purchases).cast(BALANCE)
    return row.select("sales", "sales_returns", net_sales.alias("net_sales"), "purchases", "purchase_returns",
                      net_purchases.alias("net_purchases"), gross.alias("gross_profit"), "expenses",
                      (gross - F.col("expenses")).cast(BALANCE).alias("net_profit"))


def expense_breakdown(t: Tables, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Expense total and count per category in the period, ranked by total (ties by category)."""
    agg = (t.expenses.filter(_in_range("expense_date", from_date, to_date))
           .groupBy("category").agg(F.sum("amount").cast(BALANCE).alias("total_amount"),
                                    F.count(F.lit(1)).alias("expense_count")))
    # One row per distinct category: a short list, so one ordered window is fine.
    w = Window.orderBy(F.col("total_amount").desc(), F.col("category").asc())
    return agg.withColumn("rank_no", F.row_number().over(w).cast("int"))


def dashboard_summary(t: Tables) -> DataFrame:
    """All-time live sales and purchases, their dues, and the uncapped low-stock count."""
    s = _live_docs(t, SALES).agg(_sum0("total_amount").alias("total_sales"),
                                 _sum0("due_amount").alias("total_customer_due"))
    p = _live_docs(t, PURCHASES).agg(_sum0("total_amount").alias("total_purchases"),
                                     _sum0("due_amount").alias("total_supplier_due"))
    return s.crossJoin(p).crossJoin(low_stock_count(t)).select(
        "total_sales", "total_purchases", "total_customer_due", "total_supplier_due", "low_stock_count")


def today_totals(t: Tables, as_of: dt.date) -> DataFrame:
    """Live sales and purchases dated ``as_of``, all open receivables and payables, low-stock count."""
    day = F.lit(as_of)
    s = _live_docs(t, SALES).agg(_sum0(F.when(F.col("invoice_date") == day, F.col("total_amount")))
                                 .alias("today_sales"), _sum0("due_amount").alias("receivables"))
    p = _live_docs(t, PURCHASES).agg(_sum0(F.when(F.col("bill_date") == day, F.col("total_amount")))
                                     .alias("today_purchases"), _sum0("due_amount").alias("payables"))
    return s.crossJoin(p).crossJoin(low_stock_count(t)).select(
        "today_sales", "today_purchases", "receivables", "payables", "low_stock_count")


def period_totals(t: Tables, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Overview figures for a period; returns are not netted here."""
    def side_totals(side: Side, prefix: str) -> DataFrame:
        return (_live_docs(t, side).filter(_in_range(side.doc_date, from_date, to_date))
                .agg(_sum0("total_amount").alias(f"{prefix}_total"), _sum0("paid_amount").alias(f"{prefix}_paid"),
                     _sum0("due_amount").alias(f"{prefix}_due"), F.count(F.lit(1)).alias(f"{prefix}_count")))
    e = t.expenses.filter(_in_range("expense_date", from_date, to_date)) \
        .agg(_sum0("amount").alias("expense_total"), F.count(F.lit(1)).alias("expense_count"))
    row = side_totals(SALES, "sales").crossJoin(side_totals(PURCHASES, "purchases")).crossJoin(e)
    gross = (F.col("sales_total") - F.col("purchases_total")).cast(BALANCE)
    return row.select("sales_total", "sales_paid", "sales_due", "sales_count", "purchases_total",
                      "purchases_paid", "purchases_due", "purchases_count", "expense_total", "expense_count",
                      gross.alias("gross_profit"), (gross - F.col("expense_total")).cast(BALANCE).alias("net_profit"))


def outstanding_totals(t: Tables) -> DataFrame:
    """Two rows, sales and purchases: sum and count of live documents with a positive due."""
    def one(side: Side) -> DataFrame:
        return (_live_docs(t, side).filter(F.col("due_amount") > 0)
                .agg(_sum0("due_amount").alias("open_due"), F.count(F.lit(1)).alias("open_count"))
                .select(F.lit(side.name).alias("side"), "open_due", "open_count"))
    return one(SALES).unionByName(one(PURCHASES))


def month_starts(as_of: dt.date, months: int) -> list[dt.date]:
    """First days of the ``as_of`` month and the ``months - 1`` before it, oldest first."""
    y, m = as_of.year, as_of.month
    starts = []
    for _ in range(months):
        starts.append(dt.date(y, m, 1))
        y, m = (y, m - 1) if m > 1 else (y - 1, 12)
    return starts[::-1]


def _monthly(t: Tables, side: Side, as_of: dt.date, months: int) -> tuple[DataFrame, DataFrame]:
    starts = month_starts(as_of, months)
    spine = t.spark.createDataFrame([(d,) for d in starts], "month_start date")
    last = F.last_day(F.lit(as_of))
    docs = (_live_docs(t, side).filter((F.col(side.doc_date) >= F.lit(starts[0])) & (F.col(side.doc_date) <= last))
            .groupBy(F.trunc(side.doc_date, "month").alias("month_start"))
            .agg(F.sum("total_amount").alias("total"), F.count(F.lit(1)).alias("document_count")))
    return spine, docs


def monthly_series(t: Tables, side: Side, as_of: dt.date, months: int = 6,
                   label_format: str = "MMM yyyy") -> DataFrame:
    """Zero-filled live totals per month for the ``as_of`` month and the months before it."""
    spine, docs = _monthly(t, side, as_of, months)
    return (F.broadcast(spine).join(docs, "month_start", "left")
            .select("month_start", F.date_format("month_start", label_format).alias("label"),
                    F.coalesce(F.col("total"), _zero()).cast(BALANCE).alias("total"),
                    F.coalesce(F.col("document_count"), F.lit(0)).cast("long").alias("document_count")))


def monthly_trend(t: Tables, as_of: dt.date, months: int = 6) -> DataFrame:
    """Sales and purchases side by side on the same month spine, labelled like ``Jan 26``."""
    s = monthly_series(t, SALES, as_of, months).select("month_start", F.col("total").alias("sales"))
    p = monthly_series(t, PURCHASES, as_of, months).select("month_start", F.col("total").alias("purchases"))
    return (s.join(p, "month_start")
            .select("month_start", F.date_format("month_start", "MMM yy").alias("label"), "sales", "purchases"))


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """Top ``k`` rows by ``order`` with ``rank_no`` 1..k (the window runs over k rows only)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _live_lines(t: Tables, from_date: dt.date | None = None, to_date: dt.date | None = None) -> DataFrame:
    inv = _live_docs(t, SALES)
    if from_date is not None:
        inv = inv.filter(_in_range("invoice_date", from_date, to_date))
    return t.sales_invoice_items.join(inv.select(F.col("id").alias("invoice_id")), "invoice_id", "left_semi")


def top_products(t: Tables, k: int = 5) -> DataFrame:
    """Best sellers of all time by quantity on live invoices (returns not netted)."""
    sold = _live_lines(t).groupBy("product_id").agg(F.sum("quantity").cast(BALANCE).alias("total_sold"))
    prods = t.products.select(F.col("id").alias("product_id"), "product_code", "title")
    ranked = _ranked(sold.join(prods, "product_id"),
                     [F.col("total_sold").desc(), F.col("title").asc(), F.col("product_id").asc()], k)
    return ranked.select("rank_no", "product_id", "product_code", "title", "total_sold")


def top_products_period(t: Tables, from_date: dt.date, to_date: dt.date, k: int = 5) -> DataFrame:
    """Best sellers in a period by quantity, with revenue including tax and ignoring discounts."""
    sold = (_live_lines(t, from_date, to_date).groupBy("product_id")
            .agg(F.sum("quantity").cast(BALANCE).alias("total_qty"),
                 F.sum("line_total").cast(BALANCE).alias("total_revenue")))
    prods = t.products.select(F.col("id").alias("product_id"), "product_code", "title")
    ranked = _ranked(sold.join(prods, "product_id"),
                     [F.col("total_qty").desc(), F.col("title").asc(), F.col("product_id").asc()], k)
    return ranked.select("rank_no", "product_id", "product_code", "title", "total_qty", "total_revenue")


def top_customers(t: Tables, from_date: dt.date, to_date: dt.date, k: int = 5) -> DataFrame:
    """Customers with the highest live invoice totals in a period."""
    per = (_live_docs(t, SALES).filter(_in_range("invoice_date", from_date, to_date))
           .groupBy("customer_id").agg(F.sum("total_amount").cast(BALANCE).alias("total_sales"),
                                       F.count(F.lit(1)).alias("invoice_count")))
    cust = t.customers.select(F.col("id").alias("customer_id"), "customer_code", "customer_name")
    ranked = _ranked(per.join(cust, "customer_id"), [F.col("total_sales").desc(), F.col("customer_id").asc()], k)
    return ranked.select("rank_no", "customer_id", "customer_code", "customer_name", "total_sales", "invoice_count")


def low_stock(t: Tables, k: int = 20) -> DataFrame:
    """Active products at or below their alert level, lowest stock first."""
    cand = t.products.filter(_low_stock_filter())
    ranked = _ranked(cand, [F.col("current_stock").asc(), F.col("title").asc(), F.col("id").asc()], k)
    return ranked.select("rank_no", "id", "product_code", "title", "category", "sku", "unit", "current_stock",
                         "min_stock_alert", "sale_price", "purchase_price")


def stock_valuation(t: Tables) -> DataFrame:
    """Active products valued at last cost, exact to four places (decimal(12,2) x decimal(12,2))."""
    return t.products.filter(F.col("is_active") == F.lit(True)).select(
        "id", "product_code", "title", "unit", "opening_stock", "opening_stock_rate",
        (F.col("opening_stock") * F.col("opening_stock_rate")).alias("opening_value"),
        "current_stock", "purchase_price", (F.col("current_stock") * F.col("purchase_price")).alias("current_value"))


def product_categories(t: Tables) -> DataFrame:
    """Distinct non-empty categories of active products in binary order."""
    cats = (t.products.filter((F.col("is_active") == F.lit(True)) & F.col("category").isNotNull()
                              & (F.col("category") != F.lit("")))
            .select("category").distinct())
    # The distinct category list is short by nature, so one ordered window is fine.
    return cats.withColumn("position_no", F.row_number().over(Window.orderBy("category")).cast("int"))


def product_sales_by_month(t: Tables) -> DataFrame:
    """Quantity, revenue, line and invoice counts per product and invoice month, live invoices only."""
    inv = _live_docs(t, SALES).select(F.col("id").alias("invoice_id"),
                                      F.trunc("invoice_date", "month").alias("month_start"))
    lines = t.sales_invoice_items.select("invoice_id", "product_id", "quantity", "line_total")
    per_doc = (lines.groupBy("invoice_id", "product_id")
               .agg(F.sum("quantity").alias("q"), F.sum("line_total").alias("r"), F.count(F.lit(1)).alias("n")))
    return (per_doc.join(inv, "invoice_id")
            .groupBy("product_id", "month_start")
            .agg(F.sum("q").cast(BALANCE).alias("quantity"), F.sum("r").cast(BALANCE).alias("revenue"),
                 F.sum("n").cast("long").alias("line_count"), F.count(F.lit(1)).alias("invoice_count")))


def customer_sales_by_month(t: Tables) -> DataFrame:
    """Live invoice totals, dues and counts per customer and month."""
    return (_live_docs(t, SALES)
            .groupBy("customer_id", F.trunc("invoice_date", "month").alias("month_start"))
            .agg(F.sum("total_amount").cast(BALANCE).alias("total"), F.sum("due_amount").cast(BALANCE).alias("due"),
                 F.count(F.lit(1)).alias("invoice_count")))


def stock_flow_by_month(t: Tables) -> DataFrame:
    """Stock in and out per product, posting month and movement type."""
    return (t.stock_movements
            .groupBy("product_id", F.trunc(F.to_date("created_at"), "month").alias("month_start"), "movement_type")
            .agg(_sum0("quantity_in").alias("quantity_in"), _sum0("quantity_out").alias("quantity_out"),
                 F.count(F.lit(1)).alias("movement_count")))


def collections_by_month(t: Tables) -> DataFrame:
    """Money received and paid per month, direction and payment method as stored."""
    return (t.payments
            .groupBy(F.trunc("payment_date", "month").alias("month_start"), "payment_type", "payment_method")
            .agg(F.sum("amount").cast(BALANCE).alias("amount"), F.count(F.lit(1)).alias("payment_count")))


def receipt_allocations(t: Tables, payment_type: str = "CUSTOMER_RECEIPT") -> DataFrame:
    """One row per allocation element of payments of ``payment_type``, with its array position."""
    return (t.payments.filter(F.col("payment_type") == F.lit(payment_type))
            .select(F.col("id").alias("payment_id"), "payment_date", "payment_method", "reference_no", "remarks",
                    F.posexplode("allocations").alias("pos", "a"))
            .select("payment_id", (F.col("pos") + 1).cast("int").alias("alloc_no"),
                    F.col("a.document_id").alias("document_id"), F.col("a.allocated_amount").alias("allocated_amount"),
                    F.col("a.created_at").alias("allocated_at"), "payment_date", "payment_method", "reference_no",
                    "remarks"))


def creation_payments(t: Tables) -> DataFrame:
    """Money paid when each invoice was created: the credit on its own journal row."""
    return (t.customer_ledger.filter(F.col("reference_type") == F.lit("SALE_INVOICE"))
            .groupBy(F.col("reference_id").alias("invoice_id")).agg(F.sum("credit").alias("creation_paid")))


def invoice_lifecycle(t: Tables) -> DataFrame:
    """Per invoice: creation payment, receipt allocations, returns and cancellation in one row."""
    inv = t.sales_invoices.select(F.col("id").alias("invoice_id"), "customer_id", "total_amount", "status")
    receipts = (receipt_allocations(t).groupBy(F.col("document_id").alias("invoice_id"))
                .agg(F.sum("allocated_amount").alias("receipts_total"), F.count(F.lit(1)).alias("receipt_count"),
                     F.max("payment_date").alias("last_payment_date")))
    returns = (t.sales_returns.groupBy("invoice_id")
               .agg(F.sum("total_amount").alias("returns_total"), F.count(F.lit(1)).alias("return_count")))
    out = inv.join(creation_payments(t), "invoice_id", "left").join(receipts, "invoice_id", "left") \
        .join(returns, "invoice_id", "left")
    return out.select("invoice_id", "customer_id", "total_amount",
                      F.coalesce("creation_paid", _zero()).cast(BALANCE).alias("creation_paid"),
                      F.coalesce("receipts_total", _zero()).cast(BALANCE).alias("receipts_total"),
                      F.coalesce("receipt_count", F.lit(0)).cast("long").alias("receipt_count"),
                      "last_payment_date",
                      F.coalesce("returns_total", _zero()).cast(BALANCE).alias("returns_total"),
                      F.coalesce("return_count", F.lit(0)).cast("long").alias("return_count"),
                      F.coalesce(F.col("status") == F.lit("CANCELLED"), F.lit(False)).alias("cancelled"))


def product_returns_summary(t: Tables) -> DataFrame:
    """Per product: quantity sold on live invoices against quantity and value returned."""
    zero = F.lit(0).cast(BALANCE)
    sold = _live_lines(t).select("product_id", F.col("quantity").cast(BALANCE).alias("sold_qty"),
                                 zero.alias("returned_qty"), zero.alias("returned_value"))
    ret = (t.sales_returns.select(F.explode("items").alias("i"))
           .select(F.col("i.product_id").alias("product_id"), zero.alias("sold_qty"),
                   F.coalesce(F.col("i.quantity").cast(BALANCE), zero).alias("returned_qty"),
                   F.coalesce(F.col("i.line_total").cast(BALANCE), zero).alias("returned_value")))
    return (sold.unionByName(ret).groupBy("product_id")
            .agg(_sum0("sold_qty").alias("sold_qty"), _sum0("returned_qty").alias("returned_qty"),
                 _sum0("returned_value").alias("returned_value")))


def _as_array(df: DataFrame, order: list[str], cols: list[str]) -> DataFrame:
    """A small, bounded result folded into one array-of-struct row, in ``order``."""
    keys = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    return df.agg(F.sort_array(F.collect_list(F.struct(*keys, *[F.col(c) for c in cols]))).alias("a")) \
        .select(F.transform("a", lambda x: F.struct(*[x[c].alias(c) for c in cols])).alias("a"))


def dashboard_analytics(t: Tables, as_of: dt.date, months: int = 6) -> DataFrame:
    """One nested row: day totals, receivables, payables, low-stock count, both series, top five products."""
    scalars = today_totals(t, as_of)
    sales = _as_array(monthly_series(t, SALES, as_of, months, "yyyy-MM"), ["month_start"],
                      ["month_start", "label", "total"]).withColumnRenamed("a", "sales_series")
    purch = _as_array(monthly_series(t, PURCHASES, as_of, months, "yyyy-MM"), ["month_start"],
                      ["month_start", "label", "total"]).withColumnRenamed("a", "purchase_series")
    top = _as_array(top_products(t, 5), ["rank_no"], ["rank_no", "product_id", "product_code", "title",
                                                      "total_sold"]).withColumnRenamed("a", "top_products")
    return scalars.crossJoin(sales).crossJoin(purch).crossJoin(top)


def dashboard_overview(t: Tables, as_of: dt.date, from_date: dt.date | None = None,
                       to_date: dt.date | None = None, months: int = 6) -> DataFrame:
    """One nested row: period totals, outstanding totals, low stock, recent documents, rankings, trend.

    The period defaults to the first of the ``as_of`` month through ``as_of``.
    The low-stock count is the length of the ten-item list, as the overview
    shows it; :func:`low_stock_count` has the true count.
    """
    from .registers import recent_documents, recent_payments

    from_date = from_date or dt.date(as_of.year, as_of.month, 1)
    to_date = to_date or as_of
    period = period_totals(t, from_date, to_date).select(F.struct("*").alias("period"))
    outstanding = outstanding_totals(t).agg(
        F.max(F.when(F.col("side") == "sales", F.struct("open_due", "open_count"))).alias("receivable"),
        F.max(F.when(F.col("side") == "purchases", F.struct("open_due", "open_count"))).alias("payable"))
    low = _as_array(low_stock(t, 10), ["rank_no"], ["rank_no", "id", "product_code", "title", "current_stock",
                                                    "min_stock_alert"]).withColumnRenamed("a", "low_stock")
    low = low.withColumn("low_stock_count", F.size("low_stock").cast("long"))
    rs = _as_array(recent_documents(t, SALES, 8), ["id"], ["id", "invoice_no", "invoice_date", "total_amount",
                                                           "status", "customer_name"]).withColumnRenamed("a", "recent_sales")
    rp = _as_array(recent_documents(t, PURCHASES, 8), ["id"], ["id", "bill_no", "bill_date", "total_amount",
                                                               "status", "supplier_name"]) \
        .withColumnRenamed("a", "recent_purchases")
    pay = _as_array(recent_payments(t, 8), ["id"], ["id", "payment_type", "payment_date", "amount",
                                                    "customer_name", "supplier_name"]) \
        .withColumnRenamed("a", "recent_payments")
    tc = _as_array(top_customers(t, from_date, to_date, 5), ["rank_no"],
                   ["rank_no", "customer_id", "customer_name", "total_sales", "invoice_count"]) \
        .withColumnRenamed("a", "top_customers")
    tp = _as_array(top_products_period(t, from_date, to_date, 5), ["rank_no"],
                   ["rank_no", "product_id", "title", "total_qty", "total_revenue"]).withColumnRenamed("a", "top_products")
    trend = _as_array(monthly_trend(t, as_of, months), ["month_start"], ["month_start", "label", "sales", "purchases"]) \
        .withColumnRenamed("a", "monthly_trend")
    rs, rp, pay = (part.select(F.reverse(part.columns[0]).alias(part.columns[0])) for part in (rs, rp, pay))
    row = period
    for part in (outstanding, low, rs, rp, pay, tc, tp, trend):
        row = row.crossJoin(part)
    return row
