"""Integrity checks of a snapshot: schema rules, stored totals, journal chains, stock replays.

Every check is set-based: grouped counts and anti-joins for keys, one
aggregate per document for totals, and skew-safe previous-row lookups and
running sums for the journals (a staple product holds a large share of the
stock journal).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.values import BALANCE, MONEY
from ..functions.windows import previous_values, running_sums
from ..sources.tables import SCHEMAS, SNAPSHOT_TABLES, Tables, union_all

STATUSES = ("DRAFT", "COMPLETED", "PARTIAL", "PAID", "CANCELLED")
INVOICE_TYPES = ("TAX", "NON_TAX")
UNIQUE_CODES = {"customers": "customer_code", "suppliers": "supplier_code", "products": "product_code",
                "sales_invoices": "invoice_no", "purchase_bills": "bill_no", "sales_returns": "return_no"}
# (table, column, referenced table)
FOREIGN_KEYS = (("sales_invoices", "customer_id", "customers"),
                ("sales_invoice_items", "invoice_id", "sales_invoices"),
                ("sales_invoice_items", "product_id", "products"),
                ("purchase_bills", "supplier_id", "suppliers"),
                ("sales_returns", "invoice_id", "sales_invoices"),
                ("sales_returns", "customer_id", "customers"),
                ("payments", "customer_id", "customers"),
                ("payments", "supplier_id", "suppliers"),
                ("customer_ledger", "customer_id", "customers"),
                ("stock_movements", "product_id", "products"))


KEY, REFERENCE, ROW = "key", "reference", "row"


def _row_checks() -> dict[str, Column]:
    """What no single row of a table may show."""
    status = ~F.col("status").isin(*STATUSES)
    return {
        "sales_invoice_items": (F.col("quantity") <= 0) | (F.col("unit_price") < 0),
        "sales_returns": F.exists("items", lambda i: (i["quantity"] <= 0) | (i["unit_price"] < 0)),
        "payments": (F.col("amount") <= 0) | F.exists("allocations", lambda a: a["allocated_amount"] <= 0),
        "expenses": F.col("amount") <= 0,
        "sales_invoices": status | ~F.col("invoice_type").isin(*INVOICE_TYPES),
        "purchase_bills": status}


def _facts(t: Tables, table: str, with_rows: bool) -> DataFrame:
    """The keys that each row of a table has and the references it makes, one row each.

    ``place`` names the column a key stands in and ``value`` is its text. With
    ``with_rows``, rules that a row breaks on its own are added as role ``row``.
    """
    def fact(rule: str, role: str, place, value: Column) -> Column:
        place = F.lit(place) if isinstance(place, str) else place
        return F.struct(F.lit(rule).alias("rule"), F.lit(role).alias("role"), place.alias("place"),
                        value.cast("string").alias("value"))

    facts = [fact("primary_key", KEY, f"{table}.id", F.col("id"))]
    if table in UNIQUE_CODES:
        facts.append(fact("unique", KEY, f"{table}.code", F.col(UNIQUE_CODES[table])))
    if table == "products":
        facts.append(fact("sku_unique", KEY, "products.sku", F.when(F.col("sku") != F.lit(""), F.col("sku"))))
    facts += [fact("foreign_key", REFERENCE, f"{ref}.id", F.col(col)) for name, col, ref in FOREIGN_KEYS if name == table]
    if with_rows:
        # The id spreads these rows over the tasks of the join that they pass through.
        own = F.coalesce(F.col("id").cast("string"), F.lit(""))
        required = reduce(Column.__or__, [F.col(f.name).isNull() for f in SCHEMAS[table].fields if not f.nullable])
        rules = {"primary_key": F.col("id").isNull(), "not_null": required, "check": _row_checks().get(table, F.lit(False))}
        facts += [fact(rule, ROW, "", F.when(broken, own)) for rule, broken in rules.items()]
    found = F.array(*facts)
    if table == "sales_returns":
        found = F.concat(found, F.coalesce(F.transform("items", lambda i: fact(
            "foreign_key", REFERENCE, "products.id", i["product_id"])), F.array()))
    elif table == "payments":
        place = F.when(F.col("payment_type") == F.lit("CUSTOMER_RECEIPT"), F.lit("sales_invoices.id")) \
            .when(F.col("payment_type") == F.lit("SUPPLIER_PAYMENT"), F.lit("purchase_bills.id"))
        found = F.concat(found, F.coalesce(F.transform("allocations", lambda a: fact(
            "foreign_key", REFERENCE, place, F.when(place.isNotNull(), a["document_id"]))), F.array()))
    return getattr(t, table).select(F.lit(table).alias("table_name"), F.col("id").cast("long").alias("id"),
                                    F.explode(F.filter(found, lambda f: f["value"].isNotNull())).alias("f")).select(
        "table_name", "id", "f.*")


def constraint_violations(t: Tables) -> DataFrame:
    """Every row breaking a key, required-column, uniqueness, check or reference rule.

    Keys and references of all tables are counted in one grouping, combined
    before the shuffle. A value that stands once as a key is in order; the few
    others are looked up in a second pass, which names the rows. So each table
    is read twice, however many rules there are.
    """
    facts = union_all([_facts(t, table, False) for table in SNAPSHOT_TABLES])
    wrong = facts.groupBy("place", "value").agg(F.count(F.when(F.col("role") == KEY, 1)).alias("_keys")).where("_keys != 1")
    facts = union_all([_facts(t, table, True) for table in SNAPSHOT_TABLES]).join(wrong, ["place", "value"], "left")
    broken = ((F.col("role") == ROW) | ((F.col("role") == KEY) & (F.col("_keys") > 1))
              | ((F.col("role") == REFERENCE) & (F.col("_keys") == 0)))
    return facts.where(broken).select("table_name", "rule", "id").distinct()


def invoice_totals_check(t: Tables) -> DataFrame:
    """Invoices whose stored totals disagree with their lines or with each other, one row per failed rule."""
    line_ok = (F.col("line_total") == F.round(F.col("quantity") * F.col("unit_price"), 2) + F.col("tax_amount"))
    per = t.sales_invoice_items.groupBy("invoice_id").agg(
        F.sum(F.col("line_total") - F.col("tax_amount")).alias("_sub"),
        F.sum("tax_amount").alias("_tax"),
        F.max(F.when(F.coalesce(line_ok, F.lit(False)), 0).otherwise(1)).alias("_bad_line"))
    inv = t.sales_invoices.select(F.col("id").alias("invoice_id"), "subtotal", "tax_amount", "discount_amount",
                                  "total_amount", "paid_amount", "due_amount")
    j = inv.join(per, "invoice_id", "left")
    zero = F.lit(0).cast(BALANCE)

    def rule(name: str, expected, actual) -> F.Column:
        return F.struct(F.lit(name).alias("rule"), expected.cast(BALANCE).alias("expected"),
                        actual.cast(MONEY).alias("actual"),
                        (~expected.cast(BALANCE).eqNullSafe(actual) | expected.isNull() | actual.isNull())
                        .alias("failed"))

    rules = F.array(
        rule("subtotal", F.coalesce("_sub", zero), F.col("subtotal")),
        rule("tax", F.coalesce("_tax", zero), F.col("tax_amount")),
        rule("total", F.col("subtotal") + F.col("tax_amount") - F.col("discount_amount"), F.col("total_amount")),
        rule("due", F.col("total_amount") - F.col("paid_amount"), F.col("due_amount")),
        F.struct(F.lit("line").alias("rule"), F.lit(None).cast(BALANCE).alias("expected"),
                 F.lit(None).cast(MONEY).alias("actual"),
                 (F.coalesce("_bad_line", F.lit(0)) == 1).alias("failed")))
    return (j.select("invoice_id", F.explode(rules).alias("r")).filter(F.col("r.failed"))
            .select("invoice_id", "r.rule", "r.expected", "r.actual"))


def journal_chain_check(journal: DataFrame, key: str, debit: str, credit: str, balance: str) -> DataFrame:
    """Rows whose stored balance is not the previous row's (by id, per key) plus debit minus credit."""
    prev = previous_values(journal.select("id", key, debit, credit, balance), [key], "id", [balance])
    base = F.when(F.col("has_prev"), F.col(f"prev_{balance}")).otherwise(F.lit(0))
    expected = (base + F.coalesce(debit, F.lit(0)) - F.coalesce(credit, F.lit(0))).cast(BALANCE)
    out = prev.withColumn("expected_balance", expected)
    bad = F.col(balance).isNull() | ~F.col(balance).cast(BALANCE).eqNullSafe(F.col("expected_balance"))
    return out.filter(bad).select("id", key, "expected_balance", balance)


def customer_ledger_chain_check(t: Tables) -> DataFrame:
    return journal_chain_check(t.customer_ledger, "customer_id", "debit", "credit", "balance")


def stock_journal_chain_check(t: Tables) -> DataFrame:
    return journal_chain_check(t.stock_movements, "product_id", "quantity_in", "quantity_out", "balance_after")


def current_stock_check(t: Tables) -> DataFrame:
    """Products whose current stock differs from the balance of their last (highest-id) movement."""
    last = t.stock_movements.groupBy("product_id").agg(F.max_by("balance_after", "id").alias("journal_stock"))
    p = t.products.select(F.col("id").alias("product_id"), "current_stock").join(last, "product_id", "left")
    differs = ~F.col("current_stock").eqNullSafe(F.coalesce("journal_stock", F.lit(0).cast(MONEY)))
    return p.filter(differs).select("product_id", "current_stock", F.col("journal_stock").cast(MONEY))


def stock_shortfall_replay(t: Tables) -> DataFrame:
    """Outgoing movements that took more than the stock on hand, replaying quantities in id order."""
    mv = t.stock_movements.select("id", "product_id", "quantity_in", "quantity_out")
    delta = F.coalesce("quantity_in", F.lit(0)) - F.coalesce("quantity_out", F.lit(0))
    run = running_sums(mv, ["product_id"], [F.col("id")], {"stock_before": delta}, F.col("id"), inclusive=False)
    out_q = F.coalesce("quantity_out", F.lit(0))
    return (run.filter((out_q > 0) & (out_q > F.col("stock_before")))
            .select("id", "product_id", F.col("stock_before").cast(BALANCE).alias("stock_before"), "quantity_out",
                    (F.col("quantity_out") - F.col("stock_before")).cast(BALANCE).alias("shortfall")))


def invoice_settlement_recompute(t: Tables) -> DataFrame:
    """Recompute paid, due and status from creation payments and receipt allocations; flag mismatches."""
    from .reports import creation_payments, receipt_allocations
    alloc = receipt_allocations(t).groupBy(F.col("document_id").alias("invoice_id")) \
        .agg(F.sum("allocated_amount").alias("allocated"))
    inv = t.sales_invoices.select(F.col("id").alias("invoice_id"), "total_amount", "paid_amount", "due_amount",
                                  "status")
    j = inv.join(creation_payments(t), "invoice_id", "left").join(alloc, "invoice_id", "left")
    zero = F.lit(0).cast(BALANCE)
    allocated = F.coalesce("allocated", zero)
    paid = (F.coalesce("creation_paid", zero) + allocated).cast(BALANCE)
    due = (F.col("total_amount") - paid).cast(BALANCE)
    status = (F.when((F.col("status") == F.lit("CANCELLED")) | (allocated == 0), F.col("status"))
              .when(due <= 0, F.lit("PAID")).when(paid > 0, F.lit("PARTIAL")).otherwise(F.col("status")))
    out = j.select("invoice_id", paid.alias("p"), due.alias("d"), status.alias("s"), "paid_amount", "due_amount",
                   F.col("status").alias("stored_status"))
    matches = (F.col("p").eqNullSafe(F.col("paid_amount")) & F.col("d").eqNullSafe(F.col("due_amount"))
               & F.col("s").eqNullSafe(F.col("stored_status")))
    return out.select("invoice_id", F.col("p").alias("paid_amount"), F.col("d").alias("due_amount"),
                      F.col("s").alias("status"), matches.alias("matches"))
