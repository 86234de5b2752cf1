"""Sales invoice requests: pricing, validation, stock admission and numbering.

Pricing is per line and never depends on other requests: the given unit price
(0 counts as given) or the product's sale price; the product's tax rate on
``TAX`` invoices, 0 otherwise; ``base = round(qty * price)`` and
``tax = round(base * rate / 100)`` half up to cents, ``line_total = base + tax``.
The rate is applied by multiplying with ``0.01`` so the arithmetic stays in
exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.values import MONEY, json_integer, json_money, padded_number, round_money
from ..functions.windows import row_numbers
from ..sources.requests import ITEM_SCHEMA, elements, requests_of, store_requests
from ..sources.tables import Tables
from ..session import checkpoint_dir, materialize
from .admission import admit_in_order

INVOICE_TYPES = ("TAX", "NON_TAX")


def invoice_requests(t: Tables) -> DataFrame:
    """Usable invoice requests (one per seq, JSON object body, kind exactly INVOICE)."""
    return requests_of(t, "INVOICE")


def invoice_items(requests: DataFrame) -> DataFrame:
    """One row per items element with typed product, quantity and given price."""
    el = elements(requests, "items", ITEM_SCHEMA)
    return el.select("seq", "line_no", F.col("b.invoice_type").alias("invoice_type"),
                     json_integer("e.product_id").alias("product_id"),
                     json_money("e.quantity").alias("quantity"),
                     json_money("e.unit_price").alias("given_price"))


def price_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Price typed item rows that name a known product and a positive quantity."""
    prods = products.select(F.col("id").alias("product_id"), "sale_price",
                            F.col("tax_percent").alias("_rate"))
    lines = items.filter(F.col("quantity") > 0).join(prods, "product_id", "inner")
    price = F.coalesce(F.col("given_price"), F.col("sale_price"))
    rate = F.when(F.col("invoice_type") == F.lit("TAX"), F.coalesce("_rate", F.lit(0))).otherwise(F.lit(0)) \
        .cast("decimal(5,2)")
    base = round_money(F.col("quantity") * price)
    lines = lines.withColumn("unit_price", price.cast(MONEY)).withColumn("tax_percent", rate) \
        .withColumn("base_amount", base)
    lines = lines.withColumn("tax_amount",
                             round_money(F.col("base_amount") * F.col("tax_percent") * F.lit(0.01).cast("decimal(3,2)")))
    return lines.withColumn("line_total", (F.col("base_amount") + F.col("tax_amount")).try_cast(MONEY))


def price_invoice_requests(t: Tables) -> DataFrame:
    """Priced lines of every invoice request with a valid invoice type."""
    reqs = invoice_requests(t).filter(F.col("b.invoice_type").isin(*INVOICE_TYPES))
    priced = price_lines(invoice_items(reqs), t.products)
    return priced.select("seq", "line_no", "product_id", "quantity", "unit_price", "tax_percent", "base_amount",
                         "tax_amount", "line_total")


def validate_invoice_requests(t: Tables, items: DataFrame | None = None) -> DataFrame:
    """Each invoice request's first failing rule (stock aside), with its total where it can be priced.

    Rule order: missing_customer, bad_invoice_type, no_items, unknown_customer,
    then per item in array order missing_product_or_quantity and
    unknown_product, then paid_exceeds_total and negative_price. ``items`` are
    the typed items of all invoice requests, if the caller has them.
    """
    reqs = invoice_requests(t)
    heads = reqs.select("seq", json_integer("b.customer_id").alias("customer_id"),
                        F.col("b.invoice_type").alias("invoice_type"),
                        F.json_array_length("b.items").alias("n_items"),
                        json_money("b.discount_amount").alias("discount"),
                        json_money("b.paid_amount").alias("paid"))
    known_c = t.customers.select(F.col("id").alias("customer_id")).distinct().withColumn("_known_c", F.lit(True))
    heads = heads.join(known_c, "customer_id", "left")
    items = invoice_items(reqs) if items is None else items
    prods = t.products.select(F.col("id").alias("product_id"), "sale_price", F.col("tax_percent").alias("_rate"))
    items = items.join(prods.withColumn("_known_p", F.lit(True)), "product_id", "left")
    item_rule = (F.when(F.col("product_id").isNull() | F.col("quantity").isNull() | ~(F.col("quantity") > 0),
                        F.lit("missing_product_or_quantity"))
                 .when(F.col("_known_p").isNull(), F.lit("unknown_product")))
    priced = price_lines(items.drop("sale_price", "_rate", "_known_p"), t.products)
    item_agg = (items.groupBy("seq")
                .agg(F.min(F.when(item_rule.isNotNull(), F.struct(F.col("line_no"), item_rule.alias("r"))))
                     .alias("_first_bad"),
                     F.max(F.when(F.col("given_price") < 0, 1).otherwise(0)).alias("_neg")))
    totals = priced.groupBy("seq").agg(F.sum("line_total").alias("_lines"))
    j = heads.join(item_agg, "seq", "left").join(totals, "seq", "left")
    total = (F.coalesce("_lines", F.lit(0)) - F.coalesce("discount", F.lit(0))).try_cast(MONEY)
    reason = (F.when(F.col("customer_id").isNull() | (F.col("customer_id") <= 0), F.lit("missing_customer"))
              .when(~F.coalesce(F.col("invoice_type").isin(*INVOICE_TYPES), F.lit(False)), F.lit("bad_invoice_type"))
              .when(F.coalesce(F.col("n_items"), F.lit(0)) == 0, F.lit("no_items"))
              .when(F.col("_known_c").isNull(), F.lit("unknown_customer"))
              .when(F.col("_first_bad").isNotNull(), F.col("_first_bad.r"))
              .when(F.coalesce("paid", F.lit(0)) > total, F.lit("paid_exceeds_total"))
              .when(F.col("_neg") == 1, F.lit("negative_price")))
    shown = reason.isNull() | reason.isin("paid_exceeds_total", "negative_price")
    return j.select("seq", reason.alias("reason"), F.when(shown, total).alias("total_amount"),
                    "customer_id", "invoice_type", "discount", "paid")


def admit_invoices(t: Tables, validation: DataFrame | None = None) -> DataFrame:
    """Admit valid invoice requests in seq order against stock; every line of a product counts.

    Returns seq, accepted and short_product_id (the lowest product whose
    demand exceeded the stock left, null when accepted).
    """
    store_requests(t)
    validation = validation if validation is not None else validate_invoice_requests(t)
    cands = validation.filter(F.col("reason").isNull()).select("seq")
    items = invoice_items(invoice_requests(t)).join(cands, "seq", "left_semi")
    deltas = items.select("seq", F.col("product_id").alias("resource"), (-F.col("quantity")).alias("delta"),
                          F.lit(True).alias("guarded"))
    opening = t.products.select(F.col("id").alias("resource"), F.col("current_stock").alias("balance"))
    decided = admit_in_order(deltas, opening)
    short = F.when(~F.col("accepted") & (F.col("balance_before") + F.col("delta") < 0), F.col("resource"))
    return (decided.groupBy("seq")
            .agg(F.first("accepted").alias("accepted"), F.min(short).alias("short_product_id")))


def assign_numbers(accepted: DataFrame, existing: DataFrame, prefix: str, width: int = 5,
                   id_col: str = "document_id", no_col: str = "document_no", edges: list[int] | None = None) -> DataFrame:
    """Gapless ids after the highest existing id, in seq order, and their padded numbers.

    The k-th accepted request gets ``max(existing.id) + k`` (0 when empty);
    numbering runs over seq buckets, never a single-partition window.
    """
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("_base"))
    numbered = row_numbers(accepted.select("seq"), [], [F.col("seq")], "_k", F.col("seq"), edges=edges)
    out = numbered.crossJoin(F.broadcast(top)).withColumn(id_col, F.col("_base") + F.col("_k"))
    return out.select("seq", id_col, padded_number(prefix, id_col, width).alias(no_col))


def assign_invoice_numbers(t: Tables, admitted: DataFrame | None = None) -> DataFrame:
    admitted = admitted if admitted is not None else admit_invoices(t)
    return assign_numbers(admitted.filter("accepted"), t.sales_invoices, "INV-", 5, "invoice_id", "invoice_no")


def post_invoices(t: Tables) -> dict[str, DataFrame]:
    """Price, validate, admit against stock, number and post invoice requests.

    Accepted invoices are ``COMPLETED`` even when fully paid; money paid at
    creation is the credit on the invoice's journal row and has no payment
    row. Every line takes stock out, a repeated product on each of its lines.
    Returns ``results`` (seq, reason, invoice_id, invoice_no, total_amount)
    and the new or updated ``invoices``, ``items``, ``movements``,
    ``products``, ``ledger`` and ``audit`` tables.
    """
    from .journals import append_ledger, append_movements, apply_stock, audit_rows, ledger_row, number_after
    from ..functions.values import json_date
    from ..sources.tables import SCHEMAS

    store_requests(t)
    reqs = invoice_requests(t)
    checked = validate_invoice_requests(t).transform(materialize)
    admitted = admit_invoices(t, checked)
    numbers = assign_numbers(admitted.filter("accepted"), t.sales_invoices, "INV-", 5, "invoice_id",
                             "invoice_no").transform(materialize)
    reason = F.coalesce(F.col("reason"), F.when(~F.col("accepted"), F.lit("insufficient_stock")))
    results = (checked.join(admitted, "seq", "left").join(numbers, "seq", "left")
               .select("seq", reason.alias("reason"), "invoice_id", "invoice_no", "total_amount"))
    ok = numbers.join(reqs.select("seq", "user_id", "posted_at", "b"), "seq")
    priced = price_lines(invoice_items(reqs), t.products).join(numbers, "seq").transform(materialize)
    sums = priced.groupBy("seq").agg(F.sum("base_amount").alias("_sub"), F.sum("tax_amount").alias("_tax"))
    head = ok.join(sums, "seq").join(checked.select("seq", "customer_id", "discount", "paid"), "seq")
    sub, tax = F.col("_sub").cast(MONEY), F.col("_tax").cast(MONEY)
    disc, paid = F.coalesce("discount", F.lit(0)).cast(MONEY), F.coalesce("paid", F.lit(0)).cast(MONEY)
    total = (sub + tax - disc).try_cast(MONEY)
    head = head.select(
        "seq", F.col("invoice_id").alias("id"), "invoice_no", "customer_id",
        F.coalesce(json_date("b.invoice_date"), F.to_date("posted_at")).alias("invoice_date"),
        F.col("b.invoice_type").alias("invoice_type"), sub.alias("subtotal"), tax.alias("tax_amount"),
        disc.alias("discount_amount"), total.alias("total_amount"), paid.alias("paid_amount"),
        (total - paid).try_cast(MONEY).alias("due_amount"), F.col("b.notes").alias("notes"),
        F.lit("COMPLETED").alias("status"), F.lit(None).cast("long").alias("created_by"),
        F.col("posted_at").alias("created_at"), F.col("posted_at").alias("updated_at"), "user_id")
    cols = [f.name for f in SCHEMAS["sales_invoices"].fields]
    invoices = t.sales_invoices.unionByName(head.select(*cols))
    lines = number_after(priced.join(ok.select("seq", "posted_at"), "seq"), t.sales_invoice_items,
                         ["seq", "line_no"]).transform(materialize)
    new_items = lines.select("id", "invoice_id", "product_id", "quantity", "unit_price", "tax_percent",
                             "tax_amount", "line_total", F.col("posted_at").alias("created_at"))
    items = t.sales_invoice_items.unionByName(new_items)
    moves = lines.select("seq", "line_no", "product_id", F.lit("SALE_OUT").alias("movement_type"),
                         F.lit("SALE_INVOICE").alias("reference_type"), F.col("invoice_id").alias("reference_id"),
                         F.lit(0).cast(MONEY).alias("quantity_in"), F.col("quantity").alias("quantity_out"),
                         F.concat(F.lit("Sale invoice "), F.col("invoice_no")).alias("remarks"),
                         F.lit(None).cast("long").alias("created_by"), F.col("posted_at").alias("created_at"))
    movements, stock = append_movements(t.stock_movements, t.products, moves)
    entries = head.select(*ledger_row(None, "customer_id", F.col("customer_id"), F.col("invoice_date"),
                                      "SALE_INVOICE", F.col("id"), F.col("total_amount"), F.col("paid_amount"),
                                      F.concat(F.lit("Invoice "), F.col("invoice_no")),
                                      F.lit(None).cast("long"), F.col("created_at")))
    ledger = append_ledger(t.customer_ledger, entries, "customer_id")
    audit = audit_rows(head.select(
        "seq", "user_id", F.lit("CREATE").alias("action_type"), F.lit("SALES_INVOICE").alias("module_name"),
        F.col("id").alias("record_id"), F.concat(F.lit("Created invoice "), F.col("invoice_no")).alias("description"),
        F.struct("invoice_no", "customer_id", "total_amount", "paid_amount", "due_amount").alias("metadata"),
        "created_at"))
    return {"results": results, "invoices": invoices, "items": items, "movements": movements,
            "products": apply_stock(t.products, stock), "ledger": ledger, "audit": audit}
