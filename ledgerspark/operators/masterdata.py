"""Customers, suppliers and products: listings, entry rules, deletion rules, opening stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.values import MONEY, blank, strip_ws
from ..sources.tables import SCHEMAS, Tables
from .changes import UPDATE, apply_changes
from .sides import Side

PRODUCT_LIST_COLUMNS = ("id", "product_code", "title", "category", "sku", "unit", "sale_price", "purchase_price",
                        "tax_percent", "current_stock", "min_stock_alert", "is_active")


def list_master(t: Tables, table: str) -> DataFrame:
    """All rows of a master table as stored (inactive products included)."""
    df = getattr(t, table)
    if table == "products":
        return df.select(*PRODUCT_LIST_COLUMNS)
    return df.select(*[f.name for f in SCHEMAS[table].fields])


def normalize_party_records(t: Tables, side: Side) -> DataFrame:
    """Apply the entry rules to stored parties.

    Names lose surrounding white space; empty contact fields become null; a
    missing opening balance becomes 0. ``name_blank`` marks rows the entry
    rules would reject.
    """
    p = side.parties(t)
    name = strip_ws(side.party_name)

    def empty_to_null(c: str) -> F.Column:
        return F.when(F.col(c) == F.lit(""), F.lit(None).cast("string")).otherwise(F.col(c))

    return p.select("id", name.alias(side.party_name), empty_to_null("phone").alias("phone"),
                    empty_to_null("email").alias("email"), empty_to_null("address").alias("address"),
                    F.coalesce("opening_balance", F.lit(0).cast(MONEY)).cast(MONEY).alias("opening_balance"),
                    F.coalesce(name == F.lit(""), F.lit(True)).alias("name_blank"))


def deletion_check(t: Tables, side: Side, journal: DataFrame | None = None) -> DataFrame:
    """For every party: the first rule that blocks its deletion, or null when it may be deleted.

    A party with any document (cancelled ones too) is blocked by
    ``has_documents``; otherwise one with any journal row by ``has_ledger``.
    """
    docs = side.documents(t).select(F.col(side.party_id).alias("_pid")).distinct() \
        .withColumn("_has_doc", F.lit(True))
    out = side.parties(t).select(F.col("id").alias(side.party_id)) \
        .join(docs, F.col(side.party_id) == F.col("_pid"), "left").drop("_pid")
    if journal is not None:
        led = journal.select(F.col(side.party_id).alias("_pid")).distinct().withColumn("_has_led", F.lit(True))
        out = out.join(led, F.col(side.party_id) == F.col("_pid"), "left").drop("_pid")
    else:
        out = out.withColumn("_has_led", F.lit(None).cast("boolean"))
    reason = (F.when(F.col("_has_doc"), F.lit("has_documents"))
              .when(F.col("_has_led"), F.lit("has_ledger")))
    return out.select(side.party_id, reason.alias("reason"))


def change_parties(t: Tables, side: Side, changes: DataFrame, journal: DataFrame | None = None) -> dict[str, DataFrame]:
    """Edit and delete customers or suppliers in ``seq`` order.

    ``changes``: ``seq``, ``id``, ``action`` (``UPDATE`` or ``DELETE``) and, for
    updates, ``name``, ``phone``, ``email``, ``address`` and ``opening_balance``.
    An update needs a name and replaces all of these: names lose surrounding
    white space, empty text becomes null and a missing balance 0. A party with a
    document or a row in ``journal`` can't be deleted.

    Returns ``results`` (seq, id, action, result), ``parties`` (the table that
    results) and ``last_changes`` (the same rows with ``last_seq``).
    """
    blocked = deletion_check(t, side, journal).where(F.col("reason").isNotNull()).select(
        F.col(side.party_id).alias("id"), F.col("reason").alias("_blocked")).distinct()
    update = F.col("action") == F.lit(UPDATE)
    c = changes.join(blocked, "id", "left").select(
        "seq", "id", "action", F.when(update, F.when(blank("name"), F.lit("blank_name"))).otherwise(F.col("_blocked"))
        .alias("fault"), strip_ws("name").alias(side.party_name),
        *[F.when(F.col(f) != F.lit(""), F.col(f)).alias(f) for f in ("phone", "email", "address")],
        F.coalesce("opening_balance", F.lit(0)).cast(MONEY).alias("opening_balance"))
    decided, left, _ = apply_changes(side.parties(t), c, (side.party_name, "phone", "email", "address", "opening_balance"),
                                     before_lookup=("blank_name",))
    return {"results": decided.select("seq", "id", "action", "result"), "parties": left.drop("last_seq"),
            "last_changes": left}


def opening_stock_movements(products: DataFrame) -> DataFrame:
    """The opening-stock journal row product creation writes for each product with opening stock."""
    return products.filter(F.col("opening_stock") > 0).select(
        F.col("id").alias("product_id"), F.lit("IN").alias("movement_type"),
        F.lit("OPENING_STOCK").alias("reference_type"), F.col("id").alias("reference_id"),
        F.col("opening_stock").alias("quantity_in"), F.lit(0).cast(MONEY).alias("quantity_out"),
        F.col("opening_stock").alias("balance_after"), F.lit("Opening stock").alias("remarks"))


def create_parties(t: Tables, side: Side, rows: DataFrame) -> dict[str, DataFrame]:
    """Create parties in bulk: trimmed required name, empty contacts as null, opening balance 0 by default.

    ``rows``: ``seq``, ``name``, ``phone``, ``email``, ``address``,
    ``opening_balance``. Accepted rows get ids after the highest id in seq
    order and a code of the prefix and the id padded to four digits.
    """
    from ..functions.values import padded_number
    from .journals import number_after

    prefix = "CUST-" if side.name == "sales" else "SUP-"
    r = rows.withColumn("result", F.when(blank("name"), F.lit("blank_name")).otherwise(F.lit("created")))
    ok = number_after(r.filter(F.col("result") == "created"), side.parties(t), ["seq"])

    def empty_to_null(c: str) -> F.Column:
        return F.when(F.col(c) == F.lit(""), F.lit(None).cast("string")).otherwise(F.col(c))

    new = ok.select("id", padded_number(prefix, "id", 4).alias(side.party_code),
                    strip_ws("name").alias(side.party_name), empty_to_null("phone").alias("phone"),
                    empty_to_null("email").alias("email"), empty_to_null("address").alias("address"),
                    F.coalesce("opening_balance", F.lit(0)).cast(MONEY).alias("opening_balance"),
                    F.current_timestamp().cast("timestamp_ntz").alias("created_at"),
                    F.current_timestamp().cast("timestamp_ntz").alias("updated_at"))
    table = side.parties(t).unionByName(new)
    results = r.select("seq", "result").join(ok.select("seq", "id"), "seq", "left")
    return {"results": results, "parties": table}


def create_products(t: Tables, rows: DataFrame) -> dict[str, DataFrame]:
    """Create products in bulk with defaults, duplicate-sku rejects and opening-stock movements.

    Title is required and trimmed; unit defaults to ``pcs`` and numbers to 0;
    stock is the given ``current_stock``, else ``opening_stock``. A non-empty
    sku already used, or used by an earlier row of the batch, is rejected.
    """
    from ..functions.values import padded_number
    from .journals import append_movements, number_after

    used = t.products.filter(F.col("sku").isNotNull() & (F.col("sku") != "")).select("sku").distinct() \
        .withColumn("_taken", F.lit(True))
    first = rows.filter((F.col("sku") != "") & ~blank("title")).groupBy("sku").agg(F.min("seq").alias("_first"))
    r = rows.join(used, "sku", "left").join(first, "sku", "left")
    result = (F.when(blank("title"), F.lit("blank_title"))
              .when(F.col("_taken").isNotNull() | (F.col("_first").isNotNull() & (F.col("seq") != F.col("_first"))),
                    F.lit("duplicate_sku"))
              .otherwise(F.lit("created")))
    r = r.withColumn("result", result)
    ok = number_after(r.filter(F.col("result") == "created"), t.products, ["seq"])
    zero = F.lit(0).cast(MONEY)
    now = F.current_timestamp().cast("timestamp_ntz")
    new = ok.select(
        "id", padded_number("PROD-", "id", 4).alias("product_code"), strip_ws("title").alias("title"), "description",
        F.coalesce(F.when(F.col("unit") != "", F.col("unit")), F.lit("pcs")).alias("unit"),
        F.coalesce(F.col("sale_price").cast(MONEY), zero).alias("sale_price"),
        F.coalesce(F.col("purchase_price").cast(MONEY), zero).alias("purchase_price"),
        F.coalesce(F.col("tax_percent").cast("decimal(5,2)"), F.lit(0).cast("decimal(5,2)")).alias("tax_percent"),
        F.coalesce(F.col("current_stock").cast(MONEY), F.col("opening_stock").cast(MONEY), zero).alias("current_stock"),
        F.coalesce(F.col("min_stock_alert").cast(MONEY), zero).alias("min_stock_alert"),
        F.lit(True).alias("is_active"), now.alias("created_at"), now.alias("updated_at"),
        F.lit(None).cast("string").alias("image_url"), "category", "sku",
        F.coalesce(F.col("opening_stock").cast(MONEY), zero).alias("opening_stock"),
        F.coalesce(F.col("opening_stock_rate").cast(MONEY), zero).alias("opening_stock_rate"))
    opening = opening_stock_movements(new).withColumn("seq", F.col("product_id")).withColumn("line_no", F.lit(0)) \
        .withColumn("created_by", F.lit(None).cast("long")).withColumn("created_at", now)
    empty_start = t.spark.createDataFrame([], "id long, current_stock decimal(12,2)")
    movements, _ = append_movements(t.stock_movements, empty_start, opening.drop("balance_after"))
    products = t.products.unionByName(new.select(*t.products.columns))
    results = r.select("seq", "result").join(ok.select("seq", "id"), "seq", "left")
    return {"results": results, "products": products, "movements": movements}


PRODUCT_EDIT_FIELDS = ("title", "description", "unit", "sale_price", "purchase_price", "tax_percent", "current_stock",
                       "min_stock_alert", "category", "sku", "opening_stock_rate")
_EDIT_DEFAULTS = {"unit": "pcs"} | dict.fromkeys(("sale_price", "purchase_price", "tax_percent", "current_stock",
                                                  "min_stock_alert", "opening_stock_rate"), 0)


def update_products(t: Tables, changes: DataFrame, deactivate: DataFrame | None = None) -> dict[str, DataFrame]:
    """Apply product edits in bulk: the latest edit per id replaces all editable fields.

    A blank title is rejected, then an unknown id. Omitted numbers become 0, an
    omitted unit ``pcs`` and empty text null; ``opening_stock`` is kept. ``deactivate`` (``seq``, ``id``)
    marks products inactive; an unknown id is rejected.
    """
    known = t.products.select("id").withColumn("_known", F.lit(True))
    c = changes.join(known, "id", "left")
    c = c.withColumn("result", F.when(blank("title"), F.lit("blank_title"))
                     .when(F.col("_known").isNull(), F.lit("unknown_id")).otherwise(F.lit("updated")))
    ok = c.filter(F.col("result") == "updated")
    latest = ok.groupBy("id").agg(F.max_by(F.struct(*PRODUCT_EDIT_FIELDS), "seq").alias("_e"))
    p = t.products.join(latest, "id", "left")
    cols = []
    for f in t.products.columns:
        if f in PRODUCT_EDIT_FIELDS:
            v = F.col(f"_e.{f}")
            if f == "title":
                v = strip_ws(v)
            elif f in ("description", "category", "sku", "unit"):
                v = F.when(v != "", v)
            if f in _EDIT_DEFAULTS:
                v = F.coalesce(v, F.lit(_EDIT_DEFAULTS[f]))
            cols.append(F.when(F.col("_e").isNotNull(), v.cast(t.products.schema[f].dataType)).otherwise(F.col(f))
                        .alias(f))
        else:
            cols.append(F.col(f))
    products = p.select(*cols)
    results = c.select("seq", "id", "result")
    if deactivate is not None:
        d = deactivate.join(known, "id", "left").withColumn(
            "result", F.when(F.col("_known").isNull(), F.lit("unknown_id")).otherwise(F.lit("deactivated")))
        off = d.filter(F.col("result") == "deactivated").select(F.col("id").alias("_off")).distinct()
        products = products.join(off, products["id"] == off["_off"], "left") \
            .withColumn("is_active", F.when(F.col("_off").isNotNull(), F.lit(False)).otherwise(F.col("is_active"))) \
            .select(*t.products.columns)
        results = results.unionByName(d.select("seq", "id", "result"))
    return {"results": results, "products": products}
