"""Intake of raw posting requests: collapse repeated deliveries, parse JSON, quarantine.

A request is identified by its caller-given ``seq``. Deliveries can repeat
(identical rows), arrive late or out of order, and bodies can be cut off. The
intake is one ``groupBy(seq)`` (map-side combined) plus column expressions:

* rows of one ``seq`` that agree in every column are one request; rows that
  differ are a ``conflict``;
* a body that is not a JSON object is ``malformed``;
* a kind outside the known list is ``unknown_kind``;
* everything else is ``ok`` and gets a parsed body struct ``b`` whose fields
  are the raw JSON text of each value (numbers keep their text, arrays and
  objects their JSON), typed later by the posting jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.values import is_json_object
from ..session import materialize
from .tables import Tables

KINDS = ("INVOICE", "BILL", "RECEIPT", "SUPPLIER_PAYMENT", "SALES_RETURN", "PURCHASE_RETURN", "INVOICE_CANCEL",
         "BILL_CANCEL", "ADJUSTMENT", "EXPENSE")
ITEM_KINDS = ("INVOICE", "BILL", "SALES_RETURN", "PURCHASE_RETURN")
ALLOCATION_KINDS = ("RECEIPT", "SUPPLIER_PAYMENT")

# Every top-level field any request kind may carry.
BODY_FIELDS = ("customer_id", "supplier_id", "invoice_type", "invoice_date", "bill_date", "discount_amount",
               "paid_amount", "notes", "items", "amount", "payment_date", "payment_method", "reference_no",
               "remarks", "reference_id", "reference_type", "allocations", "invoice_id", "purchase_bill_id",
               "return_date", "parent_seq", "cancel_date", "product_id", "adjustment_type", "quantity", "reason",
               "category", "description", "expense_date")
ITEM_FIELDS = ("product_id", "quantity", "unit_price", "unit_cost", "parent_seq")
ALLOCATION_FIELDS = ("invoice_id", "purchase_bill_id", "parent_seq", "allocated_amount")

BODY_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in BODY_FIELDS])
ITEM_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in ITEM_FIELDS])
ALLOCATION_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in ALLOCATION_FIELDS])

_ROW = ("kind", "user_id", "posted_at", "body")


def collapse_deliveries(requests: DataFrame) -> DataFrame:
    """One row per ``seq``: copies, whether the copies conflict, and the request's columns."""
    row = F.struct(*[F.col(c) for c in _ROW])
    g = requests.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"),
                                    F.max(row).alias("_hi"))
    return g.select("seq", "copies", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflict"),
                    *[F.col(f"_lo.{c}").alias(c) for c in _ROW])


def classify(collapsed: DataFrame) -> DataFrame:
    """Add ``status``, the parsed body ``b`` and ``line_count`` to collapsed requests."""
    status = (F.when(F.col("conflict"), F.lit("conflict"))
              .when(~is_json_object("body"), F.lit("malformed"))
              .when(~F.col("kind").isin(*KINDS), F.lit("unknown_kind"))
              .otherwise(F.lit("ok")))
    ok = F.col("status") == F.lit("ok")
    # Parsed in a step of their own: within one expression each field would parse the body again.
    out = collapsed.withColumn("status", status).withColumns({
        "_body": F.when(ok, F.from_json("body", BODY_SCHEMA)),
        "_arrays": F.when(ok, F.from_json("body", "items array<string>, allocations array<string>"))})
    # A string that holds an array's text is no array.
    fields = [F.when(F.col(f"_arrays.{f}").isNotNull(), F.col(f"_body.{f}")).alias(f) if f in ("items", "allocations")
              else F.col(f"_body.{f}") for f in BODY_FIELDS]
    out = out.withColumn("b", F.when(ok, F.struct(*fields))).drop("_body", "_arrays")
    lines = (F.when(F.col("kind").isin(*ITEM_KINDS), F.coalesce(F.json_array_length("b.items"), F.lit(0)))
             .when(F.col("kind").isin(*ALLOCATION_KINDS), F.coalesce(F.json_array_length("b.allocations"), F.lit(0))))
    return out.withColumn("line_count", F.when(F.col("status") == F.lit("ok"), lines).cast("int"))


def intake(requests: DataFrame) -> DataFrame:
    """Classified requests, one row per seq, with parsed bodies for the usable ones."""
    return classify(collapse_deliveries(requests))


def intake_summary(classified: DataFrame) -> DataFrame:
    """The public intake result: seq, kind (null on conflict), status, copies, line_count."""
    return classified.select("seq", F.when(~F.col("conflict"), F.col("kind")).alias("kind"), "status", "copies",
                             "line_count")


def quarantine(requests: DataFrame, classified: DataFrame) -> DataFrame:
    """The raw rows of every request that is not ``ok``, with the reason."""
    bad = classified.filter(F.col("status") != F.lit("ok")).select("seq", F.col("status").alias("reason"))
    return requests.join(bad, "seq", "inner")


def usable(classified: DataFrame, kind: str) -> DataFrame:
    """The ``ok`` requests of one kind (kind compared exactly)."""
    return classified.filter((F.col("status") == F.lit("ok")) & (F.col("kind") == F.lit(kind)))


def store_requests(t: Tables) -> DataFrame:
    """Parse the requests of ``t`` once, for jobs that read them several times, and return them classified."""
    if t.parsed_requests is None:
        t.parsed_requests = materialize(intake(t.posting_requests), "requests")
    return t.parsed_requests


def requests_of(t: Tables, kind: str) -> DataFrame:
    """The usable requests of one kind in ``t``, stored or parsed when read."""
    return usable(intake(t.posting_requests) if t.parsed_requests is None else t.parsed_requests, kind)


def elements(df: DataFrame, field: str, schema: T.StructType) -> DataFrame:
    """One row per element of the JSON array in ``b.<field>``, with ``line_no`` from 1 in array order.

    Elements that are not objects parse to all-null fields, so later rules see
    them as missing values rather than dropping them.
    """
    arr = F.from_json(F.when(F.json_array_length(f"b.{field}").isNotNull(), F.col(f"b.{field}")),
                      T.ArrayType(T.StringType()))
    return (df.select("*", F.posexplode(arr).alias("_pos", "_raw"))
            .withColumn("line_no", (F.col("_pos") + 1).cast("int"))
            .withColumn("e", F.from_json("_raw", schema))
            .drop("_pos"))


def intake_tables(requests: DataFrame) -> dict[str, DataFrame]:
    """All intake outputs: summary, quarantine, a header table per kind and a line table per array kind."""
    classified = intake(requests)
    out = {"summary": intake_summary(classified), "quarantine": quarantine(requests, classified)}
    for kind in KINDS:
        heads = usable(classified, kind)
        out[f"headers_{kind.lower()}"] = heads.select("seq", "kind", "user_id", "posted_at", "b.*")
        if kind in ITEM_KINDS:
            out[f"lines_{kind.lower()}"] = elements(heads, "items", ITEM_SCHEMA).select("seq", "line_no", "e.*")
        elif kind in ALLOCATION_KINDS:
            out[f"lines_{kind.lower()}"] = elements(heads, "allocations", ALLOCATION_SCHEMA) \
                .select("seq", "line_no", "e.*")
    return out
