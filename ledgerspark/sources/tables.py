"""Declared schemas and typed reads of the snapshot tables.

Money and quantities are ``decimal(12,2)``, tax rates ``decimal(5,2)``,
business dates ``date`` and bookkeeping times ``timestamp_ntz``. Every read
returns the declared column order and types, and a column that an older
extract lacks is added by :func:`upgrade_schema`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.session import is_missing

MONEY = T.DecimalType(12, 2)
PCT = T.DecimalType(5, 2)
BALANCE = T.DecimalType(22, 2)
TS = T.TimestampNTZType()


def _s(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in fields])


def _party(code: str, name: str) -> T.StructType:
    return _s(("id", T.LongType(), False), (code, T.StringType(), False), (name, T.StringType(), False),
              ("phone", T.StringType(), True), ("email", T.StringType(), True),
              ("address", T.StringType(), True), ("opening_balance", MONEY, True),
              ("created_at", TS, True), ("updated_at", TS, True))


def _document(no: str, party: str, date: str, with_type: bool) -> T.StructType:
    head = [("id", T.LongType(), False), (no, T.StringType(), False), (party, T.LongType(), False),
            (date, T.DateType(), False)]
    if with_type:
        head.append(("invoice_type", T.StringType(), False))
    tail = [("subtotal", MONEY, False), ("tax_amount", MONEY, False), ("discount_amount", MONEY, False),
            ("total_amount", MONEY, False), ("paid_amount", MONEY, False), ("due_amount", MONEY, False),
            ("notes", T.StringType(), True), ("status", T.StringType(), False),
            ("created_by", T.LongType(), True), ("created_at", TS, True), ("updated_at", TS, True)]
    return _s(*head, *tail)


RETURN_ITEM = _s(("product_id", T.LongType(), True), ("quantity", MONEY, True), ("unit_price", MONEY, True),
                 ("tax_percent", PCT, True), ("tax_amount", MONEY, True), ("line_total", MONEY, True))
ALLOCATION = _s(("document_id", T.LongType(), True), ("allocated_amount", MONEY, True), ("created_at", TS, True))

SCHEMAS: dict[str, T.StructType] = {
    "customers": _party("customer_code", "customer_name"),
    "suppliers": _party("supplier_code", "supplier_name"),
    "products": _s(("id", T.LongType(), False), ("product_code", T.StringType(), False),
                   ("title", T.StringType(), False), ("description", T.StringType(), True),
                   ("unit", T.StringType(), True), ("sale_price", MONEY, False), ("purchase_price", MONEY, False),
                   ("tax_percent", PCT, True), ("current_stock", MONEY, False), ("min_stock_alert", MONEY, True),
                   ("is_active", T.BooleanType(), False), ("created_at", TS, True), ("updated_at", TS, True),
                   ("image_url", T.StringType(), True), ("category", T.StringType(), True),
                   ("sku", T.StringType(), True), ("opening_stock", MONEY, False),
                   ("opening_stock_rate", MONEY, False)),
    "sales_invoices": _document("invoice_no", "customer_id", "invoice_date", True),
    "sales_invoice_items": _s(("id", T.LongType(), False), ("invoice_id", T.LongType(), False),
                              ("product_id", T.LongType(), False), ("quantity", MONEY, False),
                              ("unit_price", MONEY, False), ("tax_percent", PCT, False),
                              ("tax_amount", MONEY, False), ("line_total", MONEY, False),
                              ("created_at", TS, True)),
    "purchase_bills": _document("bill_no", "supplier_id", "bill_date", False),
    "sales_returns": _s(("id", T.LongType(), False), ("return_no", T.StringType(), False),
                        ("invoice_id", T.LongType(), False), ("customer_id", T.LongType(), False),
                        ("return_date", T.DateType(), False), ("subtotal", MONEY, False),
                        ("tax_amount", MONEY, False), ("total_amount", MONEY, False),
                        ("remarks", T.StringType(), True), ("created_by", T.LongType(), True),
                        ("created_at", TS, True), ("items", T.ArrayType(RETURN_ITEM, True), False)),
    "payments": _s(("id", T.LongType(), False), ("payment_type", T.StringType(), False),
                   ("reference_type", T.StringType(), False), ("reference_id", T.LongType(), True),
                   ("customer_id", T.LongType(), True), ("supplier_id", T.LongType(), True),
                   ("amount", MONEY, False), ("payment_method", T.StringType(), True),
                   ("payment_date", T.DateType(), False), ("remarks", T.StringType(), True),
                   ("created_by", T.LongType(), True), ("created_at", TS, True),
                   ("reference_no", T.StringType(), True),
                   ("allocations", T.ArrayType(ALLOCATION, True), False)),
    "customer_ledger": _s(("id", T.LongType(), False), ("customer_id", T.LongType(), False),
                          ("entry_date", T.DateType(), False), ("reference_type", T.StringType(), False),
                          ("reference_id", T.LongType(), False), ("debit", MONEY, False),
                          ("credit", MONEY, False), ("balance", MONEY, False),
                          ("remarks", T.StringType(), True), ("created_by", T.LongType(), True),
                          ("created_at", TS, True)),
    "stock_movements": _s(("id", T.LongType(), False), ("product_id", T.LongType(), False),
                          ("movement_type", T.StringType(), False), ("reference_type", T.StringType(), False),
                          ("reference_id", T.LongType(), False), ("quantity_in", MONEY, False),
                          ("quantity_out", MONEY, False), ("balance_after", MONEY, False),
                          ("remarks", T.StringType(), True), ("created_by", T.LongType(), True),
                          ("created_at", TS, True)),
    "expenses": _s(("id", T.LongType(), False), ("category", T.StringType(), False),
                   ("description", T.StringType(), False), ("amount", MONEY, False),
                   ("expense_date", T.DateType(), False), ("payment_method", T.StringType(), True),
                   ("reference_no", T.StringType(), True), ("notes", T.StringType(), True),
                   ("created_by", T.LongType(), True), ("created_at", TS, True), ("updated_at", TS, True)),
    "posting_requests": _s(("seq", T.LongType(), False), ("kind", T.StringType(), False),
                           ("user_id", T.LongType(), True), ("posted_at", TS, False),
                           ("body", T.StringType(), False)),
}

SCHEMAS["purchase_returns"] = _s(("id", T.LongType(), False), ("return_no", T.StringType(), False),
                                 ("purchase_bill_id", T.LongType(), False), ("supplier_id", T.LongType(), False),
                                 ("return_date", T.DateType(), False), ("subtotal", MONEY, False),
                                 ("tax_amount", MONEY, False), ("total_amount", MONEY, False),
                                 ("remarks", T.StringType(), True), ("created_by", T.LongType(), True),
                                 ("created_at", TS, True), ("items", T.ArrayType(RETURN_ITEM, True), False))
SCHEMAS["supplier_ledger"] = T.StructType(
    [T.StructField("supplier_id", T.LongType(), False) if f.name == "customer_id" else f
     for f in SCHEMAS["customer_ledger"].fields])
SCHEMAS["purchase_bill_items"] = _s(("id", T.LongType(), False), ("bill_id", T.LongType(), False),
                                    ("product_id", T.LongType(), False), ("quantity", MONEY, False),
                                    ("unit_cost", MONEY, False), ("tax_percent", PCT, False),
                                    ("tax_amount", MONEY, False), ("line_total", MONEY, False),
                                    ("created_at", TS, True))
SCHEMAS["audit_logs"] = _s(("id", T.LongType(), False), ("user_id", T.LongType(), True),
                           ("action_type", T.StringType(), False), ("module_name", T.StringType(), False),
                           ("record_id", T.LongType(), True), ("description", T.StringType(), True),
                           ("metadata", T.StringType(), True), ("created_at", TS, True))

# Tables that posting writes but an extract may not carry; absent ones read as empty.
OPTIONAL_TABLES = ("purchase_returns", "supplier_ledger", "purchase_bill_items", "audit_logs")

SNAPSHOT_TABLES = ("customers", "suppliers", "products", "sales_invoices", "sales_invoice_items",
                   "purchase_bills", "sales_returns", "payments", "customer_ledger", "stock_movements",
                   "expenses")

# Columns added by later schema migrations, with the value an older extract
# gets for them: null, except the opening-stock pair, which starts at zero.
LATER_COLUMNS: dict[str, dict[str, object]] = {
    "products": {"image_url": None, "category": None, "sku": None,
                 "opening_stock": 0, "opening_stock_rate": 0},
    "payments": {"reference_no": None},
}


def upgrade_schema(df: DataFrame, table: str) -> DataFrame:
    """Bring an extract of ``table`` up to the current schema.

    Columns the extract lacks are added with their migration default; present
    columns keep their values exactly. The result has the declared column order
    and types, so applying it to a current extract changes nothing.
    """
    later = LATER_COLUMNS.get(table, {})
    cols = []
    for field in SCHEMAS[table].fields:
        if field.name in df.columns:
            value = F.col(field.name)
        else:
            value = F.lit(later.get(field.name))
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Typed read of one table stored as ``{root}/{table}.{fmt}``.

    Self-describing formats (Parquet, ORC) are read with the file schema, which
    costs only a footer read, so a column an older extract lacks is known to be
    missing and gets its migration default. Text formats (JSON, CSV) are parsed
    with the declared schema. Either way the result has the declared types, and
    Catalyst prunes the scan to the columns a query uses.
    """
    path = f"{root.rstrip('/')}/{table}.{fmt}"
    reader = spark.read.options(**(options or {})).format(fmt)
    if fmt not in ("parquet", "orc"):
        reader = reader.schema(SCHEMAS[table])
    return upgrade_schema(reader.load(path), table)


class Tables:
    """Lazy bundle of typed snapshot tables under one root folder.

    ``t.sales_invoices`` reads (once) and returns the typed DataFrame. Tables
    can also be given directly, which is how tests pass small inputs.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, fmt: str = "parquet",
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})
        #: The parsed requests, once a job has stored them.
        self.parsed_requests: DataFrame | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if self.root is None:
                self._frames[name] = self.empty(name)
            elif name in OPTIONAL_TABLES:
                try:
                    self._frames[name] = read_table(self.spark, self.root, name, self.fmt)
                except AnalysisException as error:
                    if not is_missing(error):
                        raise
                    self._frames[name] = self.empty(name)
            else:
                self._frames[name] = read_table(self.spark, self.root, name, self.fmt)
        return self._frames[name]

    def empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], SCHEMAS[name])

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new bundle with some tables swapped, for chaining postings."""
        merged = dict(self._frames)
        merged.update(frames)
        out = Tables(self.spark, self.root, self.fmt, merged)
        if "posting_requests" not in frames:
            out.parsed_requests = self.parsed_requests
        return out


def load_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> Tables:
    """Open the snapshot and request tables under ``root``."""
    return Tables(spark, root, fmt)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """``unionByName`` over a list, tolerating columns missing on some inputs."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
