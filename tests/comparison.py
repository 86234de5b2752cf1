"""Comparisons of jobs with SQL, and small typed inputs.

The test data folder (holding sf0.001, sf0.01, sf0.1 and odd) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import decimal
import os

import duckdb

TABLES = ("customers", "suppliers", "products", "sales_invoices", "sales_invoice_items", "purchase_bills",
          "purchase_bill_items", "sales_returns", "payments", "customer_ledger", "supplier_ledger", "stock_movements", "expenses",
          "posting_requests")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str):
    got = rows_of(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"


def frame(spark, table: str, rows: list[dict]):
    """A typed DataFrame of ``table`` from dicts; absent fields are null, numbers become decimals."""
    from pyspark.sql import types as T

    from ledgerspark.sources.tables import SCHEMAS

    schema = SCHEMAS[table]

    def conv(v, dtype):
        if v is None:
            return None
        if isinstance(dtype, T.DecimalType):
            return decimal.Decimal(str(v))
        if isinstance(dtype, T.ArrayType):
            return [conv(x, dtype.elementType) for x in v]
        if isinstance(dtype, T.StructType):
            return tuple(conv(v.get(f.name), f.dataType) for f in dtype.fields)
        return v

    data = [tuple(conv(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    return spark.createDataFrame(data, nullable)
