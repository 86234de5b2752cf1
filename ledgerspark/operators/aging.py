"""Receivables and payables aging.

A document is open when it is live and its present due is above zero. Its age
is ``as_of - document date`` in days, floored at 0; the due falls into one of
four buckets by the raw day difference, and a future-dated document (negative
difference) counts in the total but in no bucket. ``as_of`` moves the clock; it
does not rewind payments made after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.values import BALANCE, MONEY
from ..sources.tables import Tables
from .sides import Side, is_live

BUCKETS = (("bucket_0_30", 0, 30), ("bucket_31_60", 31, 60), ("bucket_61_90", 61, 90), ("bucket_90_plus", 91, None))


def aging_detail(t: Tables, side: Side, as_of: dt.date) -> DataFrame:
    """Every open live document of ``side`` with its age and bucketed due."""
    docs = side.documents(t).filter(is_live() & (F.col("due_amount") > 0))
    parties = side.parties(t).select(F.col("id").alias(side.party_id), side.party_name)
    d = F.datediff(F.lit(as_of), F.col(side.doc_date))
    zero = F.lit(0).cast(MONEY)
    buckets = {}
    for name, lo, hi in BUCKETS:
        cond = d >= lo if hi is None else d.between(lo, hi)
        buckets[name] = F.when(cond, F.col("due_amount")).otherwise(zero)
    return (docs.join(parties, side.party_id, "inner")
            .select(F.col("id").alias("document_id"), side.doc_no, side.doc_date, side.party_id,
                    side.party_name, "total_amount", "paid_amount", "due_amount",
                    F.greatest(d, F.lit(0)).cast("int").alias("age_days"),
                    *[c.alias(n) for n, c in buckets.items()]))


def aging_summary(t: Tables, side: Side, as_of: dt.date) -> DataFrame:
    """One row: total open due (future-dated included) and each bucket's sum."""
    detail = aging_detail(t, side, as_of)
    cols = ["due_amount", *[b[0] for b in BUCKETS]]
    names = ["total_due", *[b[0] for b in BUCKETS]]
    return detail.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(BALANCE).alias(n) for c, n in zip(cols, names)])


def aging_by_party(t: Tables, side: Side, as_of: dt.date) -> DataFrame:
    """Per party with open documents: count, total due, bucket sums and oldest age."""
    detail = aging_detail(t, side, as_of)
    return (detail.groupBy(side.party_id)
            .agg(F.first(side.party_name).alias(side.party_name),
                 F.count(F.lit(1)).alias("open_count"),
                 F.sum("due_amount").cast(BALANCE).alias("total_due"),
                 *[F.sum(b[0]).cast(BALANCE).alias(b[0]) for b in BUCKETS],
                 F.max("age_days").alias("oldest_age_days")))


def _detail_sql(side: Side) -> str:
    return f"""
SELECT d.id AS document_id, d.{side.doc_no}, d.{side.doc_date}, d.{side.party_id}, p.{side.party_name},
       d.total_amount, d.paid_amount, d.due_amount,
       CAST(greatest(DATE '{{as_of}}' - d.{side.doc_date}, 0) AS INTEGER) AS age_days,
       CAST(CASE WHEN DATE '{{as_of}}' - d.{side.doc_date} BETWEEN 0 AND 30 THEN d.due_amount ELSE 0 END AS DECIMAL(12,2)) AS bucket_0_30,
       CAST(CASE WHEN DATE '{{as_of}}' - d.{side.doc_date} BETWEEN 31 AND 60 THEN d.due_amount ELSE 0 END AS DECIMAL(12,2)) AS bucket_31_60,
       CAST(CASE WHEN DATE '{{as_of}}' - d.{side.doc_date} BETWEEN 61 AND 90 THEN d.due_amount ELSE 0 END AS DECIMAL(12,2)) AS bucket_61_90,
       CAST(CASE WHEN DATE '{{as_of}}' - d.{side.doc_date} > 90 THEN d.due_amount ELSE 0 END AS DECIMAL(12,2)) AS bucket_90_plus
FROM {side.doc_table} d JOIN {side.party_table} p ON p.id = d.{side.party_id}
WHERE d.status IS DISTINCT FROM 'CANCELLED' AND d.due_amount > 0"""


def _summary_sql(side: Side) -> str:
    return f"""
SELECT CAST(coalesce(sum(due_amount), 0) AS DECIMAL(22,2)) AS total_due,
       CAST(coalesce(sum(bucket_0_30), 0) AS DECIMAL(22,2)) AS bucket_0_30,
       CAST(coalesce(sum(bucket_31_60), 0) AS DECIMAL(22,2)) AS bucket_31_60,
       CAST(coalesce(sum(bucket_61_90), 0) AS DECIMAL(22,2)) AS bucket_61_90,
       CAST(coalesce(sum(bucket_90_plus), 0) AS DECIMAL(22,2)) AS bucket_90_plus
FROM ({_detail_sql(side)}) x"""


def _by_party_sql(side: Side) -> str:
    return f"""
SELECT {side.party_id}, any_value({side.party_name}) AS {side.party_name}, count(*) AS open_count,
       CAST(sum(due_amount) AS DECIMAL(22,2)) AS total_due,
       CAST(sum(bucket_0_30) AS DECIMAL(22,2)) AS bucket_0_30,
       CAST(sum(bucket_31_60) AS DECIMAL(22,2)) AS bucket_31_60,
       CAST(sum(bucket_61_90) AS DECIMAL(22,2)) AS bucket_61_90,
       CAST(sum(bucket_90_plus) AS DECIMAL(22,2)) AS bucket_90_plus,
       max(age_days) AS oldest_age_days
FROM ({_detail_sql(side)}) x GROUP BY {side.party_id}"""


def _sides():
    from .sides import PURCHASES, SALES
    return SALES, PURCHASES


# Reference SQL (DuckDB dialect) stating each aging result; ``{as_of}`` is an ISO date.
AGING_DETAIL_CUSTOMERS_SQL = _detail_sql(_sides()[0])
AGING_DETAIL_SUPPLIERS_SQL = _detail_sql(_sides()[1])
AGING_SUMMARY_CUSTOMERS_SQL = _summary_sql(_sides()[0])
AGING_SUMMARY_SUPPLIERS_SQL = _summary_sql(_sides()[1])
AGING_BY_CUSTOMER_SQL = _by_party_sql(_sides()[0])
