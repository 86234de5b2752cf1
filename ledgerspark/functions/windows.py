"""Skew-safe running sums, numbering and previous-row lookups.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task. In
this domain a few keys are very hot (the walk-in customer, a staple product),
and a key may hold a third of all rows, so such a window would put that third
on one executor. The helpers here split each key's rows into *order buckets*:
ranges of the ordering column, so every bucket is a contiguous slice of the
key's order. They then

1. aggregate each ``(key, bucket)`` (map-side combined, so hot keys are cheap),
2. prefix-sum those bucket totals per key (at most ``buckets`` rows per key),
3. run the real window inside ``(key, bucket)`` and add the bucket offset.

A hot key thus spreads over up to ``buckets`` tasks, and the result equals the
plain window exactly. With no key the same method numbers a whole table
without a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_order_bucket"

#: Parts of about equally many rows that quantiles cut the order values into.
SEGMENTS = 16


def default_buckets(df: DataFrame) -> int:
    """Order buckets per key: the session's shuffle parallelism, at least 8."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(8, parts)


def order_edges(df: DataFrame, order_value: Column) -> list[int]:
    """The quantiles between the segments of a numeric order value.

    Steps that order by the same value many times take them once and hand them
    on as ``edges``. Results don't depend on them, only how evenly rows spread.
    """
    return df.agg(_quantiles(order_value.cast("long"))).first()[0] or [0] * (SEGMENTS + 1)


def _quantiles(value: Column) -> Column:
    return F.percentile_approx(value, [i / SEGMENTS for i in range(SEGMENTS + 1)], 1000)


def with_order_bucket(df: DataFrame, order_value: Column, buckets: int | None = None,
                      edges: list[int] | None = None) -> DataFrame:
    """Add ``_order_bucket``, which never decreases along a numeric order value.

    Quantiles cut the values into segments of about equally many rows, and each
    segment is divided evenly. Values far off, or ids from distant ranges, thus
    don't push the rest into one bucket. The quantiles come from a one-row
    aggregate joined back as a broadcast (its size is one row, whatever the
    data), so the plan stays lazy. With ``edges`` nothing is aggregated.
    """
    parts = -(-(buckets or default_buckets(df)) // SEGMENTS)
    df = df.withColumn("_order_value", order_value.cast("long"))
    if edges is None:
        df = df.crossJoin(F.broadcast(df.agg(_quantiles(F.col("_order_value")).alias("_edges"))))
    else:
        df = df.withColumn("_edges", F.expr(f"array({', '.join(f'{e}L' for e in edges)})"))
    # As text these are one call each; built from columns they take about a hundred.
    segment = " + ".join(f"int(_order_value > _edges[{i}])" for i in range(1, SEGMENTS))
    low, high = "double(get(_edges, _segment))", "double(get(_edges, _segment + 1))"
    inside = f"floor((_order_value - {low}) / (({high} - {low}) / {parts} + 1))"
    bucket = f"bigint(coalesce(_segment * {parts} + greatest(0, least({parts - 1}, {inside})), 0))"
    return (df.withColumn("_segment", F.expr(segment)).withColumn(_B, F.expr(bucket))
            .drop("_edges", "_segment", "_order_value"))


def _keys_b(keys: list[str]) -> list[str]:
    return [*keys, _B]


def running_sums(df: DataFrame, keys: list[str], order: list[Column], values: dict[str, Column],
                 bucket_value: Column, buckets: int | None = None,
                 inclusive: bool = True, edges: list[int] | None = None) -> DataFrame:
    """Add running sums of ``values`` per ``keys`` in ``order``.

    ``order`` must be a total order within a key; ``bucket_value`` a numeric
    value that never decreases along it (usually its first column).
    ``inclusive=False`` sums only the earlier rows. Sums over nothing are 0.
    """
    b = with_order_bucket(df, bucket_value, buckets, edges)
    tmp = {name: f"_v_{name}" for name in values}
    b = b.withColumns({tmp[name]: expr for name, expr in values.items()})
    totals = b.groupBy(*_keys_b(keys)).agg(*[F.sum(tmp[n]).alias(tmp[n]) for n in values])
    per_key = Window.partitionBy(*keys) if keys else Window.partitionBy()
    before = per_key.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*_keys_b(keys), *[
        F.coalesce(F.sum(tmp[n]).over(before), F.lit(0)).alias(f"_off_{n}") for n in values])
    frame_end = Window.currentRow if inclusive else -1
    inner = Window.partitionBy(*_keys_b(keys)).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    b = b.withColumns({f"_in_{n}": F.coalesce(F.sum(tmp[n]).over(inner), F.lit(0)) for n in values})
    out = b.join(offsets, _keys_b(keys), "inner")
    out = out.withColumns({n: F.col(f"_in_{n}") + F.col(f"_off_{n}") for n in values})
    drop = [_B, *tmp.values(), *[f"_in_{n}" for n in values], *[f"_off_{n}" for n in values]]
    return out.drop(*drop)


def row_numbers(df: DataFrame, keys: list[str], order: list[Column], name: str,
                bucket_value: Column, buckets: int | None = None, edges: list[int] | None = None) -> DataFrame:
    """Add ``name`` numbering rows from 1 per ``keys`` in ``order`` (like ``row_number``)."""
    out = running_sums(df, keys, order, {name: F.lit(1).cast("long")}, bucket_value, buckets, edges=edges)
    return out


def previous_values(df: DataFrame, keys: list[str], order_col: str, values: list[str],
                    buckets: int | None = None, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<value>`` from the previous row per ``keys`` by ``order_col`` (numeric, unique).

    Also adds ``has_prev``, false on each key's first row. Inside a bucket the
    previous row comes from ``lag``; the first row of a bucket takes the last
    row of the nearest earlier non-empty bucket of the same key.
    """
    b = with_order_bucket(df, F.col(order_col), buckets)
    last = b.groupBy(*_keys_b(keys)).agg(
        F.max(order_col).alias("_last_order"),
        *[F.max_by(v, order_col).alias(f"_last_{v}") for v in values])
    per_key = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(_B)
    carry = last.select(*_keys_b(keys),
                        F.lag("_last_order").over(per_key).alias("_carry_order"),
                        *[F.lag(f"_last_{v}").over(per_key).alias(f"_carry_{v}") for v in values])
    inner = Window.partitionBy(*_keys_b(keys)).orderBy(order_col)
    b = b.withColumn("_lag_order", F.lag(order_col).over(inner))
    b = b.withColumns({f"_lag_{v}": F.lag(v).over(inner) for v in values})
    out = b.join(carry, _keys_b(keys), "inner")
    first_in_bucket = F.col("_lag_order").isNull()
    out = out.withColumns({f"{prefix}{v}": F.when(first_in_bucket, F.col(f"_carry_{v}"))
                           .otherwise(F.col(f"_lag_{v}")) for v in values})
    out = out.withColumn("has_prev", ~first_in_bucket | F.col("_carry_order").isNotNull())
    drop = [_B, "_lag_order", "_carry_order", *[f"_lag_{v}" for v in values], *[f"_carry_{v}" for v in values]]
    return out.drop(*drop)


def last_before(df: DataFrame, keys: list[str], order_col: str, value_col: str, name: str,
                buckets: int | None = None, edges: list[int] | None = None) -> DataFrame:
    """Add ``name``: the last non-null ``value_col`` among the key's rows with a strictly smaller order.

    ``order_col`` is numeric. Like the other helpers it splits each key into
    order buckets: inside a bucket a range frame ending before the current
    order value finds the value; the first rows of a bucket take the last
    value of the nearest earlier bucket that has one.
    """
    b = with_order_bucket(df, F.col(order_col), buckets, edges)
    # Buckets without a value still need the carry from before them.
    last = b.groupBy(*_keys_b(keys)).agg(
        F.max_by(value_col, F.when(F.col(value_col).isNotNull(), F.col(order_col))).alias("_bucket_last"))
    per_key = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(_B) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(*_keys_b(keys), F.last("_bucket_last", ignorenulls=True).over(per_key).alias("_carry"))
    inner = Window.partitionBy(*_keys_b(keys)).orderBy(F.col(order_col)).rangeBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_inner", F.last(value_col, ignorenulls=True).over(inner))
    out = b.join(carry, _keys_b(keys), "left")
    return out.withColumn(name, F.coalesce("_inner", "_carry")).drop(_B, "_inner", "_carry")
