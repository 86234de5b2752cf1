"""Edits and deletions of a table's rows, applied in ``seq`` order.

One by one, a change needs its row to exist still, and a rejected change has no
effect. A row goes with its first accepted deletion, so that one number for each
id settles which changes still found it; of the accepted edits only the last one
shows. Both are plain aggregates, combined before the shuffle, so a row may
have any number of changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPDATE, DELETE = "UPDATE", "DELETE"


def apply_changes(table: DataFrame, changes: DataFrame, fields: tuple[str, ...],
                  before_lookup: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply ``changes`` to ``table`` and return the decided changes, the rows left and the rows deleted.

    ``changes`` has a unique ``seq``, the ``id`` it aims at, ``action``
    (``UPDATE`` or ``DELETE``), ``fault`` (why it is not allowed, else null) and
    the new values of ``fields``. They come back with ``result``: ``updated``,
    ``deleted``, ``unknown_id`` (null ids and rows already deleted included) or
    the fault. Faults named in ``before_lookup`` count before a missing row does.

    Rows left and deleted have the columns of ``table`` with all edits made and
    ``last_seq``, the last accepted change, null if there was none.
    """
    deletion = F.col("action") == F.lit(DELETE)
    ends = changes.where(deletion & F.col("fault").isNull()).groupBy("id").agg(F.min("seq").alias("_end"))
    known = table.select("id").distinct().join(ends, "id", "left").withColumn("_known", F.lit(True))
    result = (F.when(F.col("fault").isin(*before_lookup), F.col("fault"))
              .when(F.col("_known").isNull() | (F.col("seq") > F.col("_end")), F.lit("unknown_id"))
              .when(F.col("fault").isNotNull(), F.col("fault"))
              .otherwise(F.when(deletion, F.lit("deleted")).otherwise(F.lit("updated"))))
    decided = changes.join(known, "id", "left").withColumn("result", result).drop("_known", "_end")
    edits = decided.where(F.col("result") == F.lit("updated")).groupBy("id").agg(
        F.max_by(F.struct(*fields), "seq").alias("_new"), F.max("seq").alias("_edited"))
    merged = table.join(edits, "id", "left").join(ends, "id", "left").select(
        *[F.when(F.col("_edited").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in fields else c
          for c in table.columns], F.coalesce("_end", "_edited").alias("last_seq"), "_end")
    return decided, merged.where(F.col("_end").isNull()).drop("_end"), merged.where(F.col("_end").isNotNull()).drop("_end")
