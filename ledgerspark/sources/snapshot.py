"""Labelled snapshots: typed ingest, validation and a row-count manifest written last.

Parquet files cannot be updated in place, so every posting run writes a new
labelled snapshot. Each write goes to a version folder of its own under the
label; a marker, written after everything else, makes it the one that readers
open. Writing a label again thus replaces it in one step: a run that stops
halfway leaves the old snapshot as it was. Row counts come from
``DataFrame.observe`` on the write itself, so no table is scanned twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..session import is_missing
from .tables import SNAPSHOT_TABLES, Tables, load_tables


def current_version(spark: SparkSession, dest_root: str, label: str) -> tuple[int, str | None]:
    """Number and folder of the newest complete version under a label; 0 and None if there is none."""
    base = f"{dest_root.rstrip('/')}/{label}"
    try:
        newest = spark.read.parquet(f"{base}/_versions").agg(F.max(F.struct("number", "folder")).alias("v")).first()["v"]
    except AnalysisException as error:
        if not is_missing(error):
            raise
        newest = None
    return (newest["number"], f"{base}/{newest['folder']}") if newest else (0, None)


def write_snapshot(t: Tables, dest_root: str, label: str, tables: tuple[str, ...] = SNAPSHOT_TABLES,
                   violations: DataFrame | None = None) -> DataFrame:
    """Write ``tables`` of ``t`` under ``dest_root/label`` and the manifest last; return the manifest.

    The manifest has one row per table: ``table_name``, ``row_count`` (every
    row written) and ``violation_count`` (that table's rows in ``violations``,
    0 if none).
    """
    spark = t.spark
    base, version = f"{dest_root.rstrip('/')}/{label}", uuid.uuid4().hex
    counts = {}
    for name in tables:
        obs = Observation(f"rows_{name}")
        df = getattr(t, name).observe(obs, F.count(F.lit(1)).alias("n"))
        df.write.parquet(f"{base}/{version}/{name}")
        counts[name] = int(obs.get["n"])
    manifest = spark.createDataFrame([(n, counts[n]) for n in tables], "table_name string, row_count long")
    if violations is not None:
        per = violations.groupBy("table_name").agg(F.count(F.lit(1)).alias("violation_count"))
        manifest = manifest.join(per, "table_name", "left")
    else:
        manifest = manifest.withColumn("violation_count", F.lit(None).cast("long"))
    manifest = manifest.select("table_name", "row_count",
                               F.coalesce("violation_count", F.lit(0)).cast("long").alias("violation_count"))
    path = f"{base}/{version}/_manifest"
    manifest.coalesce(1).write.parquet(path)
    number = current_version(spark, dest_root, label)[0] + 1
    marker = spark.createDataFrame([(number, version)], "number long, folder string")
    marker.coalesce(1).write.mode("append").parquet(f"{base}/_versions")
    return spark.read.parquet(path)


def ingest_snapshot(spark: SparkSession, source_root: str, dest_root: str, label: str,
                    fmt: str = "parquet") -> DataFrame:
    """Typed read of the eleven snapshot tables, constraint check, labelled write, manifest."""
    from ..operators.checks import constraint_violations

    t = load_tables(spark, source_root, fmt)
    violations = constraint_violations(t)
    return write_snapshot(t, dest_root, label, SNAPSHOT_TABLES, violations)


def read_snapshot(spark: SparkSession, dest_root: str, label: str) -> Tables:
    """Open the newest complete snapshot that :func:`write_snapshot` wrote under a label."""
    _, folder = current_version(spark, dest_root, label)
    if folder is None:
        raise FileNotFoundError(f"no complete snapshot named {label!r} in {dest_root}")
    frames = {name: spark.read.parquet(f"{folder}/{name}") for name in SNAPSHOT_TABLES}
    return Tables(spark, None, frames=frames)
