"""Spark session helpers."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def build_session(master: str | None = None, app_name: str = "ledgerspark",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    UTC session time zone (business dates must not shift), AQE with partition
    coalescing and skew-join splitting, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is stored at its path, and not for any other reason."""
    return error.getCondition() == "PATH_NOT_FOUND"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage with reliable checkpoints, which must live
    on storage every executor can reach. The folder comes from the session;
    nothing is invented here, so a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return configured


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage and the query plan at once: the result plans as a
    plain Parquet scan, so iterative jobs do not drag earlier rounds' plans
    along, and an executor lost later recomputes nothing before this point.
    """
    spark = df.sparkSession
    base = checkpoint_dir(spark).rstrip("/")
    path = f"{base}/ledgerspark-steps/{label}-{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    # The schema is known, so no job has to look it up in the files.
    return spark.read.schema(df.schema).parquet(path)


def at_once(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run steps that don't need each other at the same time; return their results in order.

    A step made of short Spark jobs leaves most executors idle while the next
    job is planned, so several of them share the cluster well.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
        return [step.result() for step in running]
