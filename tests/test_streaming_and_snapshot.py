"""Streaming intake equals batch intake across a stop and restart; labelled snapshots round-trip."""

import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import pytest
from pyspark.sql.functions import lit, raise_error

from comparison import data_dir, frame, rows_of
from ledgerspark.plans.intake import request_intake
from ledgerspark.sources.snapshot import ingest_snapshot, read_snapshot, write_snapshot
from ledgerspark.sources.tables import SNAPSHOT_TABLES, Tables, load_tables, read_table


def test_snapshot_ingest_round_trip_and_rerun(spark):
    root = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = rows_of(ingest_snapshot(spark, root, work, "month-end"))
    second = rows_of(ingest_snapshot(spark, root, work, "month-end"))
    assert first == second
    assert {r[0] for r in first} == set(SNAPSHOT_TABLES)
    t = load_tables(spark, root)
    snap = read_snapshot(spark, work, "month-end")
    for name in SNAPSHOT_TABLES:
        assert rows_of(getattr(snap, name)) == rows_of(getattr(t, name)), name


def test_broken_rerun_leaves_the_old_snapshot(spark, tmp_path):
    def tables(stock):
        return Tables(spark, frames={"products": frame(spark, "products", [dict(id=1, current_stock=stock)])})

    def stock():
        return [r["current_stock"] for r in read_snapshot(spark, str(tmp_path), "a").products.collect()]

    with pytest.raises(FileNotFoundError):
        stock()
    write_snapshot(tables(1), str(tmp_path), "a")
    broken = tables(2).replace(stock_movements=spark.range(1).select(raise_error(lit("broken off")).alias("id")))
    with pytest.raises(Exception, match="broken off"):
        write_snapshot(broken, str(tmp_path), "a")
    assert stock() == [1]
    write_snapshot(tables(3), str(tmp_path), "a")
    assert stock() == [3]
