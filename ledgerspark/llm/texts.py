"""Shared helpers for jobs that read every text once.

Texts travel to Python as Arrow batches and are handled as UTF-8 bytes, one
row at a time, so memory stays at one batch whatever the table's size.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = b" \t\n\v\f\r"

#: Rows turned into Python objects at a time.
SLICE_ROWS = 512


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def workers_find_package(spark: SparkSession) -> None:
    """Let Python workers look for this package where the driver found it, besides where it is installed."""
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    here = str(Path(__file__).resolve().parents[2])
    if here not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([*filter(None, paths), here])


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path`` and its path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def map_texts(docs: DataFrame, make: Callable[[], Callable[[bytes | None], tuple]], schema: str,
              id_col: str = "doc_id", text_col: str = "text", kind: str = "string") -> DataFrame:
    """Apply a function of one text to every row: ``id_col`` plus the columns of ``schema``.

    ``make`` runs once per task and returns the function, which gets the UTF-8
    bytes of a text (None for null) and returns one value per column. Other
    columns of ``docs`` are not sent to Python. ``kind`` is the type of the
    text column: string or binary.
    """
    narrow = docs.select(docs[id_col], docs[text_col].cast(kind))
    fields = StructType.fromDDL(schema)
    out = StructType([narrow.schema[0], *fields])
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                texts = part.column(1).cast(pa.large_binary())
                columns = zip(*map(apply, texts.to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, f.type) for c, f in zip(columns, arrow))],
                    names=[id_col, *arrow.names])

    workers_find_package(docs.sparkSession)
    return narrow.mapInArrow(run, out)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """64-bit hashes of all words of a text at once.

    A word is a maximal run of bytes outside ``separators``. Its hash is a
    polynomial over its bytes, read off prefix sums, then scrambled; it depends
    on the word alone, not on where it stands or on the process.
    """

    BASE = 0xD6E8FEB86659FD93
    INVERSE = pow(BASE, -1, 1 << 64)

    def __init__(self, separators: bytes = SPACE):
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        self.values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        def powers(base: int) -> np.ndarray:
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            return np.cumprod(steps, dtype=np.uint64)

        self.up, self.down = powers(self.BASE), powers(self.INVERSE)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Prefix sums that :meth:`spans` reads hashes from."""
        if len(data) >= len(self.up):
            self._grow(2 * len(data))
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[:len(data)], out=out[1:])
        return out

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte spans [start, end)."""
        return mix((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def words(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end offsets of the words."""
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = self.is_word[data]
        edges = np.flatnonzero(np.diff(inside))
        return edges[::2], edges[1::2]

    def __call__(self, text: bytes) -> np.ndarray:
        data = np.frombuffer(text, np.uint8)
        starts, ends = self.words(data)
        return self.spans(self.sums(data), starts, ends)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; none if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return words[:0]
    out = words[:n].copy()
    for k in range(1, size):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n])
    return out
