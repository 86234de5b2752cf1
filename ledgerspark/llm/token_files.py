"""Write token ids as compressed binary files with random access, and read them back.

A token file is a row of zstandard frames, each complete in itself, with whole
documents in each frame, and ends in a seek table in zstandard's seekable
format: compressed size, size and checksum of every frame. A Parquet index
beside the files says where each document lies, so a reader fetches and
decompresses only the frames it needs. Ids take 2 bytes, or 4 if the vocabulary
needs them.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ledgerspark.llm.bpe import SPLIT, BytePairCodec, byte_names, vocabulary_text
from ledgerspark.llm.texts import SLICE_ROWS, file_system, read_documents, workers_find_package
from ledgerspark.session import checkpoint_dir

#: Bytes of ids after which a frame ends; a longer document has a frame of its own.
FRAME_BYTES = 256 << 10

#: Distinct fragments whose ids a worker remembers.
MEMORY_ENTRIES = 600_000

#: Id that ends each document.
END_ID = 0

# Magic numbers of zstandard's skippable frames and of its seek table; the flag says that checksums follow sizes.
_SKIPPABLE, _SEEKABLE, _CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80


class TokenFileWriter:
    """Adds documents to an open binary stream, frame by frame."""

    def __init__(self, stream, frame_bytes: int = FRAME_BYTES):
        self.stream, self.frame_bytes = stream, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=1)
        self.parts: list[bytes] = []
        self.size, self.table = 0, []

    def add(self, ids: bytes) -> tuple[int, int]:
        """Number of the frame and offset in it, in bytes, of a document."""
        if self.size and self.size + len(ids) > self.frame_bytes:
            self._end_frame()
        at = self.size
        self.parts.append(ids)
        self.size += len(ids)
        return len(self.table), at

    def _end_frame(self) -> None:
        data = b"".join(self.parts)
        packed = self.compressor.compress(data)
        self.stream.write(packed)
        self.table.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.parts, self.size = [], 0

    def close(self) -> None:
        """Write what is left and the seek table."""
        if self.size:
            self._end_frame()
        entries = np.array(self.table, "<u4").tobytes()
        foot = np.array([len(self.table)], "<u4").tobytes() + bytes([_CHECKSUMS]) + np.array([_SEEKABLE], "<u4").tobytes()
        self.stream.write(np.array([_SKIPPABLE, len(entries) + len(foot)], "<u4").tobytes() + entries + foot)
        self.stream.close()


class TokenFileReader:
    """Reads single frames of a token file from a random-access stream."""

    def __init__(self, stream):
        self.stream, size = stream, stream.size()
        count, flag, magic = np.frombuffer(self._read(size - 9, 9), np.dtype([("n", "<u4"), ("f", "u1"), ("m", "<u4")]))[0]
        if (flag, magic) != (_CHECKSUMS, _SEEKABLE):
            raise ValueError("not a token file: its seek table is missing")
        self.table = np.frombuffer(self._read(size - 9 - 12 * int(count), 12 * int(count)), "<u4").reshape(-1, 3)
        self.starts = np.concatenate([[0], np.cumsum(self.table[:, 0], dtype=np.int64)])

    def _read(self, at: int, size: int) -> bytes:
        self.stream.seek(at)
        return self.stream.read(size)

    def frame(self, number: int) -> bytes:
        """Content of one frame; an error if its checksum is wrong."""
        packed, size, check = self.table[number].tolist()
        data = zstandard.ZstdDecompressor().decompress(self._read(int(self.starts[number]), packed), max_output_size=size)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {number} is damaged")
        return data


class LibraryEncoder(BytePairCodec):
    """Ids from the ``tokenizers`` library, asked once for each distinct fragment between forced boundaries.

    The library's model merges words whose bytes are written as the characters that its vocabulary uses.
    """

    def __init__(self, vocabulary: str):
        super().__init__(vocabulary, MEMORY_ENTRIES)
        self.merge = Tokenizer.from_str(vocabulary).model.tokenize
        self.names = dict(enumerate(byte_names()))

    def _piece(self, piece: str) -> bytes:
        plain = piece.isalpha() or (piece[0] == " " and piece[1:].isalpha())
        ids = [token.id for word in ((piece,) if plain else SPLIT.findall(piece))
               for token in self.merge(word.encode().decode("latin-1").translate(self.names))]
        return pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def encoder_for(vocabulary: str) -> LibraryEncoder:
    """The encoder of a vocabulary, kept by a worker process from task to task."""
    return LibraryEncoder(vocabulary)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID) -> None:
    """Encode all texts and write them to token files in ``path``, in order of ``id_col``.

    ``path`` must not exist yet, and every executor must reach it. Each document
    ends in ``end_id``; a null or empty text is that id alone. Each try of a task
    writes a file of its own and the index, written last, names only files of
    tasks that succeeded, so lost executors leave no wrong data.
    """
    spark = docs.sparkSession
    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).repartitionByRange(
        "id").sortWithinPartitions("id")
    shared = spark.sparkContext.broadcast(vocabulary)
    system, folder = file_system(path)
    system.create_dir(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value)
        width = np.dtype("<u2" if len(encoder.tokens) <= 1 << 16 else "<u4")
        end = np.array([end_id], width).tobytes()
        system, folder = file_system(path)
        name, writer, at = f"{uuid.uuid4().hex}.tokens", None, 0
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                writer = writer or TokenFileWriter(system.open_output_stream(f"{folder}/{name}", compression=None))
                rows = []
                for text in part.column(1).to_pylist():
                    ids = np.frombuffer(encoder.encode(text or ""), "<u4").astype(width).tobytes() + end
                    rows.append((name, *writer.add(ids), len(ids) // width.itemsize, at, width.itemsize))
                    at += rows[-1][3]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), *[pa.int64()] * 5)))],
                    names=["id", "file", "frame", "byte", "n_tokens", "start", "width"])
        if writer:
            writer.close()

    kind = ordered.schema["id"].dataType.simpleString()
    workers_find_package(spark)
    ordered.mapInArrow(run, f"id {kind}, file string, frame long, byte long, n_tokens long, start long, width long"
                       ).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str, make: Callable[[], Callable[[bytes], tuple]], schema: str) -> DataFrame:
    """Apply a function of a document's ids to every document of the token files in ``path``.

    Returns ``id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    the columns of ``schema``. The function gets little-endian unsigned 32-bit
    integers, end id included. Filter or join the index in ``path`` to read a few documents.
    """
    index = spark.read.parquet(f"{path}/index")
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("size"), F.min("id").alias("first"), F.max("id").alias("last"))
    # One row a file: their sizes add up in the order of the ids they hold.
    before = F.coalesce(F.sum("size").over(
        Window.orderBy("first", "last", "file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = index.join(F.broadcast(files.select("file", before.alias("before"))), "file").select(
        "id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "file", "frame", "byte", "width")
    return decode_rows(placed, path, make, schema)


def decode_rows(rows: DataFrame, path: str, make: Callable[[], Callable[[bytes], tuple]], schema: str) -> DataFrame:
    """The documents that index ``rows`` point to, as :func:`read_token_files` returns them."""
    fields = StructType.fromDDL(schema)
    kinds = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply, (system, folder) = make(), file_system(path)
        name, reader, number, frame = None, None, None, b""
        for batch in batches:
            out = []
            for file, k, byte, n, width in zip(*(batch.column(c).to_pylist() for c in ("file", "frame", "byte", "n_tokens", "width"))):
                if file != name:
                    name, number, reader = file, None, TokenFileReader(system.open_input_file(f"{folder}/{file}"))
                if k != number:
                    number, frame = k, reader.frame(k)
                out.append(apply(np.frombuffer(frame, f"<u{width}", n, byte).astype("<u4").tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], *(pa.array(c, f.type) for c, f in zip(zip(*out), kinds))],
                    names=["id", "start", "n_tokens", *kinds.names])

    workers_find_package(rows.sparkSession)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, StructType.fromDDL(f"id {kind}, start long, n_tokens long, {schema}"))


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents to token files and return where each one starts, its length and its checksum."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    write_token_files(read_documents(spark, root), path, vocabulary_text())
    return read_token_files(spark, path, lambda: lambda ids: (zlib.crc32(ids),), "ids_crc32 long").withColumnRenamed(
        "id", "doc_id")
