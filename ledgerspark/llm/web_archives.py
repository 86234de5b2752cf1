"""Convert legacy web archives (ARC, versions 1 and 2) to WARC files, and read those.

An ARC record is a header line, whose fields depend on the file's version, and
as many bytes as the line declares. From these the WARC record gets its type,
identifier, timestamp and digest. Of records with the same payload one stays a
response; the others become revisits, which refer to it and hold no payload.
Archives are read record by record and in pieces, so a record of any size fits.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.texts import file_system, workers_find_package
from ledgerspark.session import materialize

#: Fields of an ARC header line by version, separated by spaces.
ARC_FIELDS = {1: ("uri", "ip", "date", "type", "length"),
              2: ("uri", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length")}

#: Bytes held at a time; the header of an HTTP response is looked for in the first piece.
PIECE = 1 << 20

#: Bytes of payload that one task converts, on average.
TASK_BYTES = 32 << 20

#: Payloads below this size are never replaced by a revisit.
LEAST_SHARED = 100

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = ("file string, offset long, version int, uri string, ip string, date string, type string, http_bytes long, "
         "payload_bytes long, digest string")


class Pieces:
    """Random access to a file through one remembered piece."""

    def __init__(self, stream):
        self.stream, self.start, self.data = stream, 0, b""

    def at(self, offset: int) -> memoryview:
        """Some bytes from ``offset`` on; none at the end."""
        if not self.start <= offset < self.start + len(self.data):
            self.stream.seek(offset)
            self.start, self.data = offset, self.stream.read(PIECE)
        return memoryview(self.data)[offset - self.start:]


class Member(io.RawIOBase):
    """The gzip member that starts at ``end``, or the plain bytes from there on; ``end`` moves along as it is read."""

    def __init__(self, pieces: Pieces, at: int, packed: bool):
        self.pieces, self.end = pieces, at
        self.unzip = zlib.decompressobj(31) if packed else None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not (self.unzip and self.unzip.eof):
            piece = self.pieces.at(self.end)[:1 << 15]
            if not piece:
                break
            if self.unzip:
                data = self.unzip.decompress(piece, len(buffer))
                # At the end of a member the rest may show up as both.
                self.end += len(piece) - len(self.unzip.unused_data if self.unzip.eof else self.unzip.unconsumed_tail)
            else:
                data = piece[:len(buffer)]
                self.end += len(data)
        buffer[:len(data)] = data
        return len(data)


class Archive:
    """Records of an archive file, which is plain or has a gzip member for each record."""

    def __init__(self, stream):
        self.pieces = Pieces(stream)
        self.packed = bytes(self.pieces.at(0)[:2]) == b"\x1f\x8b"

    def open(self, at: int) -> io.BufferedReader:
        return io.BufferedReader(Member(self.pieces, at, self.packed), 1 << 15)

    def arc_records(self) -> Iterator[tuple[int, int, dict | None, io.BufferedReader]]:
        """Offset, version, header fields and content of each ARC record; no fields where the header line is damaged.

        Behind a damaged line a plain file can't be followed any further.
        """
        at, version = 0, 1
        while self.pieces.at(at):
            record = self.open(at)
            line = record.readline(PIECE)
            if line.startswith(b"filedesc:") and line.rsplit(b" ", 1)[-1].strip().isdigit():
                size = int(line.rsplit(b" ", 1)[-1])
                found = re.match(rb"([12]) ", next(read_pieces(record, size), b""))
                version = int(found[1]) if found else 1
            else:
                fields = arc_header(line, version)
                yield at, version, fields, record
                size = int(fields["length"]) if fields else None
            if self.packed:
                while record.read(PIECE):
                    pass
                at = record.raw.end
            elif size is None:
                return
            else:
                at += len(line) + size
                while bytes(self.pieces.at(at)[:1]) in (b"\n", b"\r"):
                    at += 1


def arc_header(line: bytes, version: int) -> dict[str, str] | None:
    """Fields of an ARC header line. They are counted from its end, since some writers left spaces in addresses."""
    names = ARC_FIELDS[version]
    parts = line.rstrip(b"\r\n").decode("utf-8", "replace").rsplit(" ", len(names) - 1)
    return dict(zip(names, parts)) if len(parts) == len(names) and re.fullmatch("[0-9]+", parts[-1]) else None


def read_pieces(stream, size: int) -> Iterator[bytes]:
    """The next ``size`` bytes of a stream, or what is left of them."""
    while size > 0 and (piece := stream.read(min(size, PIECE))):
        size -= len(piece)
        yield piece


def split_http(pieces: Iterator[bytes]) -> tuple[bytes, Iterator[bytes]]:
    """The header of an HTTP response, empty if there is none, and the payload."""
    first = next(pieces, b"")
    end = re.search(rb"\r?\n\r?\n", first) if first.startswith(b"HTTP/") else None
    cut = end.end() if end else 0
    return first[:cut], chain([first[cut:]], pieces)


def measure(payload: Iterator[bytes]) -> tuple[int, str]:
    """Size and SHA-256 of a payload."""
    size, digest = 0, hashlib.sha256()
    for piece in payload:
        size += len(piece)
        digest.update(piece)
    return size, digest.hexdigest()


def warc_date(digits: str) -> str:
    """``YYYYMMDDhhmmss`` as a WARC timestamp; missing digits count as the earliest time, no valid time as 1970."""
    try:
        return datetime.strptime(digits[:14] + "00000101000000"[len(digits[:14]):], "%Y%m%d%H%M%S").isoformat() + "Z"
    except ValueError:
        return "1970-01-01T00:00:00Z"


def record_id(file: str, offset: int) -> str:
    """Identifier that a record always gets, made from where it stood."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{offset}')}>"


class WarcWriter:
    """Adds WARC records to an open binary stream, each a gzip member."""

    def __init__(self, stream):
        self.stream, self.size = stream, 0

    def add(self, headers: dict[str, object], block: Iterator[bytes]) -> int:
        """Write a record, leaving out headers that are None, and return its offset."""
        at, packer = self.size, zlib.compressobj(1, wbits=31)
        lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
        for piece in chain([f"WARC/1.1\r\n{lines}\r\n".encode()], block, [b"\r\n\r\n"]):
            self._write(packer.compress(piece))
        self._write(packer.flush())
        return at

    def _write(self, data: bytes) -> None:
        self.stream.write(data)
        self.size += len(data)


def index_archives(spark: SparkSession, source: str) -> DataFrame:
    """One row for each record of the ARC files in folder ``source``, with the size and digest of its payload.

    A record whose header line is damaged has null fields. A record cut short at
    the end of a file counts with the payload that is there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = file_system(path)
                rows = []
                with system.open_input_file(name) as stream:
                    for offset, version, fields, record in Archive(stream).arc_records():
                        if fields is None:
                            rows.append((path, offset, version, *[None] * 7))
                            continue
                        http, payload = split_http(read_pieces(record, int(fields["length"])))
                        rows.append((path, offset, version, *(fields[c] for c in ("uri", "ip", "date", "type")), len(http),
                                     *measure(payload)))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
                            rows = []
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    schema = pa.schema([pa.field(n, {"string": pa.string(), "long": pa.int64(), "int": pa.int32()}[t])
                        for n, t in (c.split() for c in INDEX.split(", "))])
    workers_find_package(spark)
    return spark.read.format("binaryFile").load(source).select("path").mapInArrow(run, INDEX)


def convert_archives(spark: SparkSession, source: str, target: str, first_by: Column | None = None,
                     least_shared: int = LEAST_SHARED) -> DataFrame:
    """Convert the ARC files of folder ``source`` to WARC files in ``target`` and return their index.

    ``target`` must not exist yet, and every executor must reach both folders.
    Of records with equal payloads of at least ``least_shared`` bytes, the one
    with the smallest ``first_by`` (an expression over the columns of
    :func:`index_archives`; the capture date by default; ties: file and offset)
    keeps it and the others become revisits. Records with damaged header lines
    are left out. A folder without records gives an empty index.

    Each try of a task writes a file of its own and the index, written last,
    names only files of tasks that succeeded, so lost executors leave no wrong data.
    """
    records = materialize(index_archives(spark, source).where("digest is not null"), "archive-index")
    place = F.struct((F.col("date") if first_by is None else first_by).alias("first_by"), "file", "offset", "uri", "date")
    shared = records.where(F.col("payload_bytes") >= least_shared).groupBy("digest").agg(
        F.min(place).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    revisits = (F.col("first.file") != F.col("file")) | (F.col("first.offset") != F.col("offset"))
    placed = records.join(shared, "digest", "left").select(
        *records.columns, *[F.when(revisits, F.col(f"first.{c}")).alias(f"first_{c}") for c in ("file", "offset", "uri", "date")])
    size = records.agg(F.sum("payload_bytes")).first()[0] or 0
    system, folder = file_system(target)
    system.create_dir(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, writer, path, archive = f"{uuid.uuid4().hex}.warc.gz", None, None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if writer is None:
                    system, folder = file_system(target)
                    writer = WarcWriter(system.open_output_stream(f"{folder}/{name}", compression=None))
                    about = b"software: ledgerspark\r\nformat: WARC File Format 1.1\r\n"
                    writer.add({"WARC-Type": "warcinfo", "WARC-Record-ID": record_id(name, 0), "WARC-Filename": name,
                                "WARC-Date": warc_date(row["date"]), "Content-Type": "application/warc-fields",
                                "Content-Length": len(about)}, iter([about]))
                if row["file"] != path:
                    path = row["file"]
                    system, file = file_system(path)
                    archive = Archive(system.open_input_file(file))
                headers, block = warc_record(row, archive)
                out.append((name, writer.add(headers, block), headers["WARC-Record-ID"], headers["WARC-Type"], row["uri"]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)],
                                                 names=["file", "offset", "record_id", "record_type", "uri"])
        if writer:
            writer.stream.close()

    # Neighbouring records go to one task, which reads them in one go.
    dealt = placed.repartitionByRange(int(size // TASK_BYTES) + 1, "file", "offset").sortWithinPartitions("file", "offset")
    dealt.mapInArrow(run, "file string, offset long, record_id string, record_type string, uri string").write.parquet(
        f"{target}/index")
    return spark.read.parquet(f"{target}/index")


def warc_record(row: dict, archive: Archive) -> tuple[dict[str, object], Iterator[bytes]]:
    """Headers and block of the WARC record for an ARC record, given its row of the index."""
    record = archive.open(row["offset"])
    record.readline(PIECE)
    revisit = row["first_file"] is not None
    size = row["http_bytes"] + (0 if revisit else row["payload_bytes"])
    headers = {
        "WARC-Type": "revisit" if revisit else "response" if row["http_bytes"] else "resource",
        "WARC-Record-ID": record_id(row["file"], row["offset"]),
        "WARC-Date": warc_date(row["date"]),
        "WARC-Target-URI": row["uri"],
        "WARC-IP-Address": row["ip"] if re.fullmatch(r"[0-9a-fA-F.:]*[1-9a-fA-F][0-9a-fA-F.:]*", row["ip"]) else None,
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Payload-Length": row["payload_bytes"],
        "Content-Type": "application/http; msgtype=response" if row["http_bytes"] else row["type"],
        "Content-Length": size}
    if revisit:
        headers |= {"WARC-Profile": REVISIT_PROFILE,
                    "WARC-Refers-To": record_id(row["first_file"], row["first_offset"]),
                    "WARC-Refers-To-Target-URI": row["first_uri"], "WARC-Refers-To-Date": warc_date(row["first_date"])}
    return headers, read_pieces(record, size)


def read_warc_records(index: DataFrame, path: str) -> DataFrame:
    """Read the records that rows of a WARC folder's ``index`` point to.

    Returns ``record_id``, ``record_type``, ``uri``, ``date``, ``payload_bytes``,
    ``payload_digest`` (SHA-256), ``refers_to`` and ``refers_to_uri`` (null but for
    revisits). Payloads are measured as they are read; one that doesn't match
    its digest is an error. A revisit has the figures of the payload it refers to.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = file_system(path)
        name, archive = None, None
        for batch in batches:
            out = []
            for file, offset in zip(*(batch.column(c).to_pylist() for c in ("file", "offset"))):
                if file != name:
                    name, archive = file, Archive(system.open_input_file(f"{folder}/{file}"))
                record = archive.open(offset)
                headers = {}
                while line := record.readline(PIECE).rstrip(b"\r\n"):
                    key, _, value = line.decode().partition(": ")
                    headers[key] = value
                size, digest = int(headers["WARC-Payload-Length"]), headers["WARC-Payload-Digest"].removeprefix("sha256:")
                if headers["WARC-Type"] != "revisit":
                    payload = split_http(read_pieces(record, int(headers["Content-Length"])))[1]
                    if measure(payload) != (size, digest):
                        raise ValueError(f"{file}: the record at {offset} is damaged")
                out.append((headers["WARC-Record-ID"], headers["WARC-Type"], headers["WARC-Target-URI"], headers["WARC-Date"],
                            size, digest, headers.get("WARC-Refers-To"), headers.get("WARC-Refers-To-Target-URI")))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=names)

    names = ["record_id", "record_type", "uri", "date", "payload_bytes", "payload_digest", "refers_to", "refers_to_uri"]
    kinds = [pa.int64() if n == "payload_bytes" else pa.string() for n in names]
    workers_find_package(index.sparkSession)
    return index.select("file", "offset").mapInArrow(
        run, ", ".join(f"{n} {'long' if k == pa.int64() else 'string'}" for n, k in zip(names, kinds)))
