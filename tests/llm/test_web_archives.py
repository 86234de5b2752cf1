"""ARC files written here, converted and read back, with the WARC files parsed by other means too."""

import gzip
import hashlib
import random
import re

import pytest

from ledgerspark.llm.web_archives import convert_archives, index_archives, read_warc_records, warc_date

PAGE = b"<p>" + b"x" * 200 + b"</p>"
HTTP = b"HTTP/1.1 200 OK\r\nServer: a\r\n\r\n"


def arc(version: int, records: list[tuple[str, str, bytes]]) -> list[bytes]:
    extra = " 200 - - 0 a.arc" if version == 2 else ""
    about = f"{version} 0 test\nURL IP-address ...\n".encode()
    return [f"{uri} 192.0.2.7 {date} text/html{extra} {len(data)}\n".encode() + data + b"\n"
            for uri, date, data in [("filedesc://a.arc", "20000101", about), *records]]


@pytest.fixture
def archives(tmp_path):
    big = bytes(range(256)) * 12_000  # more than one piece
    old = [("http://a.example/1", "20010101000003", HTTP + PAGE), ("http://a.example/with space", "20010101000001", HTTP + PAGE),
           ("dns:a.example", "20010101", b"192.0.2.7"), ("http://a.example/big", "2001", HTTP + big)]
    new = [("http://b.example/", "20010101000002", HTTP + PAGE), ("http://b.example/small", "x", HTTP + b"s"),
           ("http://b.example/small2", "20011301", HTTP + b"s"), ("http://b.example/empty", "20010101", b""),
           ("http://b.example/long", "20010101", HTTP + random.Random(1).randbytes(45_000)),
           ("http://b.example/last", "20010101", HTTP + b"z")]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/old.arc").write_bytes(b"".join(arc(1, old)))
    damaged = [b"no header line\nrest\n"]
    (tmp_path / "arc/new.arc.gz").write_bytes(b"".join(map(gzip.compress, arc(2, new)[:3] + damaged + arc(2, new)[3:])))
    (tmp_path / "arc/cut.arc").write_bytes(b"".join(arc(1, [("http://c.example/", "20010101", HTTP + b"y" * 500)]))[:-301])
    return tmp_path, {uri: data for uri, _, data in old + new} | {"http://c.example/": HTTP + b"y" * 200}


def test_convert_and_read(spark, archives):
    path, contents = archives
    assert index_archives(spark, f"{path}/arc").where("digest is null").count() == 1
    index = convert_archives(spark, f"{path}/arc", f"{path}/warc")
    rows = {r["uri"]: r for r in read_warc_records(index, f"{path}/warc").collect()}
    assert rows.keys() == contents.keys()
    first = rows["http://a.example/with space"]
    for uri, data in contents.items():
        payload = data.removeprefix(HTTP)
        assert (rows[uri]["payload_bytes"], rows[uri]["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        again = payload == PAGE and uri != first["uri"]
        assert rows[uri]["record_type"] == ("revisit" if again else "response" if data.startswith(HTTP) else "resource")
        assert (rows[uri]["refers_to"], rows[uri]["refers_to_uri"]) == ((first["record_id"], first["uri"]) if again else (None, None))
    # The files themselves, unpacked as a whole.
    text = b"".join(gzip.decompress(p.read_bytes()) for p in (path / "warc").glob("*.warc.gz"))
    for uri, data in contents.items():
        head, block = text.split(f"WARC-Target-URI: {uri}\r\n".encode())[1].split(b"\r\n\r\n", 1)
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert block[:size] == (HTTP if rows[uri]["record_type"] == "revisit" else data)
        assert block[size:size + 4] == b"\r\n\r\n"


def test_no_archives(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/empty.arc").write_bytes(b"")
    index = convert_archives(spark, f"{tmp_path}/arc", f"{tmp_path}/warc")
    assert read_warc_records(index, f"{tmp_path}/warc").collect() == []


def test_dates():
    assert warc_date("19991231235958") == "1999-12-31T23:59:58Z"
    assert warc_date("200402") == "2004-02-01T00:00:00Z"
    assert warc_date("20041301") == warc_date("-") == "1970-01-01T00:00:00Z"
