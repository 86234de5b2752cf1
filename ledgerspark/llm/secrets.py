"""Find secrets in texts, also inside encoded layers.

Each text is scanned as it stands. Stretches that look like URL escapes,
Unicode escapes or base64 (of text or of compressed text) are unwrapped and
scanned in turn, until nothing new comes up. A secret in an inner layer is
reported where its encoded form stands in the original text.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from functools import cache
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.texts import map_texts, read_documents

#: Kinds of secrets in reporting order.
KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Escapes of escapes, as in %252541, count as one, however many levels there are.
_ESCAPES = (re.compile(r"%(?:25)*([0-9A-Fa-f]{2})"), re.compile(r"\\(?:u005[cC])*u([0-9A-Fa-f]{4})"),
            re.compile(r"\\(?:x5[cC])*x([0-9A-Fa-f]{2})"))
_ESCAPE = re.compile("|".join(f"(?:{p.pattern.replace('([', '(?:[')})+" for p in _ESCAPES))
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")

#: Size of the pieces in which an unfolded layer is scanned. Each ends at a character that no secret or encoded stretch holds.
PIECE = 1 << 20
_CUTS = "\n\r\t,;<>(){}[]|!?&*#"

#: Characters without such an end that are held together; a longer run is scanned, but not unwrapped again.
LONGEST_RUN = 32 << 20

Span = tuple[int, int, int]


def scan(text: str) -> list[Span]:
    """Secrets of one layer as (start, kind, end), kinds by their place in ``KINDS``; matches of a kind don't overlap."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _unescape(text: str) -> tuple[str, list[int], list[int]] | None:
    """The text without URL and Unicode escapes, and the start and end in ``text`` of each character; None without any."""
    parts, starts, ends, at = [], [], [], 0
    for m in _ESCAPE.finditer(text):
        kind = 0 if m[0][0] == "%" else 1 if m[0][1] == "u" else 2
        data = binascii.unhexlify("".join(_ESCAPES[kind].findall(m[0])))
        inner = data.decode("utf-16-be" if kind == 1 else "utf-8", "replace")
        parts += text[at:m.start()], inner
        starts += [*range(at, m.start()), *[m.start()] * len(inner)]
        ends += [*range(at + 1, m.start() + 1), *[m.end()] * len(inner)]
        at = m.end()
    if not parts:
        return None
    parts.append(text[at:])
    return "".join(parts), [*starts, *range(at, len(text))], [*ends, *range(at + 1, len(text) + 1)]


def _unzip(data: bytes) -> Iterator[bytes]:
    """Unpacked pieces of gzip or zlib data, up to its end or the first damage."""
    unzip = zlib.decompressobj(wbits=47)
    with suppress(zlib.error):
        while data and not unzip.eof:
            yield unzip.decompress(data, PIECE)
            data = unzip.unconsumed_tail


def _unfold(code: str) -> Iterator[str]:
    """Pieces of the text inside a base64 stretch, compressed or not; none if it holds no text."""
    code = code.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        data = base64.b64decode(code + "=" * (-len(code) % 4))
    except ValueError:
        return
    pieces, errors = iter([data]), "strict"
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        unpacked = _unzip(data)
        if first := next(unpacked, b""):
            data, pieces, errors = first, chain([first], unpacked), "replace"
    wide = data[:2] in (b"\xff\xfe", b"\xfe\xff")
    kind = "utf-16" if wide else "utf-16-le" if data[1:4:2] == b"\0\0" else "utf-16-be" if data[:3:2] == b"\0\0" else "utf-8"
    decoder, held, size = codecs.getincrementaldecoder(kind)(errors), [], 0
    try:
        for piece in pieces:
            text = decoder.decode(piece)
            cut = max(map(text.rfind, _CUTS)) + 1 if len(text) >= PIECE // 4 else 0
            if cut or size > LONGEST_RUN:
                yield "".join([*held, text[:cut] or text])
                held, size, text = [], 0, text[cut or -4096:]
            held.append(text)
            size += len(text)
        yield "".join([*held, decoder.decode(b"", final=True)])
    except UnicodeDecodeError:
        return


def _look(text: str) -> tuple[set[int], set[str]]:
    """Kinds of secrets in a text and under its escapes, and the base64 stretches there."""
    kinds, codes = set(), set()
    while True:
        kinds.update(kind for _, kind, _ in scan(text))
        codes.update(m[0] for m in _BASE64.finditer(text))
        if not ("%" in text or "\\" in text) or not (plain := _unescape(text)):
            return kinds, codes
        text = plain[0]


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Secrets of the text itself, and those together with the ones of all inner layers."""
    @cache
    def kinds(code: str) -> set[int]:
        """Kinds of secrets in all layers of a base64 stretch; a layer that holds itself is followed once."""
        found, work, seen = set(), [code], {code}
        while work and len(found) < len(KINDS):
            for piece in _unfold(work.pop()):
                here, codes = _look(piece)
                found |= here
                work += codes - seen
                seen |= codes
        return found

    base = scan(text)
    found = set(base)
    # The text without one more level of escapes each time, and the start and end in the original text of its characters.
    layer, starts, ends = text, range(len(text)), range(1, len(text) + 1)
    while True:
        for m in _BASE64.finditer(layer):
            found.update((starts[m.start()], kind, ends[m.end() - 1]) for kind in kinds(m[0]))
        if not ("%" in layer or "\\" in layer) or not (plain := _unescape(layer)):
            return base, sorted(found)
        layer, starts, ends = plain[0], [starts[a] for a in plain[1]], [ends[b - 1] for b in plain[2]]
        found.update((starts[a], kind, ends[b - 1]) for a, kind, b in scan(layer))


def scan_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every text: ``id_col``, ``base`` (those in plain sight) and ``found`` (all), arrays of spans.

    A span has ``kind`` and character offsets ``start`` and ``end`` (exclusive)
    and arrays are in order of start, then kind. Null and empty texts have none.
    A secret in repeated copies of one encoded stretch is reported at each of them.
    """
    def make():
        named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]

        def find(text: bytes | None) -> tuple:
            base, found = find_secrets((text or b"").decode("utf-8", "replace"))
            return named(base), named(found)
        return find

    span = "array<struct<kind: string, start: long, end: long>>"
    return map_texts(docs, make, f"base {span}, found {span}", id_col, text_col)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the plain ones, and all spans as text."""
    found = scan_texts(read_documents(spark, root))
    line = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(line("base"), 256).alias("base_sha256"),
                        line("found").alias("spans"))
