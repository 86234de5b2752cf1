"""Byte-pair encoding and decoding with forced boundaries.

Two neighbouring bytes that stand together in no vocabulary token can never be
merged, so the text may be cut between them for certain. Fragments between such
cuts are encoded on their own, remembered, and put together again. Text falls
into few distinct fragments, so most of it is encoded by look-up.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from ledgerspark.llm.texts import map_texts, read_documents

#: Distinct fragments that an encoder remembers.
MEMORY_ENTRIES = 300_000

#: How a text is split before merging: contractions, words, numbers, other marks, white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

_WHITE = r"\t-\r \x85\xa0  -     　"
_MARKS = ".,;:!?"
#: Stretches between places that always end a match of SPLIT: where white space follows a word, or a mark a letter.
_PIECES = re.compile(f"[{_WHITE}]*+(?:[a-zA-Z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]++(?=[{_MARKS}])|[^{_WHITE}]++)"
                     f"|[{_WHITE}]++")


def byte_names() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    names = {b: chr(b) for b in plain}
    names |= {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in names)}
    return [names[b] for b in range(256)]


class _Memory(dict):
    """Results of a function by argument, worked out on first use.

    Holds up to ``limit`` recent entries and as many older ones, which come back when used again.
    """

    def __init__(self, work, limit: int):
        super().__init__()
        self.work, self.limit, self.older = work, limit, {}

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.work(key)
        self[key] = value
        return value


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE vocabulary in ``tokenizers`` JSON format.

    Strings of special tokens that occur in a text become their ids, and
    truncation and padding are not applied.
    """

    def __init__(self, spec: str, memory: int = MEMORY_ENTRIES):
        spec = json.loads(spec)
        model, before = spec["model"], spec["pre_tokenizer"]
        if (spec["normalizer"], model["type"], before["type"], before["add_prefix_space"], before["use_regex"],
                model.get("dropout"), model.get("ignore_merges", False)) != (
                None, "BPE", "ByteLevel", False, True, None, False):
            raise ValueError("only a plain byte-level BPE vocabulary is supported")
        of_name = {c: b for b, c in enumerate(byte_names())}
        raw = {token: bytes(of_name[c] for c in token) for token in model["vocab"]}
        added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        size = 1 + max(*model["vocab"].values(), *added.values(), 0)
        self.tokens = [b""] * size
        for token, i in model["vocab"].items():
            self.tokens[i] = raw[token]
        for token, i in added.items():
            self.tokens[i] = token.encode()
        ids = {token: i for i, token in enumerate(self.tokens)} | {raw[t]: i for t, i in model["vocab"].items()}
        self.of_byte = [ids[bytes([b])] for b in range(256)]
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[model["vocab"][left], model["vocab"][right]] = rank, model["vocab"][left + right]
        self.added = added
        self.special = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None

        inside = np.zeros((256, 256), bool)
        for token in raw.values():
            inside[list(token[:-1]), list(token[1:])] = True
        self.cut = ~inside
        # No token may span the places that _PIECES cuts at; SPLIT ends a match at each of them, whatever stands before.
        after = list(b" \t\n\v\f\r" + _MARKS.encode())
        before = [b for b in range(128) if chr(b).isalnum()]
        self.by_piece = bool(self.cut[np.ix_(before, after)].all())
        self.ids = {raw[t]: i for t, i in model["vocab"].items()}
        sizes: dict[bytes, set[int]] = {}
        for token in raw.values():
            sizes.setdefault(token[:3], {1, 2}).add(len(token))
        self.sizes = {start: sorted(x, reverse=True) for start, x in sizes.items()}
        self.pieces = _Memory(self._piece, memory)
        self.stands = _Memory(self._stands, memory)

    def encode(self, text: str) -> bytes:
        """Token ids of a text, as little-endian unsigned 32-bit integers."""
        if self.special is None or not self.special.search(text):
            return self._plain(text)
        out, start = [], 0
        for found in self.special.finditer(text):
            out += self._plain(text[start:found.start()]), self.added[found[0]].to_bytes(4, "little")
            start = found.end()
        return b"".join([*out, self._plain(text[start:])])

    def decode(self, ids: bytes) -> str:
        """Text of token ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")

    def _plain(self, text: str) -> bytes:
        if self.by_piece:
            return b"".join(map(self.pieces.__getitem__, _PIECES.findall(text)))
        return self._piece(text)

    def _piece(self, piece: str) -> bytes:
        out = []
        plain = piece.isalpha() or (piece[0] == " " and piece[1:].isalpha())
        for word in (piece,) if plain else SPLIT.findall(piece):
            word = word.encode()
            if len(word) <= 24:
                out += self._fragment(word)
                continue
            data = np.frombuffer(word, np.uint8)
            cuts = [0, *(np.flatnonzero(self.cut[data[:-1], data[1:]]) + 1).tolist(), len(word)]
            for start, end in zip(cuts, cuts[1:]):
                out += self._fragment(word[start:end])
        return pack(f"<{len(out)}I", *out)

    def _fragment(self, word: bytes) -> list[int]:
        """Ids of a stretch of bytes.

        Merging gives the one row of tokens in which every token and every two
        neighbours, merged on their own, stay as they are. The search takes the
        longest token first and goes back where none fits.
        """
        n, ids, stands, sizes = len(word), self.ids, self.stands, self.sizes
        if n > 64:
            return self._merge(word)
        whole = ids.get(word)
        if whole is not None and stands[whole, -1]:
            return [whole]
        out, at, last, below = [], 0, -1, n + 1
        while at < n:
            for size in sizes.get(word[at:at + 3], (2, 1)):
                if size < below and at + size <= n:
                    token = ids.get(word[at:at + size])
                    if token is not None and (last < 0 or stands[last, token]):
                        out.append(token)
                        at, last, below = at + size, token, n + 1
                        break
            else:
                if not out:
                    return self._merge(word)
                below = len(self.tokens[out.pop()])
                at -= below
                last = out[-1] if out else -1
        return out

    def _stands(self, pair: tuple[int, int]) -> bool:
        """Whether two neighbouring tokens, or one with -1, are what their bytes merge to."""
        alone = [i for i in pair if i >= 0]
        return self._merge(b"".join(self.tokens[i] for i in alone)) == alone

    def _merge(self, fragment: bytes) -> list[int]:
        """Ids by merging the pair of lowest rank again and again, leftmost first."""
        ids, n = [self.of_byte[b] for b in fragment], len(fragment)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(m[0], i, m[1], ids[i], ids[i + 1]) for i in range(n - 1) if (m := self.merges.get((ids[i], ids[i + 1])))]
        heapify(heap)
        while heap:
            _, i, new, left, right = heappop(heap)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = new, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (m := self.merges.get((ids[a], ids[b]))):
                    heappush(heap, (m[0], a, m[1], ids[a], ids[b]))
        return [i for i in ids if i >= 0]


def vocabulary_text(path: str | None = None) -> str:
    """Content of a vocabulary file; by default the byte-level one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=1)
def codec_for(vocabulary: str) -> BytePairCodec:
    """The codec of a vocabulary; a worker process keeps it, with what it remembers, from task to task."""
    return BytePairCodec(vocabulary)


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: ``id_col``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    ``vocabulary`` is the content of a vocabulary file of a few MB. Null and
    empty texts have no tokens; every row is encoded, repeated ones too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        codec = codec_for(shared.value)

        def encode(text: bytes | None) -> tuple:
            ids = codec.encode((text or b"").decode("utf-8", "replace"))
            return len(ids) // 4, ids
        return encode

    return map_texts(docs, make, "n_tokens long, ids binary", id_col, text_col)


def decode_texts(tokens: DataFrame, vocabulary: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Texts of token ids as :func:`encode_texts` returns them: ``id_col`` and ``text``; null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        codec = codec_for(shared.value)
        return lambda ids: (codec.decode(ids or b""),)

    return map_texts(tokens, make, "text string", id_col, ids_col, kind="binary")


def round_trip(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text, and return ``n_tokens`` and SHA-256 digests of the ids and of the decoded text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        codec = codec_for(shared.value)

        def both(text: bytes | None) -> tuple:
            ids = codec.encode((text or b"").decode("utf-8", "replace"))
            return (len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                    hashlib.sha256(codec.decode(ids).encode()).hexdigest())
        return both

    return map_texts(docs, make, "n_tokens long, ids_sha256 string, decoded_sha256 string", id_col, text_col)


def token_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return round_trip(read_documents(spark, root), vocabulary_text())
