"""Secrets in large, odd and deeply nested layers. All credentials are made up for the test."""

import base64
import gzip
import time
import zlib

import pytest

from ledgerspark.llm.secrets import find_secrets

SECRET = "password=hunter2hunter2"


def code(data: bytes) -> str:
    return base64.b64encode(data).decode()


@pytest.mark.parametrize("data", [
    gzip.compress(b"plain words, " * 1_400_000 + SECRET.encode()),
    zlib.compress(b"q" * 3_000_000 + b"\n" + SECRET.encode()),
    gzip.compress("é, ".encode() * 700_001 + SECRET.encode()),
    ("﻿" + SECRET).encode(), ("a b " + SECRET).encode(), (SECRET + "\0\0").encode(), SECRET.encode("utf-16"),
    SECRET.encode("utf-16-le"), SECRET.encode("utf-16-be"), b"x " + SECRET.encode(),
    gzip.compress(b"many words, " * 200_000 + code(gzip.compress(SECRET.encode())).encode() + b", more" * 300_000)])
def test_whole_layers(data):
    text = f"see {code(data)} there"
    assert find_secrets(text) == ([], [(4, 0, 4 + len(code(data)))])


@pytest.mark.parametrize("chain", ["%" + "25" * 100_000 + "3D", "\\" + "u005c" * 50_000 + "u003d", "\\" + "x5c" * 50_000 + "x3d"])
def test_nested_escapes(chain):
    began = time.monotonic()
    _, found = find_secrets(f"password{chain}hunter2")
    assert (0, 0, len(chain) + 15) in found
    assert time.monotonic() - began < 5


def test_layer_that_unfolds_without_end():
    """A run of letters far longer than any text is scanned in bounded memory."""
    packer = zlib.compressobj()
    data = b"".join(packer.compress(b"z" * (1 << 20)) for _ in range(150)) + packer.compress(SECRET.encode()) + packer.flush()
    assert [s[1] for s in find_secrets(code(data))[1]] == [0]
