"""Type detection, conversion, parsing, byte re-reads and passages on made-up files."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest
from docweave.operators import retrieval
from docweave.schemas import FILE_SCHEMA

T0 = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)
PNG = b"\x89PNG\r\n\x1a\n" + b"\x00" * 20
JPEG = b"\xff\xd8\xff\xe0" + b"\x01" * 20
PDF = b"%PDF-1.6\n%\xe2\xe3"
SVG = '\ufeff<?xml version="1.0"?>\n<svg xmlns="http://www.w3.org/2000/svg"><text>A &amp; B</text><text>two</text></svg>'
HTML = "<!DOCTYPE html><html><body><p>Hello &amp; bye<script>x='</p>'</script></p><p>next</body>"

# Made-up folder listing: every file below is invented for the test.
FILES = [
    ("dbfs:/Volumes/c/s/v/a/pic.txt", PNG),
    ("dbfs:/Volumes/c/s/v/a/photo.JPG", JPEG),
    ("dbfs:/Volumes/c/s/v/a/doc.pdf", PDF),
    ("dbfs:/Volumes/c/s/v/a/fig.svg", SVG.encode("utf-8")),
    ("dbfs:/Volumes/c/s/v/a/page.html", HTML.encode("utf-8")),
    ("dbfs:/Volumes/c/s/v/a/notes.md", "# Title\n\nsome words here\n".encode("utf-8")),
    ("dbfs:/Volumes/c/s/v/a/data.csv", b"a,b,c\n1,2,3\n"),
    ("dbfs:/Volumes/c/s/v/a/data.json", b'{"k": [1, 2]}'),
    ("dbfs:/Volumes/c/s/v/a/empty.txt", b""),
    ("dbfs:/Volumes/c/s/v/a/plain.txt", "hello world\r\nline two\u00a0end".encode("utf-8")),
    ("dbfs:/Volumes/c/s/v/a/latin.txt", "caf\xe9".encode("latin-1")),
]


@pytest.fixture(scope="module")
def files(spark):
    rows = [(p, T0, len(b), bytearray(b)) for p, b in FILES]
    return spark.createDataFrame(rows, FILE_SCHEMA)


SVG_MIME = ("image/svg+xml", "image", "svg+xml")
PNG_MIME = ("image/png", "image", "png")
HTML_MIME = ("text/html", "text", "html")
TEXT_MIME = ("text/plain", "text", "plain")


# A lambda travels to the workers whole; a named function would need this module there.
fails = lambda data: int("made-up failure")


def images(mime):
    return mime["type"] == "image"


def _py_passages(text, size=200, step=160):
    words = text.split()
    out, i = [], 0
    while words:
        chunk = words[i * step : i * step + size]
        out.append(" ".join(chunk))
        if i * step + size >= len(words):
            break
        i += 1
    return out


def test_file_passages_windows(spark):
    long_text = " ".join(f"w{i}" for i in range(530)) + "\u200bz"
    rows = [
        ("dbfs:/Volumes/c/s/v/long.TXT", T0, 1, bytearray(long_text.encode("utf-8"))),
        ("dbfs:/Volumes/c/s/v/short.md", T0, 1, bytearray("one  two\n\tthree".encode("utf-8"))),
        ("dbfs:/Volumes/c/s/v/blank.txt", T0, 1, bytearray(b" \n ")),
        ("dbfs:/Volumes/c/s/v/pic.png", T0, 1, bytearray(b"words here")),
        ("dbfs:/Volumes/c/s/v/bad.txt", T0, 1, bytearray(b"\xff\xfe bad")),
    ]
    got = retrieval.file_passages(spark.createDataFrame(rows, FILE_SCHEMA)).collect()
    by = {}
    for r in got:
        by.setdefault(r.doc_uri.rsplit("/", 1)[1], []).append((r.passage_index, r.text, r.n_words))
    assert set(by) == {"long.TXT", "short.md"}
    long_p = [t for _, t, _ in sorted(by["long.TXT"])]
    assert long_p == _py_passages(long_text)
    assert sorted(by["short.md"]) == [(0, "one two three", 3)]
