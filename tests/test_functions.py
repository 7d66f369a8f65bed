"""Column functions against hand-derived cases and properties."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docweave.functions import clean_text, content_hash, local_path, search_id, snake_case
from docweave.functions.text import WS_CHARS


def _one(spark, col_fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(col_fn(F.col("v"))).collect()]


def test_whitespace_set_is_pythons():
    assert sorted(WS_CHARS) == sorted(c for c in map(chr, range(0x110000)) if c.isspace())
    assert "\u200b" not in WS_CHARS


def test_clean_text_cases(spark):
    cases = {
        None: None,
        "": None,
        " \t\n": None,
        "  a  ": "a",
        "\u00a0a\u3000": "a",
        "a \nb": "a\nb",
        "a\r\nb": "a\nb",
        "a\n\nb": "a\nb",
        "a\n\n\n\nb": "a\nb",
        "a\x1f\nb": "a\nb",
        "a\n \n  b": "a\n  b",
        "a  b": "a  b",
        "a\rb": "a\rb",
        "\u200b": "\u200b",
    }
    got = _one(spark, clean_text, list(cases))
    assert got == list(cases.values())


def _py_clean(s):
    """The cleaning rule written out as a scan over whitespace runs."""
    if s is None:
        return None
    out, i = [], 0
    while i < len(s):
        if not s[i].isspace():
            out.append(s[i])
            i += 1
            continue
        j = i
        while j < len(s) and s[j].isspace():
            j += 1
        run = s[i:j]
        last = run.rfind("\n")
        out.append(run if last < 0 else "\n" + run[last + 1 :])
        i = j
    text = "".join(out).strip()
    return text or None


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab \t\r\n\u00a0\u3000\u200b\x1c")), max_size=30), min_size=1, max_size=20))
def test_clean_text_matches_python_rule_and_is_idempotent(spark, texts):
    got = _one(spark, clean_text, texts)
    assert got == [_py_clean(t) for t in texts]
    again = _one(spark, clean_text, got)
    assert again == got
    assert all(g is None or "\n\n" not in g for g in got)


def test_clean_text_is_linear_on_long_runs(spark):
    long = "a" + " " * 40_000 + "b\n" + "\t" * 40_000 + "\nc"
    assert _one(spark, clean_text, [long]) == [_py_clean(long)]


def _py_snake(s):
    """The naming rule written out as a character scan."""
    def kind(c):
        if c.isascii() and c.islower() or c.isdigit() and c.isascii():
            return "low"
        if c.isascii() and c.isupper():
            return "cap"
        return "sep"

    pieces, cur = [], ""
    for i, c in enumerate(s):
        k = kind(c)
        if k == "sep":
            pieces.append(cur)
            cur = ""
            continue
        prev = kind(s[i - 1]) if i > 0 else "sep"
        nxt = kind(s[i + 1]) if i + 1 < len(s) else "sep"
        nxt_lower = nxt == "low" and not s[i + 1].isdigit()
        if k == "cap" and (prev == "low" or (prev == "cap" and nxt_lower)):
            pieces.append(cur)
            cur = ""
        cur += c
    pieces.append(cur)
    return "_".join(p.lower() for p in pieces if p)


def test_snake_case_cases(spark):
    cases = {
        "_thisIsATest#cool_": "this_is_a_test_cool",
        "HTTPServer2Go": "http_server2_go",
        "main.docs.file_index": "main_docs_file_index",
        "caféBar": "caf_bar",
        "###": "",
        None: None,
    }
    assert _one(spark, snake_case, list(cases)) == list(cases.values())


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aZb9C _#.éQ")), max_size=16), min_size=1, max_size=20))
def test_snake_case_matches_python_rule(spark, names):
    got = _one(spark, snake_case, names)
    assert got == [_py_snake(n) for n in names]
    assert _one(spark, snake_case, got) == got


def _file_scheme(c):
    return local_path(c, ("file",))


def test_local_path(spark):
    fn = _file_scheme
    cases = {"file:/foo": "/foo", "file:///foo": "/foo", "file://foo": "foo", "/foo": "/foo",
             "s3://b/k": "s3://b/k", "FILE:/foo": "FILE:/foo", None: None}
    assert _one(spark, fn, list(cases)) == list(cases.values())
    dbfs = {"dbfs:/Volumes/a/b": "/Volumes/a/b", "dbfs://foo": "foo", "DBFS:/x": "DBFS:/x", "a b%20/ü": "a b%20/ü"}
    assert _one(spark, local_path, list(dbfs)) == list(dbfs.values())


def test_content_hash_and_search_id(spark):
    df = spark.createDataFrame([(bytearray(b"abc"),)], "b binary")
    assert df.select(content_hash("b")).first()[0] == hashlib.sha256(b"abc").hexdigest()
    rows = [
        ("h", 0, "text", 0, None, "6cf9862e33748f71952a19f87c3ee4bcb87522c151bbf3694f1edacc63a74f36"),
        ("h", 0, None, None, 1, "784bfa604857693df8fcf040a2e7cba57bd6e0e4d8a38f70aee6c3a052142657"),
        ("h", None, None, None, None, "4f9b8abc7ed76c533066d5e5b73ebc1a261dc5e66f955a701ec64d81c08d27d2"),
        (None, 0, "text", 0, None, "d191f1b91c6623e47afa6c8f89a8a940e3fba6ed0a63c0577b8adbeee37a45b9"),
    ]
    df = spark.createDataFrame(
        rows, "content_hash string, id bigint, type string, page_id bigint, page_number int, want string"
    )
    for got, want in df.select(search_id().alias("s"), "want").collect():
        assert got == want
