"""Passages that survive edits, and blocked periods split over parts of time."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from docweave.operators import passages
from docweave.operators.freshness import blocked_periods

FILES = "path string, modificationTime timestamp, content binary"


def versions(spark, *texts: bytes, path: str = "x/notes.TXT"):
    start = dt.datetime(2026, 1, 5)
    return spark.createDataFrame([(path, start + dt.timedelta(days=i), text) for i, text in enumerate(texts)], FILES)


def made_text(words: int = 3000) -> list[str]:
    rng = random.Random(6)
    return ["".join(rng.choices("abcdefg", k=rng.randint(2, 8))) for _ in range(words)]


@pytest.mark.parametrize("at", [0, 1234, 3000])
def test_an_inserted_word_changes_few_passages(spark, at):
    before = made_text()
    after = [*before[:at], "inserted", *before[at:]]
    got = passages.passage_updates(versions(spark, " ".join(before).encode(), "\r\n ".join(after).encode())).collect()
    by = {c: [r for r in got if r.change == c] for c in ("embed", "drop", "keep")}
    assert len(by["keep"]) > 10 and len(by["drop"]) <= 1 and 1 <= len(by["embed"]) <= 2
    assert sum(r.n_words for r in by["embed"] + by["keep"]) == len(after)


def test_versions_without_text(spark):
    rows = versions(spark, b"one two").unionByName(versions(spark, b"gone", b"\xff\xfe", path="b.md"))
    rows = rows.unionByName(versions(spark, b"", b" \n", path="c.md")).unionByName(versions(spark, b"no", path="d.svg"))
    got = {(r.doc_uri, r.text, r.change) for r in passages.passage_updates(rows.unionByName(rows)).collect()}
    assert got == {("x/notes.TXT", "one two", "embed"), ("b.md", "gone", "drop")}


def test_kept_passages_keep_their_vectors(spark):
    updates = spark.createDataFrame([("a", "old", "keep"), ("a", "new", "embed"), ("a", "out", "drop")], "doc_uri string, text string, change string")
    stored = spark.createDataFrame([("a", "old", [7.0]), ("a", "out", [8.0])], "doc_uri string, text string, embedding array<float>")
    got = {r.text: r.embedding for r in passages.refresh_vectors(updates, stored).collect()}
    assert got.keys() == {"old", "new"} and got["old"] == [7.0] and len(got["new"]) == 256


@pytest.mark.parametrize("part", ["hour", "day", "year"])
def test_blocked_periods_match_a_plain_loop(spark, part):
    rng = random.Random(part)
    start, polls, rows = dt.datetime(2026, 1, 5), {}, []
    for collection in range(6):
        at = start
        for _ in range(60):
            at += dt.timedelta(minutes=rng.choice([1, 7, 50, 700]))
            blocked = rng.random() < (0.2, 0.5, 0.9, 1.0, 0.0, 0.7)[collection]
            polls.setdefault(collection, []).append((at, blocked))
            rows.append((collection, "s", "files", "KNOWLEDGE_SOURCE_STATE_" + ("FAILED" if blocked else "UPDATED"), 5, at))
    want = set()
    for collection, found in polls.items():
        run = []
        for at, blocked in [*found, (None, False)]:
            if blocked:
                run.append(at)
            elif run:
                want.add((collection, run[0], run[-1], at, len(run)))
                run = []
    status = spark.createDataFrame(
        rows, "collection_id long, source_name string, kind string, state string, last_update_ms long, polled_at timestamp")
    got = blocked_periods(status.unionByName(status.where(F.col("collection_id") < 3)), part).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
