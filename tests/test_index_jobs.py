"""Searching, pruning and scheduling the stored index, against plain Python on small or sample tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from docweave.operators import freshness, items, search
from docweave.plans import jobs
from docweave.operators.retrieval import TRIGRAMS


def at(day):
    return dt.datetime(2026, 2, day, tzinfo=dt.timezone.utc)


def trigrams(text):
    padded = f" {' '.join(text.lower().split())} "
    return Counter((961 * ord(a) + 31 * ord(b) + ord(c)) % 256 for a, b, c in zip(padded, padded[1:], padded[2:]))


def cosine(a, b):
    size = (sum(v * v for v in a.values()) * sum(v * v for v in b.values())) ** 0.5
    return round(sum(v * b[k] for k, v in a.items()) / size, 9)


# Made-up index items and questions.
TEXTS = {"a": "Pump  pressure\nlimits", "b": "pump pressure limits", "c": "Ventil", "d": "qqq"}
ASKED = [(1, 7, at(1), "old question"), (1, 7, at(2), "PUMP pressure?"), (2, 7, at(1), " \t"), (3, 7, at(1), None)]


def test_sync_is_due_after_changes_in_the_volume(spark):
    # Made-up collections: 1 synced on day 5, 2 without an index source, 3 without a schema, 4 up to date.
    assistants = spark.createDataFrame([(1, "c", "s", "v"), (2, "c", "s", "v"), (3, "c", None, "v"), (4, "c", "s", "w")],
                                       "collection_id long, catalog_name string, schema_name string, volume_name string")
    ms = int(at(5).timestamp() * 1000)
    status = spark.createDataFrame(
        [(1, " INDEX ", ms, at(9)), (1, "index", ms + 9 * 86_400_000, at(8)), (2, "files", ms, at(9)), (4, "index", ms, at(9))],
        "collection_id long, kind string, last_update_ms long, polled_at timestamp")
    feed = spark.createDataFrame(
        [("dbfs:/Volumes/c/s/v/a", at(5)), ("dbfs:/Volumes/c/s/v/b", at(6)), ("dbfs:/Volumes/c/s/v/b", at(7)),
         ("dbfs:/Volumes/c/s/w/a", at(5))], "path string, _commit_timestamp timestamp")
    got = {tuple(r) for r in freshness.index_sync_due(assistants, status, feed).collect()}
    assert got == {(1, ms, 1, True), (2, None, 2, True), (3, None, 0, False), (4, ms, 0, False)}


def test_recall_report_counts_pairs(spark):
    pairs = "question_id long, search_id string"
    exact = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (2, "c")], pairs)
    approx = spark.createDataFrame([(1, "b"), (1, "z"), (2, "a"), (2, "c")], pairs)
    asked = exact.select("question_id").distinct()
    assert [tuple(r) for r in search.recall_report(asked, approx, exact).collect()] == [(2, 4, 3, 0.75)]
    none = exact.limit(0)
    assert [tuple(r) for r in search.recall_report(none, none, none).collect()] == [(0, 0, 0, None)]


def test_approximate_search_may_serve(spark, sf001):
    assert 0.9 <= jobs.index_recall(spark, sf001).first().recall <= 1
