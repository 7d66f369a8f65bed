"""The change-feed reader: arrival order, repeats, deletes and re-inserts."""

from __future__ import annotations

import datetime as dt

from docweave.operators import changes

SCHEMA = (
    "search_id string, content_hash string, path string, converted_content binary, id bigint, type string, "
    "page_id bigint, page_number int, text string, _change_type string, _commit_version bigint, "
    "_commit_timestamp timestamp"
)
T = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _row(key, path, text, kind, version):
    return (key, "h", path, None, 1, "text", 0, None, text, kind, version, T + dt.timedelta(hours=version))


# Made-up change rows, deliberately out of order and repeated.
ROWS = [
    _row("k1", "p/b", "one", "insert", 1),
    _row("k1", "p/a", "one", "insert", 2),
    _row("k1", "p/a", "one", "delete", 5),
    _row("k2", "p/c", "old", "insert", 1),
    _row("k2", "p/c", "old", "update_preimage", 3),
    _row("k2", "p/c", "new", "update_postimage", 3),
    _row("k2", "p/c", "new", "update_postimage", 3),
    _row("k3", "p/d", "x", "insert", 2),
    _row("k3", "p/d", "x", "delete", 4),
    _row("k3", "p/d", "x again", "insert", 6),
    _row("k4", "p/e", "gone", "insert", 1),
    _row("k4", "p/e", "gone", "delete", 2),
]


def _index(spark, rows, version=None):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r.search_id: (r.path, r.text) for r in changes.index_as_of(df, version).collect()}


def test_index_as_of_versions(spark):
    assert _index(spark, ROWS) == {"k1": ("p/b", "one"), "k2": ("p/c", "new"), "k3": ("p/d", "x again")}
    assert _index(spark, ROWS, 2) == {"k1": ("p/a", "one"), "k2": ("p/c", "old"), "k3": ("p/d", "x")}
    assert _index(spark, ROWS, 4) == {"k1": ("p/a", "one"), "k2": ("p/c", "new")}


def test_order_and_repeats_do_not_matter(spark):
    assert _index(spark, list(reversed(ROWS)) + ROWS[:4]) == _index(spark, ROWS)


def test_net_changes(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.search_id: (r.change, r.path, r.text) for r in changes.net_changes(df, 2, 6).collect()}
    assert got == {"k1": ("update", "p/b", "one"), "k2": ("update", "p/c", "new"), "k3": ("update", "p/d", "x again")}
    got = {r.search_id: r.change for r in changes.net_changes(df, 4, 6).collect()}
    assert got == {"k1": "update", "k3": "insert"}


def test_change_summary_counts(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.commit_version: (r.n_inserts, r.n_updates, r.n_deletes, r.n_keys) for r in
           changes.change_summary(df).collect()}
    assert got[3] == (0, 1, 0, 1)
    assert got[2] == (2, 0, 1, 3)


def test_change_feed_between_snapshots(spark):
    old = spark.createDataFrame([("a", 1, "x"), ("b", 2, None), ("c", 3, "z")], "k string, n int, t string")
    new = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("d", 4, "w")], "k string, n int, t string")
    got = {(r.k, r.change_type, r.t) for r in changes.change_feed(old, new, "k").collect()}
    assert got == {("b", "update", "y"), ("c", "delete", "z"), ("d", "insert", "w")}
