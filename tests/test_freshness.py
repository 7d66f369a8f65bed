"""Freshness and the sync decision on the hand-derived table of cases."""

from __future__ import annotations

import datetime as dt

from docweave.operators import freshness

POLL = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
UPD = "KNOWLEDGE_SOURCE_STATE_UPDATED"
FAIL = "KNOWLEDGE_SOURCE_STATE_FAILED"

# Made-up status rows: collection, source, kind, state, last update.
STATUS = [
    (2, "vector_search_index", "index", UPD, 990),
    (3, "files", "files", UPD, 900),
    (4, "files", "files", UPD, 899),
    (5, "files", "files", UPD, 100),
    (5, "more", " Files ", UPD, 950),
    (6, "files", "files", UPD, 950),
    (6, "other", "files", "KNOWLEDGE_SOURCE_STATE_UPDATING", 960),
    (7, "files", "files", UPD, 0),
    (8, "files", "files", UPD, None),
    (9, "files", "files", UPD, 950),
    (9, "vector_search_index", "index", FAIL, 10),
    (10, "files", "files", None, 950),
]
EXPECTED = {
    1: (None, "create"),
    2: (None, "unknown"),
    3: (900, "skip"),
    4: (899, "sync"),
    5: (950, "skip"),
    6: (None, "unknown"),
    7: (None, "unknown"),
    8: (None, "unknown"),
    9: (950, "skip"),
    10: (None, "unknown"),
}


def test_decision_table(spark):
    status = spark.createDataFrame(
        [(c, s, k, st, ms, POLL) for c, s, k, st, ms in STATUS + STATUS[:2]],
        "collection_id long, source_name string, kind string, state string, last_update_ms long, polled_at timestamp",
    )
    wanted = spark.createDataFrame([(c,) for c in EXPECTED], "collection_id long")
    got = {r.collection_id: (r.freshness_ms, r.decision)
           for r in freshness.sync_decision(wanted, status, now_ms=1000, interval_ms=100).collect()}
    assert got == EXPECTED


def test_latest_poll_wins(spark):
    older = POLL - dt.timedelta(days=1)
    rows = [(1, "files", "files", UPD, 500, older), (1, "files", "files", FAIL, 600, POLL)]
    status = spark.createDataFrame(
        rows, "collection_id long, source_name string, kind string, state string, last_update_ms long, polled_at timestamp"
    )
    (row,) = freshness.source_freshness(status).collect()
    assert row.freshness_ms is None and row.n_file_sources == 1
    history = sorted((r.polled_at, r.blocked) for r in freshness.freshness_history(status).collect())
    assert [b for _, b in history] == [False, True]


def test_resource_names(spark):
    df = spark.createDataFrame(
        [(1, "Legal Memo!", "main", "docs_prod", "files"), (2, "x", "main", None, "files")],
        "collection_id long, name string, catalog_name string, schema_name string, volume_name string",
    )
    got = {r.collection_id: r for r in freshness.resource_names(df).collect()}
    assert got[1].source_table == "main.docs_prod.file_index"
    assert got[1].index_name == "main.docs_prod.file_index_search_index"
    assert got[1].endpoint_name == "main_docs_prod_file_index_search"
    assert got[1].assistant_name == "main_docs_prod_knowledge_assistant"
    assert got[1].name_slug == "legal_memo"
    assert got[2].source_table is None and got[2].assistant_name is None


def test_create_requests_name_both_sources(spark):
    import json

    assistants = spark.createDataFrame(
        [(1, "Legal", "main", "docs", "files", "About law", None), (2, "Ops", "main", "docs", "files", None, "Be brief")],
        "collection_id long, name string, catalog_name string, schema_name string, volume_name string, "
        "description string, instructions string",
    )
    status = spark.createDataFrame(
        [(2, "files", "files", UPD, 990, POLL)],
        "collection_id long, source_name string, kind string, state string, last_update_ms long, polled_at timestamp",
    )
    plan = freshness.assistant_sync(assistants, status, now_ms=1000, interval_ms=100)
    bodies = {r.collection_id: json.loads(r.body) for r in freshness.assistant_requests(plan, assistants).collect()}
    assert set(bodies) == {1}
    sources = bodies[1]["knowledge_sources"]
    assert sources[0]["files_source"]["files"]["path"] == "/Volumes/main/docs/files"
    assert sources[1]["index_source"]["index"] == {
        "name": "main.docs.file_index_search_index", "doc_uri_col": "path", "text_col": "text"
    }
    assert {r.collection_id: r.request for r in plan.collect()} == {1: "create", 2: None}
    outbox = {(r.collection_id, r.request) for r in freshness.assistant_outbox(plan, assistants).collect()}
    assert outbox == {(1, "create")}
    stale = freshness.assistant_sync(assistants, status, now_ms=2000, interval_ms=100)
    assert {(r.collection_id, r.request) for r in freshness.assistant_outbox(stale, assistants).collect()} == {
        (1, "create"), (2, "sync")
    }
