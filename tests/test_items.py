"""Gold layer and parser diagnostics on made-up parser output with every dirty case."""

from __future__ import annotations

import json

import pytest

from pyspark.sql import functions as F
from docweave.operators import items

# Made-up parser results covering the dirty cases.
EXAMPLE = {"document": {
    "elements": [{"id": 0, "type": "text", "page_id": 0, "content": "Total \r\n\r\n42"}],
    "pages": [{"id": 0, "page_number": 1, "content": "Page one"}],
}}
DOCS = [
    ("h1", "p/a", json.dumps(EXAMPLE)),
    ("h1", "p/b", json.dumps(EXAMPLE)),
    ("h2", "p/c", json.dumps({"document": {"elements": [{"id": 1, "content": "x"}], "pages": []}})),
    ("h3", "p/d", json.dumps({"document": {"elements": [{"id": 1, "content": "only"}]}})),
    ("h4", "p/e", json.dumps({"document": {"elements": [], "pages": []}})),
    ("h5", "p/f", None),
    ("h6", "p/g", json.dumps({"document": {"elements": [{"id": 2, "content": " \n\t"}]}})),
    ("h7", "p/h", json.dumps({"document": {"elements": [{"id": "7", "content": "s"}, {"id": 1.5, "content": "f"}]}})),
    ("h8", "p/i", json.dumps({"document": {"elements": {"id": 3, "content": "obj"}}})),
    ("h9", "p/j", json.dumps({"document": {"elements": [3, {"id": 1, "content": "mixed"}]}})),
    ("h10", "p/k", json.dumps({"error_status": {"error_message": "bad"}})),
    ("h11", "p/l", "{not json"),
    ("h12", "p/m", json.dumps({"document": {"elements": [{"id": 4, "content": "e", "extra": [1, 2]}],
                                            "pages": [{"id": 0, "page_number": "1", "content": "pg"}]}})),
]


@pytest.fixture(scope="module")
def silver(spark):
    return spark.createDataFrame(DOCS, "content_hash string, path string, parsed string")


def test_file_index_rows(silver):
    gold = {(r.path, r.id, r.page_number, r.text) for r in items.file_index(silver).collect()}
    assert gold == {
        ("p/a", 0, None, "Total\n42"), ("p/a", 0, 1, "Page one"),
        ("p/b", 0, None, "Total\n42"), ("p/b", 0, 1, "Page one"),
        ("p/c", 1, None, "x"), ("p/d", 1, None, "only"),
        ("p/h", None, None, "s"), ("p/h", None, None, "f"),
        ("p/i", 3, None, "obj"),
        ("p/m", 4, None, "e"), ("p/m", 0, None, "pg"),
    }


def test_strict_drops_documents_missing_an_array(silver):
    paths = {r.path for r in items.file_index(silver, strict=True).collect()}
    assert "p/d" not in paths and "p/a" in paths


def test_two_paths_share_keys(silver):
    gold = items.file_index(silver).where("content_hash = 'h1'")
    assert gold.count() == 4
    assert gold.select("search_id").distinct().count() == 2
    index = items.index_rows(gold).collect()
    assert len(index) == 2 and {r.path for r in index} == {"p/a"}
    collisions = items.item_key_collisions(gold).collect()
    assert {(r.n_rows, r.n_paths, r.kept_path) for r in collisions} == {(2, 2, "p/a")}


def test_parse_outcomes(silver):
    got = {r.path: (r.n_elements, r.n_pages, r.n_items, r.status) for r in items.parse_outcomes(silver).collect()}
    assert got["p/a"] == (1, 1, 2, "ok")
    assert got["p/e"] == (0, 0, 0, "empty")
    assert got["p/f"] == (0, 0, 0, "null_parse")
    assert got["p/l"] == (0, 0, 0, "null_parse")
    assert got["p/k"] == (0, 0, 0, "no_document")
    assert got["p/g"] == (1, 0, 0, "empty")
    assert got["p/j"] == (0, 0, 0, "empty")


def test_parsed_items_keep_raw_content(silver):
    rows = items.parsed_items(silver).where("path = 'p/a'").orderBy("array").collect()
    assert [(r.array, r.position, r.content) for r in rows] == [
        ("elements", 0, "Total \r\n\r\n42"), ("pages", 0, "Page one")
    ]


def test_document_stats(silver):
    doubled = silver.unionByName(silver)
    got = {r.path: r for r in items.document_stats(doubled).collect()}
    assert len(got) == len(DOCS)
    a = got["p/a"]
    assert (a.n_items, a.n_element_items, a.n_page_items, a.n_chars, a.n_search_ids) == (2, 1, 1, 16, 2)
    assert got["p/e"].n_items == 0 and got["p/e"].n_chars == 0


def test_gold_plan_has_no_shuffle_or_python(silver):
    plan = items.file_index(silver)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_variant_input_reads_like_text(spark, silver):
    as_variant = silver.withColumn("parsed", F.try_parse_json("parsed"))
    a = {(r.path, r.id, r.text) for r in items.file_index(as_variant).collect()}
    b = {(r.path, r.id, r.text) for r in items.file_index(silver).collect()}
    assert a == b
