"""Hand-written cases: late and interrupted syncs, part-file tables, invalid JSON, unusual SVG files."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from docweave.operators.items import file_index, parse_outcomes
from docweave.sources.tables import read_table, stream_table
from docweave.streaming import monitors

FEED = (
    "search_id string, content_hash string, path string, converted_content binary, id long, type string, page_id long, "
    "page_number int, text string, _change_type string, _commit_version long, _commit_timestamp timestamp"
)


def feed(spark, *rows):
    """Changes ``(key, file, path, text, kind, version)``."""
    return spark.createDataFrame(
        [(k, h, p, None, 1, "t", 1, None, t, kind, v, None) for k, h, p, t, kind, v in rows], FEED
    )


FIRST, LATE = ("a", "h", "p", "one", "insert", 5), ("b", "h", "q", "two", "insert", 3)


def test_tables_of_several_files_stream(spark, sf001, tmp_path):
    table = read_table(spark, sf001, "source_status")
    table.repartition(3).write.parquet(str(tmp_path / "source_status.parquet"))
    for root, name in ((sf001, "one"), (str(tmp_path), "many")):
        query = stream_table(spark, root, "source_status", 1).writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(name).count() == table.count()


def test_invalid_parser_output_has_no_items(spark):
    good = {"document": {"elements": [{"id": 1, "type": "t", "content": "x"}], "pages": []}}
    held = {"document": {"elements": json.dumps(good["document"]["elements"])}}
    rows = [("ok", json.dumps(good)), ("quotes", str(good)), ("junk", json.dumps(good) + " }x"), ("string", json.dumps(held)),
            ("none", None), ("bare", "{}")]
    silver = spark.createDataFrame([(h, "p", t) for h, t in rows], "content_hash string, path string, parsed string")
    assert [r.content_hash for r in file_index(silver).collect()] == ["ok"]
    assert {r.content_hash: r.status for r in parse_outcomes(silver).collect()} == {
        "ok": "ok", "quotes": "null_parse", "junk": "null_parse", "string": "empty", "none": "null_parse", "bare": "no_document"
    }


def test_a_later_question_without_a_vector_has_no_answer(spark, tmp_path):
    schema = "question_id long, asked_at timestamp, collection_id long, embedding array<float>"
    one = [1.0] + [0.0] * 63
    items = spark.createDataFrame([("k", one)], "search_id string, embedding array<float>")
    for i, embedding in enumerate((one, None)):
        spark.createDataFrame([(1, None, 1, embedding)], schema).withColumn("asked_at", F.timestamp_seconds(F.lit(i))).coalesce(1).write.mode(
            "append").parquet(str(tmp_path / "q"))
        monitors.search_stream(spark.readStream.schema(schema).parquet(str(tmp_path / "q")), items, str(tmp_path / "a"), str(tmp_path / "c"))
        assert monitors.read_answers(spark, str(tmp_path / "a")).count() == 1 - i
