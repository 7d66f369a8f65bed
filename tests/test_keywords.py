"""Word search and merged rankings on items and questions made up for the test."""

from __future__ import annotations

import datetime as dt
import math

from docweave.operators import keywords, search
from docweave.operators.keywords import keyword_search, merge_rankings

ITEMS = [("a", "p1", "Red fox, red barn"), ("b", "p2", "the fox"), ("c", "p3", "the barn and the mill"), ("d", "p4", "--"), ("e", "p2", "the fox")]
ASKED = [(1, "RED fox?"), (2, "the the"), (3, "zebra"), (4, None), (5, " ... "), (6, "été fox")]


def tables(spark):
    at = dt.datetime(2026, 1, 5)
    index = spark.createDataFrame(ITEMS, "search_id string, path string, text string")
    rows = [(i, 1, at, text) for i, text in ASKED] + [(1, 1, at - dt.timedelta(days=1), "mill")]
    return spark.createDataFrame(rows, "question_id long, collection_id long, asked_at timestamp, text string"), index


def test_rare_words_and_short_items_come_first(spark):
    found = keyword_search(*tables(spark)).collect()
    by = {i: [r.search_id for r in sorted(found, key=lambda r: r.rank) if r.question_id == i] for i, _ in ASKED}
    assert by == {1: ["a", "b", "e"], 2: ["b", "e", "c"], 3: [], 4: [], 5: [], 6: ["b", "e", "a"]}
    mean = (4 + 2 + 5 + 0 + 2) / 5

    def part(holding, times, length):
        return math.log(1 + (5 - holding + 0.5) / (holding + 0.5)) * 2.2 * times / (times + 0.3 + 0.9 * length / mean)

    top = next(r for r in found if r.question_id == 1 and r.rank == 1)
    assert top.score == round(part(1, 2, 4) + part(3, 1, 4), 9) and top.path == "p1"


def test_shards_and_blocks_change_nothing(spark, monkeypatch):
    questions, index = tables(spark)
    want = sorted(map(tuple, keyword_search(questions, index).collect()))
    small = search.blocked_top_k
    monkeypatch.setattr(keywords, "blocked_top_k", lambda *a, **b: small(*a, items_per_shard=1, queries_per_block=1, **b))
    assert sorted(map(tuple, keyword_search(questions, index).collect())) == want
    assert keyword_search(questions, index.limit(0)).count() == 0


def test_merged_rankings_reward_items_in_both(spark):
    schema = "question_id long, rank int, search_id string, path string"
    by_words = spark.createDataFrame([(1, 1, "a", "p"), (1, 2, "b", "p"), (2, 1, "x", "p")], schema)
    by_vectors = spark.createDataFrame([(1, 1, "c", "p"), (1, 2, "b", "p"), (3, 1, "y", "p")], schema)
    got = {(r.question_id, r.rank): (r.search_id, r.keyword_rank, r.vector_rank, r.score) for r in merge_rankings(by_words, by_vectors, 2).collect()}
    assert got == {
        (1, 1): ("b", 2, 2, round(2 / 62, 12)), (1, 2): ("a", 1, None, round(1 / 61, 12)),
        (2, 1): ("x", 1, None, round(1 / 61, 12)), (3, 1): ("y", None, 1, round(1 / 61, 12)),
    }
