"""Retrieval over made-up documents: planted passages, contexts and answers."""

from __future__ import annotations

import random

from docweave.operators import retrieval

VOCAB = [f"tok{i}" for i in range(400)]


def _text(rng, n):
    return " ".join(rng.choice(VOCAB) for _ in range(n))


def test_hit_rate_counts_planted_items(spark):
    rng = random.Random(7)
    # Made-up benchmark passages, some planted verbatim into made-up documents.
    bench = [(i, "planted " + _text(rng, 30)) for i in range(6)]
    docs = []
    for d in range(40):
        body = _text(rng, 500)
        if d < 8:
            cut = body.split(" ")
            item = bench[d % 4][1]
            body = " ".join(cut[:250]) + "\n" + item.replace(" ", "  ") + "\t" + " ".join(cut[250:])
        docs.append((d, body))
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(bench, "item_id long, text string")
    row = retrieval.retrieval_hit_rate(documents, benchmark, k=10).first()
    assert (row.n_benchmark, row.n_planted) == (6, 4)
    assert row.n_hits == 4 and row.hit_rate == 1.0


def test_hit_rate_finds_short_items(spark):
    # Made-up texts: a two-word item in a long document and one that no document holds.
    documents = spark.createDataFrame([(1, "one two three  four five six seven eight nine ten"), (2, None), (3, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "three four"), (2, "four three"), (3, None)], "item_id long, text string")
    row = retrieval.retrieval_hit_rate(documents, benchmark, k=10).first()
    assert (row.n_benchmark, row.n_planted, row.n_hits) == (3, 1, 1)


def test_answers_cite_their_passages(spark):
    # Made-up passages; the first holds a blank line.
    ranked = spark.createDataFrame(
        [(1, 10, 2, "p/b", "the answer is forty two. noise"), (1, 10, 1, "p/a", "alpha beta.\n\ngamma delta")],
        "question_id long, collection_id long, rank int, path string, text string",
    )
    questions = spark.createDataFrame(
        [(1, 10, "What is the answer?")], "question_id long, collection_id long, text string"
    ).selectExpr("*", "timestamp'2026-01-01 00:00:00' AS asked_at")
    (row,) = retrieval.answer_questions(ranked, questions).collect()
    assert row.answer == "the answer is forty two. [2]"
    assert [(c.n, c.path) for c in row.citations] == [(1, "p/a"), (2, "p/b")]


def test_retrieve_context_stays_in_scope(spark):
    import datetime as dt

    t = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    # Made-up collections, questions and corpus rows.
    assistants = spark.createDataFrame(
        [(1, "A", "c", "s", "v1", "Answer briefly."), (2, "B", "c", "s", "v2", "")],
        "collection_id long, name string, catalog_name string, schema_name string, volume_name string, "
        "instructions string",
    )
    questions = spark.createDataFrame(
        [(10, 1, t, "where is the red apple"), (11, 2, t, "where is the red apple"), (12, 3, t, "red apple")],
        "question_id long, collection_id long, asked_at timestamp, text string",
    )
    corpus = spark.createDataFrame(
        [
            ("files", "dbfs:/Volumes/c/s/v1/a.txt", "a#0", "the red apple is in the kitchen"),
            ("index", "dbfs:/Volumes/c/s/v1/b.png", "k1", "a green pear"),
            ("files", "dbfs:/Volumes/c/s/v2/c.txt", "c#0", "the red apple is in the garden"),
            ("index", "dbfs:/Volumes/c/s/v3/d.png", "k2", "red apple red apple"),
        ],
        "source string, doc_uri string, passage_id string, text string",
    )
    got = {r.question_id: r for r in retrieval.retrieve_context(questions, assistants, corpus, k=2).collect()}
    assert set(got) == {10, 11}
    assert [p.passage_id for p in got[10].passages] == ["a#0", "k1"]
    assert got[10].context.startswith("Answer briefly.\n\n[1] (files: dbfs:/Volumes/c/s/v1/a.txt)")
    assert [p.passage_id for p in got[11].passages] == ["c#0"] and got[11].context.startswith("[1]")
    # Stored vectors decide, whatever the texts say.
    stored = retrieval.embed_with(retrieval.HASHED_TERMS, corpus).selectExpr(
        "source", "doc_uri", "passage_id", "'rewritten' AS text", "embedding"
    )
    again = {r.question_id: r for r in retrieval.retrieve_context(questions, assistants, stored, k=2).collect()}
    assert {i: [(p.passage_id, p.score) for p in r.passages] for i, r in again.items()} == {
        i: [(p.passage_id, p.score) for p in r.passages] for i, r in got.items()
    }


def test_union_sources_keeps_every_row(spark):
    from pyspark.sql import functions as F

    a = spark.createDataFrame([("u1", 0, "same text"), ("u1", 1, "more")], "uri string, i int, body string")
    b = spark.createDataFrame([("u2", "k9", "same text")], "path string, key string, text string")
    corpus = retrieval.union_sources(
        [("files", a, "uri", F.concat("uri", F.lit("#"), F.col("i").cast("string")), "body"), ("index", b, "path", "key", "text")]
    )
    rows = sorted(tuple(r) for r in corpus.collect())
    assert rows == [("files", "u1", "u1#0", "same text"), ("files", "u1", "u1#1", "more"), ("index", "u2", "k9", "same text")]
