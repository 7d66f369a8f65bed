"""The corpus pipeline over a small folder of tables with one planted case for every stage."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
import pytest
from docweave.llm import mixing


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # All texts, insults ("grumf...") and credentials are made up for this test.
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(500)]
    text = {i: " ".join(rng.choices(words, k=60)) for i in range(300)}
    toxic = {i for i in text if i % 4 == 1}
    for i in toxic:
        text[i] += f" grumf{rng.choice('aeiou')} you"
    labels = [(i, 1, int(i in toxic)) for i in text if i % 3]
    item = " ".join(rng.choices(words, k=25))
    text |= {400: text[0], 401: text[2] + " more", 402: f"{text[4][:80]} {item} {text[6][:80]}",
             403: " ".join(rng.choices(words, k=40)) + " password=hunter2hunter2", 404: None, 405: "", 406: "one"}
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "abc"[i % 3] if i % 5 else None, None if t is None else len(t)) for i, t in text.items()]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item), (2, None)], "item_id long, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{root}/{name}.parquet")
    return root, text, toxic


def test_every_stage_takes_effect(spark, folder, tmp_path):
    root, text, toxic = folder
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, root).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
    got = {r.doc_id: r.text for r in docs.collect()}
    assert set(got) == set(text) - toxic - {400, 401, 402}
    assert got[403].endswith(" [secret]") and "hunter2" not in got[403]
    assert all(got[i] == text[i] for i in got if i != 403)
    copies = {r.doc_id: r.copies for r in mixing.mix_sources(docs).collect()}
    mixed = Counter(r.doc_id for r in corpus_pipeline.run(spark, root).collect())
    assert set(copies) == set(got) and {0, 1} < set(copies.values())
    assert mixed == {i: n for i, n in copies.items() if n}


def test_rows_without_an_id_of_their_own(spark, folder, tmp_path):
    # Made-up rows whose ids are missing or repeated: copies, a benchmark item, an insult and a credential.
    root, text, toxic = folder
    item = spark.read.parquet(f"{root}/benchmark.parquet").where("item_id = 1").first().text
    plain, insult = text[0], text[min(toxic)]
    rows = [(None, plain), (7, plain), (7, plain), (None, f"x {item} y"), (None, insult), (7, "password=hunter2hunter2"), (None, "token=hunter2hunter2")]
    rows += [(i, text[i]) for i in text if i < 300 and i != 7 and text[i] not in (plain, insult)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, root).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
    odd = [tuple(r) for r in docs.where("doc_id is null or doc_id = 7").collect()]
    assert sorted(odd, key=str) == [(7, "[secret]"), (7, plain), (None, "[secret]")]


def test_stages_keep_the_columns_of_documents(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder[0]).columns == docs.columns
        assert stage(spark, docs.limit(0), folder[0]).count() == 0
