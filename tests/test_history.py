"""Contexts as of the time of asking, compared with an index rebuilt for every question."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from docweave.operators import history
from docweave.operators.changes import index_as_of
from docweave.operators.retrieval import count_trigrams
from docweave.sources.tables import read_table

START = dt.datetime(2026, 1, 5)
CHANGES = "search_id string, path string, text string, id long, content_hash string, _change_type string, _commit_version long, _commit_timestamp timestamp"
WORDS = "red fox barn mill river stone old bridge".split()


def made_changes(n_versions: int = 40) -> list[tuple]:
    """A feed made up for the test: keys at several paths, edited, deleted, inserted again, and delivered twice."""
    rng, live, rows = random.Random(5), {}, []
    for version in range(1, n_versions + 1):
        at = START + dt.timedelta(minutes=25 * version)
        for pair in sorted({(rng.choice("abcdef"), f"dbfs:/Volumes/c/s/{rng.choice('vw')}/{rng.randrange(3)}") for _ in range(4)}):
            text = " ".join(rng.choices(WORDS, k=3))
            kinds = ["insert"] if pair not in live else rng.choice([["delete"], ["update_preimage", "update_postimage"]])
            for kind in kinds:
                rows.append((*pair, live.get(pair, text) if kind in ("delete", "update_preimage") else text, 1, "h", kind, version, at))
            live.pop(pair, None) if kinds == ["delete"] else live.update({pair: text})
    rows += rng.sample(rows, 10)
    rng.shuffle(rows)
    return rows


def rebuilt(index: pd.DataFrame, scope: str | None, text: str | None) -> list[tuple]:
    """The five best index rows below ``scope``, all scored one by one."""
    if scope is None or not (text or "").strip():
        return []
    asked, found = count_trigrams(pd.Series([text])).astype(float)[0], []
    for row in index.itertuples():
        own = count_trigrams(pd.Series([row.text])).astype(float)[0]
        score = round(float(own @ asked / np.linalg.norm(own) / np.linalg.norm(asked)), 9)
        if row.path.startswith(scope) and score > 0:
            found.append((-score, row.search_id, row.path, row.text))
    return sorted(found)[:5]


def check(questions, assistants, changes):
    commits = {r[0]: r[1] for r in changes.select("_commit_version", "_commit_timestamp").distinct().collect()}
    scopes = {r.collection_id: f"dbfs:/Volumes/{r.catalog_name}/{r.schema_name}/{r.volume_name}/" for r in assistants.collect() if r.schema_name}
    want, indexes = {}, {}
    asked = sorted(questions.select("question_id", "asked_at", "collection_id", "text").distinct().collect(),
                   key=lambda r: (r.collection_id, r.text is None, r.text or ""), reverse=True)
    for r in asked:
        version = max((v for v, at in commits.items() if at <= r.asked_at), default=None)
        if version is not None and version not in indexes:
            indexes[version] = index_as_of(changes, version).toPandas()
        found = rebuilt(indexes[version], scopes.get(r.collection_id), r.text) if version is not None else []
        want[r.question_id, r.asked_at] = (r.collection_id, version, [f[1] for f in found], [f[2] for f in found], "\n\n".join(f[3] for f in found))
    got = history.context_as_asked(questions, assistants, changes).collect()
    assert len(got) == len(want) and {(r[0], r[1]): tuple(r[2:]) for r in got} == want
    return want


def test_equals_an_index_rebuilt_per_question(spark):
    changes = spark.createDataFrame(made_changes(), CHANGES)
    assistants = spark.createDataFrame([(1, "c", "s", "v"), (2, "c", "s", "w"), (3, "c", None, "v")],
                                       "collection_id long, catalog_name string, schema_name string, volume_name string")
    rng = random.Random(6)
    rows = [(i, rng.randint(1, 4), START + dt.timedelta(minutes=25 * rng.randint(0, 45)), " ".join(rng.choices(WORDS, k=2))) for i in range(40)]
    rows += [rows[0], (0, 9, rows[0][2], None), (1, 1, START + dt.timedelta(days=9), "fox"), (90, 1, START, "fox"), (91, 1, rows[3][2], None), (92, 2, rows[3][2], " ")]
    questions = spark.createDataFrame(rows, "question_id long, collection_id long, asked_at timestamp, text string")
    want = check(questions, assistants, changes)
    assert sum(bool(w[2]) for w in want.values()) > 8
    empty = history.context_as_asked(questions, assistants, changes.limit(0)).collect()
    assert len(empty) == len(want) and all(r.version is None and r.search_ids == [] and r.context == "" for r in empty)


def test_index_periods_equal_every_version(spark):
    changes = spark.createDataFrame(made_changes(12), CHANGES)
    periods = history.index_periods(changes).collect()
    for version in range(1, 13):
        want = {(r.search_id, r.path, r.text) for r in index_as_of(changes, version).collect()}
        assert {(r.search_id, r.path, r.text) for r in periods if r.since <= version < r.until} == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sample_questions(spark, data_root, folder):
    tables = [read_table(spark, f"{data_root}/{folder}", t) for t in ("questions", "assistants", "gold_changes")]
    check(tables[0].where("question_id % 3 = 0"), *tables[1:])
