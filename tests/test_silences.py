"""Silent collections with polls in several arrival orders, and contexts without copies."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from compare import diff
from docweave.operators.diversity import diverse_context
from docweave.streaming import silences


def test_late_polls_correct_earlier_reports(spark, tmp_path):
    day, start = dt.timedelta(days=1), dt.datetime(2026, 1, 5)
    source, out = tmp_path / "status", str(tmp_path / "out")

    def arrive(*polls):
        spark.createDataFrame([(c, start + at) for c, at in polls], "collection_id long, polled_at timestamp").coalesce(1).write.mode("append").parquet(str(source))
        stream = spark.readStream.schema("collection_id long, polled_at timestamp").parquet(str(source))
        silences.silence_stream(stream, out, str(tmp_path / "checkpoint"))
        rows = silences.read_silences(spark, out).collect()
        return {(r.collection_id, r.silent_from - start, r.resumed_at and r.resumed_at - start) for r in rows}

    assert arrive((1, 0 * day), (2, 0 * day), (2, day)) == set()
    assert arrive((2, 1.5 * day), (2, 4 * day)) == {(1, 0 * day, None), (2, 1.5 * day, 4 * day)}
    assert arrive((2, 2.5 * day), (1, 3 * day), (1, 3 * day)) == {(1, 0 * day, 3 * day), (2, 2.5 * day, 4 * day)}
    assert arrive((2, 3 * day)) == {(1, 0 * day, 3 * day)}


@pytest.mark.parametrize("seed", range(5))
def test_merged_periods_do_not_depend_on_order(seed):
    rng = random.Random(seed)
    polls = sorted(rng.sample(range(400), 40))
    want = [(a, b) for a, b in zip(polls, polls[1:]) if b - a > 10]
    periods = []
    rng.shuffle(polls)
    for i in range(0, 40, 7):
        periods = silences.merge_periods(periods + silences.merge_periods(((t, t) for t in polls[i : i + 7]), 10), 10)
    assert [(a[1], b[0]) for a, b in zip(periods, periods[1:])] == want


def test_diverse_contexts_match_a_plain_loop(spark):
    rng = np.random.default_rng(4)
    vectors = {f"id{i:02d}": [float(x) for x in rng.normal(size=6)] for i in range(40)}
    vectors["id07"] = vectors["id03"]
    rows = [(q, i, "p", f"text {int(i[2:]) % 15}", float(rng.choice([0.2, 0.5, 0.9]))) for q in (1, 2) for i in vectors if rng.random() < 0.8]
    rows.append((3, "id01", "p", "alone", 0.1))
    found = spark.createDataFrame(rows, "question_id long, search_id string, path string, text string, score double")
    stored = spark.createDataFrame(list(vectors.items()), "search_id string, embedding array<double>")

    def cosine(a, b):
        a, b = np.array(vectors[a]), np.array(vectors[b])
        return a @ b / np.linalg.norm(a) / np.linalg.norm(b)

    want = set()
    for question in (1, 2, 3):
        chosen = []
        while len(chosen) < 5:
            left = [r for r in rows if r[0] == question and r[3] not in {c[3] for c in chosen}]
            if not left:
                break
            worth = {r[1]: round(0.7 * r[4] - 0.3 * max((cosine(r[1], c[1]) for c in chosen), default=0), 9) for r in left}
            chosen.append(min(left, key=lambda r: (-worth[r[1]], r[1])))
        want |= {(question, rank, *r[1:]) for rank, r in enumerate(chosen, 1)}
    assert {tuple(r) for r in diverse_context(found, stored).collect()} == want
