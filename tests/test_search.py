"""Vector search checked against NumPy brute force over the sample tables."""

from __future__ import annotations

import sys
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from docweave.operators import changes, neighbours, search, vectors


@pytest.fixture(scope="module")
def inputs(spark, sf01):
    q = search.usable_questions(spark.read.parquet(f"{sf01}/questions.parquet"))
    items = vectors.model_vectors(spark.read.parquet(f"{sf01}/item_vectors.parquet"))
    return q, items


def _matrix(rows, key, col="embedding"):
    keys = [r[key] for r in rows]
    m = np.array([np.asarray(r[col], dtype=np.float64) for r in rows])
    return keys, m


def _brute(q_rows, i_rows, k, allowed=None):
    qk, qm = _matrix(q_rows, "question_id")
    ik, im = _matrix(i_rows, "search_id")
    out = {}
    for a, qv in zip(qk, qm):
        scored = []
        for b, iv in zip(ik, im):
            if allowed is not None and not allowed(a, b):
                continue
            scored.append((-(qv @ iv) / (np.linalg.norm(qv) * np.linalg.norm(iv)), b))
        scored.sort()
        out[a] = [(b, -s) for s, b in scored[:k]]
    return out


def test_exact_search_matches_brute_force(inputs):
    q, items = inputs
    got = search.vector_search(q, items, k=10).collect()
    want = _brute(q.collect(), items.collect(), 10)
    by_q = {}
    for r in got:
        by_q.setdefault(r.question_id, []).append((r.rank, r.search_id, r.score))
    assert set(by_q) == set(want)
    for qid, rows in by_q.items():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        assert [r[1] for r in rows] == [b for b, _ in want[qid]]
        assert np.allclose([r[2] for r in rows], [s for _, s in want[qid]], atol=1e-9)


def test_blocking_does_not_change_results(inputs):
    q, items = inputs
    one = search.vector_search(q, items, k=7).orderBy("question_id", "rank").collect()
    many = search.blocked_top_k(
        items.selectExpr("search_id AS item_id", "embedding AS vec"),
        q.selectExpr("question_id AS query_id", "embedding AS vec"),
        7,
        items_per_shard=13,
        queries_per_block=4,
    ).orderBy("query_id", "rank").collect()
    assert [(r.question_id, r.rank, r.search_id) for r in one] == [(r.query_id, r.rank, r.item_id) for r in many]


def test_ann_recall_and_shape(inputs):
    q, items = inputs
    exact = search.vector_search(q, items, k=10)
    approx = neighbours.search_graph(neighbours.build_graph(items).checkpoint(), q, k=10)
    recall = search.recall_at_k(approx, exact).first()
    assert recall.recall >= 0.9
    n_items = items.count()
    counts = approx.groupBy("question_id").count().collect()
    assert all(r["count"] == min(10, n_items) for r in counts)
    assert approx.select("question_id", "search_id").distinct().count() == approx.count()


def _numpy_kmeans(ids, unit, k, rounds):
    order = np.argsort(np.array(ids, dtype=object), kind="stable")
    c = unit[order[:k]].copy()
    prev = None
    for _ in range(rounds):
        a = np.argmax(unit @ c.T, axis=1)
        new = c.copy()
        for j in range(len(c)):
            members = unit[a == j]
            if len(members):
                s = members.sum(axis=0)
                new[j] = s / np.linalg.norm(s)
        c = new
        if prev is not None and np.array_equal(a, prev):
            break
        prev = a
    return c, np.bincount(a, minlength=len(c))


def test_ivf_centroids_match_numpy(inputs):
    _, items = inputs
    rows = items.collect()
    ids = [r.search_id for r in rows]
    m = np.array([np.asarray(r.embedding, dtype=np.float64) for r in rows])
    unit = m / np.linalg.norm(m, axis=1, keepdims=True)
    want_c, want_n = _numpy_kmeans(ids, unit, 40, 25)
    got = sorted(search.ivf_centroids(items, k=40, max_rounds=25).collect(), key=lambda r: r.cell)
    assert [r.n_members for r in got] == list(want_n)
    assert np.allclose(np.array([r.centroid for r in got]), want_c, atol=1e-9)


def test_scoped_search_and_context(spark, sf01):
    def t(name):
        return spark.read.parquet(f"{sf01}/{name}.parquet")

    index = changes.index_as_of(t("gold_changes"))
    vecs = vectors.model_vectors(t("item_vectors"))
    scoped = search.scoped_search(t("questions"), t("assistants"), index, vecs, k=10)
    got = scoped.collect()
    q_rows = search.usable_questions(t("questions")).collect()
    scope = {r.collection_id: r.scope for r in search.collection_scope(t("assistants")).collect()}
    paths = {r.search_id: r.path for r in index.collect()}
    items = [r for r in vecs.collect() if r.search_id in paths]
    qscope = {r.question_id: scope.get(r.collection_id) for r in q_rows}
    want = _brute(
        [r for r in q_rows if qscope[r.question_id]],
        items,
        10,
        allowed=lambda a, b: paths[b].startswith(qscope[a]),
    )
    by_q = {}
    for r in got:
        by_q.setdefault(r.question_id, []).append((r.rank, r.search_id))
    for qid, hits in want.items():
        assert [s for _, s in sorted(by_q.get(qid, []))] == [b for b, _ in hits]
    ctx = {r.question_id: r for r in search.question_context(scoped.where("rank <= 5")).collect()}
    for qid, rows in by_q.items():
        top = [s for _, s in sorted(rows)][:5]
        c = ctx[qid]
        assert c.n_passages == len(top)
        assert c.sources == [paths[s] for s in top]


def test_ties_break_by_smaller_id(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 8))
    # Made-up vectors: every vector appears under three ids, so scores tie exactly.
    items = [(f"id{j:03d}", [float(x) for x in base[j % 30]]) for j in range(90)]
    queries = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(12)]
    got = search.blocked_top_k(
        spark.createDataFrame(items, "item_id string, vec array<double>"),
        spark.createDataFrame(queries, "query_id long, vec array<double>"),
        7,
        items_per_shard=11,
        queries_per_block=5,
    ).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r.query_id, []).append((r.rank, r.item_id))
    for qid, qv in queries:
        qv = np.asarray(qv)
        scored = sorted(
            (-round(float(qv @ np.asarray(v) / (np.linalg.norm(qv) * np.linalg.norm(v))), 12), i) for i, v in items
        )
        assert [i for _, i in sorted(by_q[qid])] == [i for _, i in scored[:7]]


def test_walks_score_few_items_and_find_most():
    rng = np.random.default_rng(8)
    scored = {}
    for n in (300, 3000):
        x, asked = (search.unit_rows(list(rng.normal(size=(size, 24)))) for size in (n, 60))
        places, cosine, tried = neighbours.walk(x, neighbours.join_neighbours(x), asked, round(neighbours.KEPT * n**0.5))
        exact = np.argsort(-(asked @ x.T), axis=1)[:, :10]
        assert np.mean([len(set(a[:10]) & set(b)) / 10 for a, b in zip(places, exact)]) >= 0.9
        np.testing.assert_allclose(cosine[:, 0], [asked[i] @ x[places[i, 0]] for i in range(60)])
        scored[n] = tried.mean()
    assert scored[3000] < 5 * scored[300] and scored[3000] < 1000


def test_graph_search_with_equal_vectors_and_few_items(spark):
    # Made-up vectors: half of them are one and the same.
    rng = np.random.default_rng(9)
    rows = [(f"id{i:03d}", [1.0] * 8 if i % 2 else [float(v) for v in rng.normal(size=8)]) for i in range(200)]
    questions = spark.createDataFrame([(1, [1.0] * 8), (2, [-1.0] * 8)], "question_id long, embedding array<double>")
    for n, shard in ((200, 50), (3, 50), (1, 50), (0, 50)):
        items = spark.createDataFrame(rows[:n], "search_id string, embedding array<double>")
        got = neighbours.search_graph(neighbours.build_graph(items, shard).checkpoint(), questions, 5).collect()
        assert len(got) == len({(r.question_id, r.search_id) for r in got}) == 2 * min(n, 5)
        assert n < 200 or {round(r.score, 6) for r in got if r.question_id == 1} == {1.0}


def test_scaling_vectors_needs_little_more_than_the_result():
    vectors = list(np.random.default_rng(1).normal(size=(5_000, 256)).astype(np.float32))
    tracemalloc.start()
    units = search.unit_rows(vectors)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(np.linalg.norm(units, axis=1), 1) and peak < 1.5 * units.nbytes


def test_questions_are_scored_together_not_one_by_one():
    rng = np.random.default_rng(4)
    items = pd.DataFrame({"item_id": [f"i{n:04d}" for n in range(2_000)], "vec": list(rng.normal(size=(2_000, 16)))})
    calls = {}
    for n in (200, 2_000):
        asked = pd.DataFrame({"query_id": range(n), "vec": list(rng.normal(size=(n, 16)))})
        calls[n] = 0

        def count(frame, event, arg, n=n):
            calls[n] += event == "call"

        sys.setprofile(count)
        try:
            found = search._top_k_scores(items, asked, 10)
        finally:
            sys.setprofile(None)
        exact = np.sort(search.unit_rows(asked["vec"]) @ search.unit_rows(items["vec"]).T, axis=1)[:, :-11:-1]
        np.testing.assert_allclose(found["score"].to_numpy().reshape(n, 10), exact, atol=1e-12)
    assert calls[2_000] < 4 * calls[200]


def test_many_copies_of_an_item_leave_the_smallest_ids():
    # Made-up vectors: most of them are one and the same.
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3_000, 8))
    x[200:] = x[0]
    items = pd.DataFrame({"item_id": [f"i{n:04d}" for n in range(3_000)], "vec": list(x)})
    found = search._top_k_scores(items.sample(frac=1, random_state=1), pd.DataFrame({"query_id": [1], "vec": [x[0]]}), 4, 9)
    assert list(found["item_id"]) == ["i0000", "i0200", "i0201", "i0202"]
    assert search.surplus_copies(x.astype(np.float32), 4).sum() == 2_797


def test_questions_visit_a_shrinking_share_of_the_cells(spark):
    rng = np.random.default_rng(6)
    asked = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(rng.normal(size=(100, 12)))], "question_id long, embedding array<double>")
    scored = {}
    for n in (1_000, 10_000):
        x = rng.normal(size=(n, 12)).astype(np.float32)
        items = spark.createDataFrame(pd.DataFrame({"search_id": [f"i{i:05d}" for i in range(n)], "embedding": x.tolist()}))
        graph = neighbours.build_graph(items, 500).checkpoint()
        found = neighbours.search_graph(graph, asked, 10)
        assert search.recall_at_k(found, search.vector_search(asked, items)).first().recall >= 0.9
        assert {r["count"] for r in found.groupBy("question_id").count().collect()} == {10}
        heads = graph.where("search_id is null").orderBy("shard").toPandas()
        sizes = graph.where("search_id is not null").groupBy("shard").count().toPandas().set_index("shard")["count"]
        sizes = sizes.reindex(heads["shard"], fill_value=0).to_numpy()
        centres = np.vstack(heads["vec"]).astype(np.float32)
        q = search.single_units(np.array([r.embedding for r in asked.collect()]))
        rows = graph.where("search_id is not null")
        cells = neighbours.cells_needed(rows, asked.toDF("query_id", "vec"), centres, 10)
        far = neighbours.reach(q, centres, sizes, cells, 10)
        scored[n] = ((q @ centres.T >= far[:, None]) @ sizes).mean()
    assert scored[10_000] < 5 * scored[1_000]
