"""Approximate vector search by walks through a neighbour graph or by cells.

Up to some thousand items are kept in one graph, in which every item is joined to its
nearest ones.  A question starts from a few items, goes on to the neighbours of the best
ones seen so far and stops when those have all been tried, so it is scored against a part
of the items that shrinks as the graph fills.  Walks of many questions go side by side.

More items are divided into cells around centres, whose number grows with the square root
of the items.  A question is scored against the items of the cells nearest to it.  How many
cells that takes is found with some questions whose best items are searched exactly, so it
fits vectors that cluster and vectors that don't.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.operators.search import ITEMS_PER_SHARD, BestItems, blocked_top_k, exact_best, single_units, surplus_copies, unit_rows
from docweave.session import ship_package

#: Each item is joined to so many of its nearest ones, and to at most as many that are joined to it.
DEGREE = 16
#: A walk keeps this many times the square root of the shard's size as its best items so far, and at least ``LEAST_KEPT``.
KEPT, LEAST_KEPT = 1.5, 24
ENTRIES = 16
#: Up to so many items make one graph; more are divided into cells, this many times the square root of the items.
GRAPH_ITEMS, CELLS = 20_000, 4
#: Centres are placed by about so many items, in so many rounds; all items are then dealt to them.
SAMPLE, ROUNDS = 50_000, 3
#: So many questions tell how many cells hold this share of the best items.
TRIED, SHARE = 400, 0.96
#: Questions are dealt to at least so many groups of cells.
LEAST_PARTS = 16
#: So many questions walk side by side.
WALKS = 4_096
#: Rows of a shard that are compared with all others at once.
CHUNK = 1_024
GRAPH = "shard int, place int, search_id string, vec array<float>, near array<int>"


def join_neighbours(x: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """For each unit vector the places of its neighbours, padded with -1.

    The next vector is a neighbour too, so that groups of equal vectors stay connected to the rest.
    """
    n = len(x)
    near = np.zeros((n, min(degree, n - 1)), np.int64)
    for first in range(0, n, CHUNK):
        cosine = x[first : first + CHUNK] @ x.T
        rows = np.arange(len(cosine))
        cosine[rows, first + rows] = -2
        if near.shape[1]:
            best = np.argpartition(-cosine, near.shape[1] - 1, axis=1)[:, : near.shape[1]]
            near[first : first + CHUNK] = np.take_along_axis(best, np.argsort(-np.take_along_axis(cosine, best, 1), axis=1), 1)
    # Pairs in both directions, a vector's own choices and the closest of the others first.
    here, there = np.repeat(np.arange(n), near.shape[1]), near.ravel()
    rank = np.tile(np.arange(near.shape[1]), n)
    a, b = np.r_[np.arange(n), here, there], np.r_[(np.arange(n) + 1) % n, there, here]
    order = np.lexsort((np.r_[np.full(n, -1), rank, rank + near.shape[1]], a))
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    out = np.full((n, 2 * degree + 1), -1)
    kept = (place < out.shape[1]) & (a != b)
    out[a[kept], place[kept]] = b[kept]
    return out


def walk(x: np.ndarray, near: np.ndarray, asked: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per question the best ``kept`` places found and their cosines, and how many vectors it was scored against."""
    rows = np.arange(len(asked))
    seen = np.zeros((len(asked), len(x)), bool)
    entries = np.unique(np.linspace(0, len(x) - 1, max(ENTRIES, kept // 4)).astype(int))
    places = np.tile(entries, (len(asked), 1))
    cosine = asked @ x[entries].T
    seen[:, entries] = True
    tried = np.zeros(places.shape, bool)
    while True:
        order = np.argsort(-cosine, axis=1, kind="stable")[:, :kept]
        places, cosine, tried = (np.take_along_axis(part, order, 1) for part in (places, cosine, tried))
        best = np.where(tried, -3, cosine).argmax(axis=1)
        going = np.flatnonzero(~tried[rows, best])
        if not len(going):
            return places, cosine, seen.sum(axis=1)
        tried[going, best[going]] = True
        found = np.full((len(asked), near.shape[1]), -1)
        found[going] = near[places[going, best[going]]]
        # A neighbour may be named twice; its second mention is dropped.
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        fresh = (found >= 0) & ~seen[rows[:, None], found]
        row, column = np.nonzero(fresh)
        seen[row, found[row, column]] = True
        scores = np.full(found.shape, -2.0)
        scores[row, column] = np.einsum("ij,ij->i", asked[row], x[found[row, column]])
        places, cosine, tried = np.c_[places, found], np.c_[cosine, scores], np.c_[tried, ~fresh]


def build_graph(items: DataFrame, graph_items: int = GRAPH_ITEMS) -> DataFrame:
    """``items(search_id, embedding)`` with their neighbours or, if many, in cells; write it once, search it often.

    ``shard`` is an item's cell.  A cell's centre is a row without ``search_id``.
    """
    ship_package(items.sparkSession)
    items = items.select("search_id", F.col("embedding").cast("array<float>").alias("vec")).checkpoint()
    n = items.count()
    if n > graph_items:
        return _cells(items, n)

    def join(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["draw", "search_id"]).reset_index(drop=True)
        near = join_neighbours(unit_rows(shard["vec"].to_numpy()))
        return shard.assign(place=np.arange(len(shard), dtype=np.int32), near=list(near.astype(np.int32)))[
            ["shard", "place", "search_id", "vec", "near"]]

    placed = items.withColumns({"shard": F.lit(0), "draw": F.xxhash64("search_id")})
    return placed.groupBy("shard").applyInPandas(join, GRAPH)


def place_centres(x: np.ndarray, cells: int) -> np.ndarray:
    """Centres of at most ``cells`` groups of the unit vectors ``x``, also unit vectors."""
    centres = x[np.random.default_rng(0).permutation(len(x))[:cells]]
    for _ in range(ROUNDS):
        cell = nearest_centre(x, centres)
        order = np.argsort(cell, kind="stable")
        used, first = np.unique(cell[order], return_index=True)
        centres[used] = single_units(np.add.reduceat(x[order], first))
    return centres


def nearest_centre(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([(x[n : n + 256] @ centres.T).argmax(axis=1) for n in range(0, len(x), 256)])


def _cells(items: DataFrame, n: int) -> DataFrame:
    spark = items.sparkSession
    some = items.where(F.pmod(F.xxhash64("search_id"), F.lit(-(-n // SAMPLE))) == 0).toPandas()
    some = some if len(some) else items.limit(SAMPLE).toPandas()
    centres = place_centres(single_units(some.sort_values("search_id")["vec"].to_numpy()), round(CELLS * n**0.5))
    shared = spark.sparkContext.broadcast(centres)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(shard=nearest_centre(single_units(batch["vec"].to_numpy()), shared.value))[["search_id", "vec", "shard"]]

    dealt = items.mapInPandas(deal, "search_id string, vec array<float>, shard int")
    heads = spark.createDataFrame([(c, centre.tolist()) for c, centre in enumerate(centres)], "shard int, vec array<float>")
    missing = {"place": F.lit(None).cast("int"), "near": F.lit(None).cast("array<int>")}
    return dealt.unionByName(heads, allowMissingColumns=True).withColumns(missing).select("shard", "place", "search_id", "vec", "near")


def _walked(items: pd.DataFrame, questions: pd.DataFrame, k: int, decimals: int | None) -> pd.DataFrame:
    if items.empty or questions.empty:
        return pd.DataFrame({"query_id": questions["query_id"][:0], "item_id": items["item_id"][:0], "score": 0.0})
    vectors = [item["vec"] for item in items["vec"]]
    order = np.argsort([item["place"] for item in items["vec"]])
    near = np.array([item["near"] for item in items["vec"]])[order]
    x, ids = unit_rows([vectors[i] for i in order]), items["item_id"].to_numpy()[order]
    kept = max(LEAST_KEPT, 2 * k, round(KEPT * len(x) ** 0.5))
    places, cosine, _ = walk(x, near, unit_rows(questions["vec"].to_numpy()), kept)
    cosine = cosine if decimals is None else cosine.round(decimals)
    out = []
    for question, row, scores in zip(questions["query_id"], places, cosine):
        best = sorted(((-s, ids[p]) for p, s in zip(row, scores) if s > -2))[:k]
        out += [(question, item, -s) for s, item in best]
    return pd.DataFrame(out, columns=["query_id", "item_id", "score"])


def search_graph(graph: DataFrame, questions: DataFrame, k: int = 10) -> DataFrame:
    """About the ``k`` nearest items of each question, from a stored :func:`build_graph`.

    Scores are exact cosines, ranks follow them, ties go to the smaller ``search_id``.
    Every question gets ``k`` items if there are as many.
    """
    asked = questions.select(F.col("question_id").alias("query_id"), F.col("embedding").alias("vec"))
    heads = graph.where("search_id is null").select("shard", "vec").toPandas()
    if len(heads):
        found = _search_cells(graph.where("search_id is not null"), heads, asked.checkpoint(), k)
    else:
        items = graph.select("shard", F.col("search_id").alias("item_id"), F.struct("place", "vec", "near").alias("vec"))
        found = blocked_top_k(items, asked.withColumn("shard", F.lit(0)), k, ["shard"], items_per_shard=1 << 40,
                              queries_per_block=WALKS, stored_items=True, score=_walked)
    return found.select(F.col("query_id").alias("question_id"), F.col("rank").cast("int"), F.col("item_id").alias("search_id"), "score")


def cells_needed(graph: DataFrame, asked: DataFrame, centres: np.ndarray, k: int) -> int:
    """In how many of the cells nearest to a question its best items lie, by an exact search for some questions."""
    some = asked.orderBy(F.xxhash64("query_id"), "query_id").limit(TRIED).checkpoint()
    best = blocked_top_k(graph.select(F.col("search_id").alias("item_id"), "vec"), some, k, stored_items=True)
    held = best.join(graph.select(F.col("search_id").alias("item_id"), "shard"), "item_id").join(some, "query_id").select("vec", "shard").toPandas()
    if held.empty:
        return 1
    cosine = single_units(held["vec"].to_numpy()) @ centres.T
    before = (cosine > np.take_along_axis(cosine, held["shard"].to_numpy()[:, None], 1)).sum(axis=1)
    return int(np.quantile(before, SHARE, method="higher")) + 1


def reach(q: np.ndarray, centres: np.ndarray, sizes: np.ndarray, cells: int, k: int) -> np.ndarray:
    """Per unit vector the cosine of the last centre to visit: of the ``cells``-th, or of a later one if they hold under ``k`` items."""
    out = []
    for n in range(0, len(q), 256):
        cosine = q[n : n + 256] @ centres.T
        order = np.argsort(-cosine, axis=1)
        enough = (np.cumsum(sizes[order], axis=1) < k).sum(axis=1)
        last = np.minimum(np.maximum(enough, cells - 1), len(centres) - 1)
        out.append(np.take_along_axis(cosine, np.take_along_axis(order, last[:, None], 1), 1)[:, 0])
    # A product of other shape may differ in its last digits.
    return np.concatenate(out) - np.float32(1e-6)


def _search_cells(graph: DataFrame, heads: pd.DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Items and questions meet in groups of cells; items carry their cell before their vector, questions their reach."""
    counts = graph.groupBy("shard").count().toPandas()
    centres, sizes = np.zeros((len(heads), len(heads["vec"][0])), np.float32), np.zeros(len(heads), np.int64)
    centres[heads["shard"]] = np.vstack(heads["vec"])
    sizes[counts["shard"]] = counts["count"]
    cells, parts = cells_needed(graph, asked, centres, k), max(LEAST_PARTS, -(-int(sizes.sum()) // ITEMS_PER_SHARD))
    shared = graph.sparkSession.sparkContext.broadcast((centres, sizes))

    def reaching(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                far = reach(single_units(batch["vec"].to_numpy()), *shared.value, cells, k)
                yield batch.assign(vec=list(np.c_[far, np.vstack(batch["vec"])]))

    def score(items: pd.DataFrame, questions: pd.DataFrame, k: int, decimals: int | None) -> pd.DataFrame:
        if items.empty or questions.empty:
            return pd.DataFrame({"query_id": questions["query_id"][:0], "item_id": items["item_id"][:0], "score": 0.0})
        items = items.sort_values("item_id")
        cell = items["vec"].map(lambda v: v[0]).to_numpy().astype(np.int64)
        far = questions["vec"].map(lambda v: v[0]).to_numpy().astype(np.float32)
        items, questions = (side.assign(vec=side["vec"].map(lambda v: v[1:])) for side in (items, questions))
        x, q = single_units(items["vec"].to_numpy()), single_units(questions["vec"].to_numpy())
        places, best = np.flatnonzero(~surplus_copies(x, k)), BestItems(x, q, k)
        places = places[np.argsort(cell[places], kind="stable")]
        for members in np.split(places, np.flatnonzero(np.diff(cell[places])) + 1):
            best.compare(np.flatnonzero(q @ shared.value[0][cell[members[0]]] >= far), members)
        return exact_best(*best.pairs(), items, questions, k, decimals)

    items = graph.select(F.pmod("shard", F.lit(parts)).alias("part"), F.col("search_id").alias("item_id"),
                         F.concat(F.array(F.col("shard").cast("float")), "vec").alias("vec"))
    spread = asked.mapInPandas(reaching, "query_id long, vec array<double>").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return blocked_top_k(items, spread, k, ["part"], stored_items=True, score=score)
