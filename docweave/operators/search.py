"""Vector search for whole tables of questions: exact, approximate and scoped.

Scoring is a blocked matrix product.  Items are hashed into shards of bounded
size and questions into blocks of bounded size; each (shard, block) pair is
one cogroup task that scores its questions against its items with NumPy and
keeps only its top k per question.  No question-item pair is ever a row, no
side is collected to the driver, and memory per task is bounded whatever the
table sizes.  The final top k per question merges at most
``shards x k`` candidates.  Scores are computed in single precision first;
what may be among the best is scored again in double precision.

Spherical k-means divides item vectors into the cells of an inverted-file index.
The approximate search has a module of its own, ``neighbours``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.functions.text import is_blank
from docweave.functions.vectors import vector_issue
from docweave.plans.joins import bounded_broadcast
from docweave.session import ship_package

# Upper bounds on what one scoring task holds in memory.
ITEMS_PER_SHARD = 131_072
QUERIES_PER_BLOCK = 32_768
# A search without groups is dealt to at least so many shards and blocks, so that it keeps several cores busy.
LEAST_SHARDS, LEAST_BLOCKS = 2, 8
# At most this many scores in one chunk of the score matrix, for so many queries at once.
SCORE_CHUNK, QUERIES_AT_ONCE = 1 << 20, 256
# Cosines in single precision are less than half of this off.
MARGIN = np.float32(5e-5)
# Groups up to this number have their sizes broadcast, some 100 bytes each; beyond it the join shuffles.
BROADCAST_GROUPS = 1_000_000


# ---------------------------------------------------------------------------
# Inputs
# ---------------------------------------------------------------------------


def latest_questions(questions: DataFrame) -> DataFrame:
    """Per question_id the row with the greatest asked_at (ties: smallest collection_id)."""
    cols = [c for c in questions.columns]
    order = F.struct((-F.unix_micros("asked_at")).alias("t"), F.col("collection_id").alias("c"))
    return (
        questions.groupBy("question_id")
        .agg(F.min_by(F.struct(*cols), order).alias("q"))
        .select("q.*")
    )


def usable_questions(questions: DataFrame) -> DataFrame:
    """Latest row per question whose embedding is a valid vector."""
    return latest_questions(questions).where(vector_issue("embedding").isNull())


# ---------------------------------------------------------------------------
# The blocked scoring kernel
# ---------------------------------------------------------------------------


def unit_rows(vecs: Sequence) -> np.ndarray:
    """The vectors divided by their lengths, made in place, as a shard's matrix is large."""
    m = np.vstack(list(vecs), dtype=np.float64)
    for start in range(0, len(m), 1_024):
        part = m[start : start + 1_024]
        n = np.linalg.norm(part, axis=1, keepdims=True)
        n[n == 0] = 1.0
        part /= n
    return m


def single_units(vecs: np.ndarray) -> np.ndarray:
    """The vectors divided by their lengths, in single precision."""
    return np.concatenate([unit_rows(vecs[n : n + 1_024]).astype(np.float32) for n in range(0, len(vecs), 1_024)])


def surplus_copies(x: np.ndarray, k: int) -> np.ndarray:
    """Marks rows that equal at least ``k`` earlier ones, so that no list of the ``k`` best needs them."""
    weights = np.random.default_rng(0).normal(size=x.shape[1])
    keys = np.concatenate([(x[n : n + 1_024] * weights).sum(axis=1) for n in range(0, len(x), 1_024)])
    _, first, group = np.unique(keys, return_index=True, return_inverse=True)
    late = np.flatnonzero(pd.Series(group).groupby(group).cumcount().to_numpy() >= k)
    marked = np.zeros(len(x), bool)
    for n in range(0, len(late), 1_024):
        part = late[n : n + 1_024]
        marked[part] = (x[part] == x[first[group[part]]]).all(axis=1)
    return marked


class BestItems:
    """The ``k`` best items of each query, compared part by part.

    ``x`` and ``q`` are unit vectors in single precision.  ``floor`` is a score that a query's
    ``k`` best items reach for certain, so what lies below it is dropped at once.
    """

    def __init__(self, x: np.ndarray, q: np.ndarray, k: int):
        self.x, self.q, self.k = x, q, k
        self.floor = np.full(len(q), -2, np.float32)
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
        self.held, self.limit = 0, SCORE_CHUNK
        # Used again for every chunk, since fresh memory costs as much time as the product.
        self.scores, self.high = np.empty(SCORE_CHUNK, np.float32), np.empty(SCORE_CHUNK, bool)

    def compare(self, rows: np.ndarray, places: np.ndarray) -> None:
        """Score the queries ``rows`` against the items ``places``."""
        width = SCORE_CHUNK // QUERIES_AT_ONCE
        for n in range(0, len(places), width):
            part = places[n : n + width]
            x, step = self.x[part], SCORE_CHUNK // len(part)
            for m in range(0, len(rows), step):
                self._add(rows[m : m + step], part, x)

    def _add(self, rows: np.ndarray, places: np.ndarray, x: np.ndarray) -> None:
        scores, high = (held[: len(rows) * len(x)].reshape(len(rows), len(x)) for held in (self.scores, self.high))
        np.matmul(self.q[rows], x.T, out=scores)
        if len(places) >= self.k:
            new = np.flatnonzero(self.floor[rows] == -2)
            if len(new):
                self.floor[rows[new]] = np.partition(scores[new], -self.k, axis=1)[:, -self.k] - MARGIN
        np.greater_equal(scores, self.floor[rows][:, None], out=high)
        row, column = np.divmod(np.flatnonzero(high), len(places))
        self.found.append((rows[row], places[column], scores[row, column]))
        self.held += len(row)
        if self.held > self.limit:
            self._cut()

    def _cut(self) -> None:
        """Raise the floors by what was found and drop what lies below them."""
        rows, places, scores = (np.concatenate(part) for part in zip(*self.found))
        order = np.lexsort((-scores, rows))
        rows, places, scores = rows[order], places[order], scores[order]
        last = np.flatnonzero(np.arange(len(rows)) - np.searchsorted(rows, rows) == self.k - 1)
        self.floor[rows[last]] = np.maximum(self.floor[rows[last]], scores[last] - MARGIN)
        kept = scores >= self.floor[rows]
        self.found = [(rows[kept], places[kept], scores[kept])]
        self.held = len(self.found[0][0])
        self.limit = max(SCORE_CHUNK, 2 * self.held)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Queries and items among which the best are, by query."""
        self._cut()
        return self.found[0][:2]


def exact_best(
    rows: np.ndarray, places: np.ndarray, items: pd.DataFrame, queries: pd.DataFrame, k: int, decimals: int | None
) -> pd.DataFrame:
    """The ``k`` best of the given pairs per query by cosine in double precision, ties by the items' order."""
    asked, vecs, scores = queries["vec"].to_numpy(), items["vec"].to_numpy(), np.empty(len(rows))
    for n in range(0, len(rows), 4_096):
        part = slice(n, n + 4_096)
        near, back = np.unique(rows[part], return_inverse=True)
        scores[part] = np.einsum("ij,ij->i", unit_rows(asked[near])[back], unit_rows(vecs[places[part]]))
    scores = scores if decimals is None else scores.round(decimals)
    order = np.lexsort((places, -scores, rows))
    rows, places, scores = rows[order], places[order], scores[order]
    best = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return pd.DataFrame({"query_id": queries["query_id"].to_numpy()[rows[best]],
                         "item_id": items["item_id"].to_numpy()[places[best]], "score": scores[best]})


def _top_k_scores(items: pd.DataFrame, queries: pd.DataFrame, k: int, decimals: int | None = None) -> pd.DataFrame:
    """Top ``k`` items per query by cosine, ties by smaller item id."""
    if items.empty or queries.empty:
        return pd.DataFrame({"query_id": queries["query_id"][:0], "item_id": items["item_id"][:0], "score": 0.0})
    items = items.sort_values("item_id")
    x, q = single_units(items["vec"].to_numpy()), single_units(queries["vec"].to_numpy())
    places, best = np.flatnonzero(~surplus_copies(x, k)), BestItems(x, q, k)
    for n in range(0, len(q), QUERIES_AT_ONCE):
        best.compare(np.arange(n, min(n + QUERIES_AT_ONCE, len(q))), places)
    return exact_best(*best.pairs(), items, queries, k, decimals)


def blocked_top_k(
    items: DataFrame,
    queries: DataFrame,
    k: int,
    group_cols: Sequence[str] = (),
    items_per_shard: int = ITEMS_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
    decimals: int | None = None,
    stored_items: bool = False,
    score: Callable = _top_k_scores,
) -> DataFrame:
    """Top ``k`` items per query by cosine similarity, within matching groups.

    ``items`` has ``item_id`` (a string or number) and ``vec``; ``queries`` has
    ``query_id`` (long) and ``vec``; both carry ``group_cols`` (a query is
    scored only against items of its own group values, and may appear in
    several groups).  Returns ``query_id, rank, item_id, score`` with ranks
    1..k by score descending, ties by smaller item id.  With ``decimals``
    scores are rounded before they are ranked.  ``stored_items`` says that
    ``items`` is a plain read of a stored table, which needs no copy.
    Another ``score`` may compare other kinds of ``vec``; it gets one shard and
    one block, ``k`` and ``decimals``, and returns each query's best items.
    """
    ship_package(items.sparkSession)
    # Both inputs are read once for the per-group counts and once for scoring;
    # checkpointing computes them once and cuts their lineage.
    if not stored_items:
        items = items.checkpoint(eager=True)
    queries = queries.checkpoint(eager=True)
    spark, kind = items.sparkSession, items.schema["item_id"].dataType.simpleString()
    group_cols = list(group_cols)
    keyed = bool(group_cols)
    if not keyed:
        items = items.withColumn("_g", F.lit(0))
        queries = queries.withColumn("_g", F.lit(0))
        group_cols = ["_g"]
    n_items = items.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_ni"))
    n_queries = queries.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_nq"))
    plan = n_items.join(n_queries, group_cols).select(
        *group_cols,
        F.greatest(F.lit(1), F.ceil(F.col("_ni") / F.lit(items_per_shard))).cast("int").alias("_p"),
        F.greatest(F.lit(1), F.ceil(F.col("_nq") / F.lit(queries_per_block))).cast("int").alias("_b"),
    )
    if keyed:
        # One row per cell or volume that holds both items and queries.
        sizes = bounded_broadcast(plan, BROADCAST_GROUPS)
        items = items.join(sizes, group_cols)
        queries = queries.join(sizes, group_cols)
    else:
        one = plan.first()
        if one is None:
            return spark.createDataFrame([], f"query_id long, rank int, item_id {kind}, score double")
        parts = {"_p": max(one["_p"], LEAST_SHARDS), "_b": max(one["_b"], LEAST_BLOCKS)}
        items, queries = (df.withColumns({c: F.lit(n) for c, n in parts.items()}) for df in (items, queries))
    keys = group_cols + ["_shard", "_block"]
    sharded = (
        items.withColumn("_shard", F.pmod(F.xxhash64("item_id"), F.col("_p")).cast("int"))
        .withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_b") - 1)))
        .select(*keys, "item_id", "vec")
    )
    blocked = (
        queries.withColumn("_block", F.pmod(F.xxhash64("query_id"), F.col("_b")).cast("int"))
        .withColumn("_shard", F.explode(F.sequence(F.lit(0), F.col("_p") - 1)))
        .select(*keys, "query_id", "vec")
    )

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return score(left, right, k, decimals)

    candidates = sharded.groupBy(*keys).cogroup(blocked.groupBy(*keys)).applyInPandas(
        compare, f"query_id long, item_id {kind}, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("item_id"))
    # One shuffle serves both the removal of repeats and the ranking.
    return (
        candidates.repartition("query_id").dropDuplicates(["query_id", "item_id"])
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "item_id", "score")
    )


def numbered(items: DataFrame) -> DataFrame:
    """``items`` with ``place``, a short number that grows with the key ``search_id``.

    Long lists of results take much less room under numbers than under keys.
    """
    return items.orderBy("search_id").withColumn("place", F.monotonically_increasing_id()).checkpoint()


# ---------------------------------------------------------------------------
# Exact search
# ---------------------------------------------------------------------------


def vector_search(questions: DataFrame, items: DataFrame, k: int = 10, stored_items: bool = False) -> DataFrame:
    """Exact top ``k`` items per usable question by cosine similarity.

    ``questions`` has ``question_id, embedding``; ``items`` has
    ``search_id, embedding`` (one valid vector per key); ``stored_items`` is
    as for :func:`blocked_top_k`.
    """
    res = blocked_top_k(
        items.select(F.col("search_id").alias("item_id"), F.col("embedding").alias("vec")),
        questions.select(F.col("question_id").alias("query_id"), F.col("embedding").alias("vec")),
        k,
        stored_items=stored_items,
    )
    return res.select(
        F.col("query_id").alias("question_id"), F.col("rank").cast("int"), F.col("item_id").alias("search_id"), "score"
    )


# ---------------------------------------------------------------------------
# Spherical k-means
# ---------------------------------------------------------------------------


def _assign(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    # argmax keeps the first maximum, so ties go to the lower cell.
    return np.argmax(x @ centroids.T, axis=1)


def spherical_kmeans(
    unit_items: DataFrame, init: np.ndarray, max_rounds: int = 25
) -> tuple[np.ndarray, np.ndarray, int]:
    """Spherical k-means over ``unit_items.vec`` from the given initial centroids.

    Each round assigns every vector to its most similar centroid and replaces
    each centroid by the unit mean of its members; an empty cell keeps its
    centroid.  Stops when no assignment changes or after ``max_rounds``.  Each
    round is one pass over the items that returns only ``K x (d + 2)`` partial
    sums to the driver; the centroids sent out are bounded by ``K``.
    Returns ``(centroids, n_members, rounds)``.
    """
    spark = unit_items.sparkSession
    ship_package(spark)
    k, d = init.shape
    current, previous = init.astype(np.float64), None
    counts = np.zeros(k, dtype=np.int64)
    rounds = 0
    data = unit_items.select("vec")
    for rounds in range(1, max_rounds + 1):
        shared = spark.sparkContext.broadcast((current, previous))

        def partial_sums(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            cur, prev = shared.value
            kk, dd = cur.shape
            sums = np.zeros((kk, dd + 2))
            for batch in batches:
                if batch.empty:
                    continue
                x = np.vstack([np.asarray(v, dtype=np.float64) for v in batch["vec"]])
                a = _assign(x, cur)
                np.add.at(sums[:, :dd], a, x)
                sums[:, dd] += np.bincount(a, minlength=kk)
                if prev is not None:
                    moved = a != _assign(x, prev)
                    sums[:, dd + 1] += np.bincount(a[moved], minlength=kk)
            yield pd.DataFrame({"cell": np.arange(kk, dtype=np.int32), "acc": list(sums)})

        totals = (
            data.mapInPandas(partial_sums, "cell int, acc array<double>")
            .select("cell", F.posexplode("acc").alias("pos", "value"))
            .groupBy("cell", "pos")
            .agg(F.sum("value").alias("value"))
            .collect()
        )
        shared.unpersist()
        acc = np.zeros((k, d + 2))
        for row in totals:
            acc[row["cell"], row["pos"]] = row["value"]
        counts = acc[:, d].astype(np.int64)
        moved = int(acc[:, d + 1].sum())
        updated = current.copy()
        for c in range(k):
            if counts[c] > 0:
                norm = np.linalg.norm(acc[c, :d])
                if norm > 0:
                    updated[c] = acc[c, :d] / norm
        previous, current = current, updated
        if rounds > 1 and moved == 0:
            break
    return current, counts, rounds


def _unit_items(items: DataFrame) -> DataFrame:
    from docweave.functions.vectors import unit_vector

    return items.select("search_id", unit_vector("embedding").alias("vec"))


# Vectors per partition of the k-means input: each round is one NumPy pass per
# partition, so partitions are sized by rows, not by how the input arrived.
VECTORS_PER_PARTITION = 50_000


def _training_input(items: DataFrame) -> tuple[DataFrame, int]:
    """Unit vectors sized into partitions and kept for the training rounds, with their count."""
    unit = _unit_items(items)
    n = unit.count()
    parts = max(1, math.ceil(n / VECTORS_PER_PARTITION))
    kept = unit.repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept, n


def ivf_centroids(items: DataFrame, k: int = 40, max_rounds: int = 25) -> DataFrame:
    """Cells of a partitioned vector index, trained by spherical k-means.

    The initial centroids are the unit vectors of the ``k`` smallest
    ``search_id`` values (fewer when there are fewer vectors); cell ``c`` is the
    c-th of them.  Returns ``cell, n_members, centroid``.
    """
    spark = items.sparkSession
    unit, _ = _training_input(items)
    seeds = unit.orderBy("search_id").limit(k).collect()
    if not seeds:
        unit.unpersist()
        return spark.createDataFrame([], "cell int, n_members long, centroid array<double>")
    init = np.vstack([np.asarray(r["vec"], dtype=np.float64) for r in seeds])
    centroids, counts, _ = spherical_kmeans(unit, init, max_rounds)
    unit.unpersist()
    rows = [(c, int(counts[c]), [float(v) for v in centroids[c]]) for c in range(len(centroids))]
    return spark.createDataFrame(rows, "cell int, n_members long, centroid array<double>")


def recall_at_k(approx: DataFrame, exact: DataFrame) -> DataFrame:
    """Mean over questions of the share of the exact result found by the approximate one."""
    e = exact.select("question_id", "search_id").withColumn("_e", F.lit(1))
    a = approx.select("question_id", "search_id").withColumn("_a", F.lit(1))
    per_q = (
        e.join(a, ["question_id", "search_id"], "left")
        .groupBy("question_id")
        .agg((F.count("_a") / F.count("_e")).alias("recall"))
    )
    return per_q.agg(F.avg("recall").alias("recall"), F.count(F.lit(1)).alias("n_questions"))


def recall_report(questions: DataFrame, approx: DataFrame, exact: DataFrame) -> DataFrame:
    """One row: usable questions, exact answers, how many of them the approximate search found, and their share."""
    asked = questions.select(F.lit(1).alias("asked"), F.lit(None).alias("expected"), F.lit(None).alias("found"))
    pairs = exact.select("question_id", "search_id", F.lit(1).alias("expected")).join(
        approx.select("question_id", "search_id", F.lit(1).alias("found")), ["question_id", "search_id"], "left"
    )
    counts = asked.unionByName(pairs.select("expected", "found"), allowMissingColumns=True).agg(
        F.count("asked").alias("n_questions"), F.count("expected").alias("n_expected"), F.count("found").alias("n_found")
    )
    return counts.withColumn("recall", F.try_divide("n_found", "n_expected"))


# ---------------------------------------------------------------------------
# Scoped search, coverage and triage
# ---------------------------------------------------------------------------

VOLUME_PREFIX = r"^(dbfs:/Volumes/[^/]+/[^/]+/[^/]+/)"


def collection_scope(assistants: DataFrame) -> DataFrame:
    """``collection_id, scope``: the path prefix of each collection's volume (NULL if a part is)."""
    scope = F.concat(
        F.lit("dbfs:/Volumes/"), F.col("catalog_name"), F.lit("/"), F.col("schema_name"), F.lit("/"),
        F.col("volume_name"), F.lit("/"),
    )
    return assistants.select("collection_id", scope.alias("scope"))


def item_scope(path_col: str = "path"):
    return F.when(F.col(path_col).rlike(VOLUME_PREFIX), F.regexp_extract(F.col(path_col), VOLUME_PREFIX, 1))


def searchable_index(index: DataFrame, vectors: DataFrame) -> DataFrame:
    """Index rows with a current vector: ``search_id, path, text, embedding, scope``."""
    return index.join(vectors.select("search_id", "embedding"), "search_id").withColumn("scope", item_scope())


def scoped_search(
    questions: DataFrame, assistants: DataFrame, index: DataFrame, vectors: DataFrame, k: int = 10
) -> DataFrame:
    """Top ``k`` index items per question among the files of its own collection.

    Items and questions are grouped by volume prefix, so collections sharing a
    volume share one group and the scoring stays blocked per group.
    """
    qs = usable_questions(questions).join(collection_scope(assistants), "collection_id").where(
        F.col("scope").isNotNull()
    )
    candidates = searchable_index(index, vectors).where(F.col("scope").isNotNull())
    res = blocked_top_k(
        candidates.select(F.col("search_id").alias("item_id"), F.col("embedding").alias("vec"), "scope"),
        qs.select(F.col("question_id").alias("query_id"), F.col("embedding").alias("vec"), "scope"),
        k,
        ["scope"],
    )
    return res.join(
        candidates.select(F.col("search_id").alias("item_id"), "path", "text"), "item_id"
    ).join(qs.select(F.col("question_id").alias("query_id"), "collection_id"), "query_id").select(
        F.col("query_id").alias("question_id"),
        "collection_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("item_id").alias("search_id"),
        "path",
        "text",
        "score",
    )


def question_context(scoped: DataFrame) -> DataFrame:
    """Per question: its ranked passages' sources and texts joined into one context.

    At most ``k`` rows per question are gathered, so the per-question list is
    bounded by the search depth.
    """
    ordered = F.array_sort(F.collect_list(F.struct("rank", "path", "text")))
    return (
        scoped.groupBy("question_id", "collection_id")
        .agg(ordered.alias("hits"))
        .select(
            "question_id",
            "collection_id",
            F.size("hits").cast("int").alias("n_passages"),
            F.transform("hits", lambda h: h["path"]).alias("sources"),
            F.array_join(F.transform("hits", lambda h: h["text"]), "\n\n").alias("context"),
        )
    )


def file_demand(scoped: DataFrame, questions: DataFrame, index: DataFrame) -> DataFrame:
    """Per indexed file, how many questions it helps to answer, and when the last of them was asked.

    ``scoped`` are the results of a scoped search.  ``n_first`` counts the questions whose
    best result lies in the file.  Files that no question found have counts of 0.
    """
    asked = latest_questions(questions).select("question_id", "asked_at")
    per_question = scoped.groupBy("path", "question_id").agg(F.min("rank").alias("best")).join(asked, "question_id")
    found = per_question.groupBy("path").agg(
        F.count("*").alias("n_questions"), F.count_if(F.col("best") == 1).alias("n_first"), F.max("asked_at").alias("last_asked_at")
    )
    counts = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_questions", "n_first")}
    return index.select("path").distinct().join(found, "path", "left").withColumns(counts)


def collection_coverage(assistants: DataFrame, index: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per wanted collection: index items and files in its volume, and how many are searchable."""
    has_vec = vectors.select("search_id", F.lit(True).alias("_v"))
    per_scope = (
        index.join(has_vec, "search_id", "left")
        .withColumn("scope", item_scope())
        .where(F.col("scope").isNotNull())
        .groupBy("scope")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.count_distinct("path").alias("n_paths"),
            F.count("_v").alias("n_searchable"),
        )
    )
    return (
        collection_scope(assistants)
        .join(per_scope, "scope", "left")
        .select(
            "collection_id",
            F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
            F.coalesce("n_paths", F.lit(0)).cast("long").alias("n_paths"),
            F.coalesce("n_searchable", F.lit(0)).cast("long").alias("n_searchable"),
        )
    )


def question_triage(questions: DataFrame, assistants: DataFrame, coverage: DataFrame) -> DataFrame:
    """Questions that cannot be answered well, with the first reason that applies."""
    latest = latest_questions(questions)
    known = assistants.select("collection_id", F.lit(True).alias("_known"))
    cov = coverage.select("collection_id", "n_searchable")
    joined = latest.join(known, "collection_id", "left").join(cov, "collection_id", "left")
    reason = (
        F.when(is_blank(F.col("text")), F.lit("no_text"))
        .when(vector_issue("embedding").isNotNull(), F.lit("no_vector"))
        .when(F.col("_known").isNull(), F.lit("unknown_collection"))
        .when(F.coalesce(F.col("n_searchable"), F.lit(0)) == 0, F.lit("empty_collection"))
    )
    return joined.select("question_id", "collection_id", reason.alias("reason")).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL (views: questions, item_vectors, assistants,
# gold_changes), used to check the jobs.
# ---------------------------------------------------------------------------


def _valid_sql(col: str) -> str:
    return (
        f"({col} IS NOT NULL AND len({col}) = 64 "
        f"AND NOT list_bool_or(list_transform({col}, lambda x: x IS NULL OR isnan(x) OR isinf(x))) "
        f"AND list_bool_or(list_transform({col}, lambda x: x <> 0)))"
    )


def _cosine_sql(a: str, b: str) -> str:
    da, db = f"CAST({a} AS DOUBLE[])", f"CAST({b} AS DOUBLE[])"
    return (
        f"list_sum(list_transform(list_zip({da}, {db}), lambda p: p[1] * p[2])) / "
        f"(sqrt(list_sum(list_transform({da}, lambda x: x * x))) * sqrt(list_sum(list_transform({db}, lambda x: x * x))))"
    )


LATEST_QUESTIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY asked_at DESC, collection_id ASC) AS rn FROM questions
) WHERE rn = 1
"""

USABLE_QUESTIONS_SQL = f"SELECT * FROM ({LATEST_QUESTIONS_SQL}) WHERE {_valid_sql('embedding')}"

MODEL_VECTORS_SQL = f"""
SELECT search_id, embedding, embedded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY embedded_at DESC, embedding ASC) AS rn
  FROM item_vectors WHERE model = 'text-embed-small-v2' AND {_valid_sql('embedding')}
) WHERE rn = 1
"""

VECTOR_SEARCH_SQL = f"""
WITH q AS ({USABLE_QUESTIONS_SQL}), i AS ({MODEL_VECTORS_SQL}),
s AS (SELECT q.question_id, i.search_id, {_cosine_sql('q.embedding', 'i.embedding')} AS score FROM q CROSS JOIN i),
r AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, search_id) AS rank FROM s)
SELECT question_id, CAST(rank AS INTEGER) AS rank, search_id, score FROM r WHERE rank <= 10
"""

_SCOPE_SQL = "'dbfs:/Volumes/' || catalog_name || '/' || schema_name || '/' || volume_name || '/'"


def scoped_search_sql(index_sql: str, k: int = 10) -> str:
    return f"""
WITH q AS (SELECT u.question_id, u.collection_id, u.embedding, {_SCOPE_SQL} AS scope
           FROM ({USABLE_QUESTIONS_SQL}) u JOIN assistants a ON u.collection_id = a.collection_id),
c AS (SELECT x.search_id, x.path, x.text, v.embedding FROM ({index_sql}) x JOIN ({MODEL_VECTORS_SQL}) v
      ON x.search_id = v.search_id),
s AS (SELECT q.question_id, q.collection_id, c.search_id, c.path, c.text,
             {_cosine_sql('q.embedding', 'c.embedding')} AS score
      FROM q JOIN c ON q.scope IS NOT NULL AND starts_with(c.path, q.scope)),
r AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, search_id) AS rank FROM s)
SELECT question_id, collection_id, CAST(rank AS INTEGER) AS rank, search_id, path, text, score FROM r WHERE rank <= {k}
"""


def scoped_search_only_sql(index_sql: str, k: int = 10) -> str:
    """:func:`scoped_search_sql` with the columns of the scoped search job."""
    return f"SELECT question_id, rank, search_id, path, score FROM ({scoped_search_sql(index_sql, k)})"


def file_demand_sql(index_sql: str) -> str:
    return f"""
WITH r AS ({scoped_search_sql(index_sql)}),
p AS (SELECT path, question_id, min(rank) AS best FROM r GROUP BY path, question_id),
d AS (SELECT p.path, count(*) AS n_questions, count(*) FILTER (WHERE best = 1) AS n_first, max(q.asked_at) AS last_asked_at
      FROM p JOIN ({LATEST_QUESTIONS_SQL}) q ON p.question_id = q.question_id GROUP BY p.path)
SELECT i.path, coalesce(d.n_questions, 0) AS n_questions, coalesce(d.n_first, 0) AS n_first, d.last_asked_at
FROM (SELECT DISTINCT path FROM ({index_sql})) i LEFT JOIN d ON i.path = d.path
"""


def question_context_sql(index_sql: str) -> str:
    return f"""
SELECT question_id, collection_id, CAST(count(*) AS INTEGER) AS n_passages,
       list(path ORDER BY rank) AS sources, string_agg(text, chr(10) || chr(10) ORDER BY rank) AS context
FROM ({scoped_search_sql(index_sql, 5)}) GROUP BY question_id, collection_id
"""


def collection_coverage_sql(index_sql: str) -> str:
    return f"""
WITH x AS (SELECT i.search_id, i.path, v.search_id IS NOT NULL AS searchable
           FROM ({index_sql}) i LEFT JOIN ({MODEL_VECTORS_SQL}) v ON i.search_id = v.search_id),
a AS (SELECT collection_id, {_SCOPE_SQL} AS scope FROM assistants)
SELECT a.collection_id,
       count(x.search_id) AS n_items, count(DISTINCT x.path) AS n_paths,
       count(x.search_id) FILTER (WHERE x.searchable) AS n_searchable
FROM a LEFT JOIN x ON a.scope IS NOT NULL AND starts_with(x.path, a.scope)
GROUP BY a.collection_id
"""


def question_triage_sql(index_sql: str) -> str:
    from docweave.operators.items import _WS_SQL_CHARS

    return f"""
WITH q AS ({LATEST_QUESTIONS_SQL}), cov AS ({collection_coverage_sql(index_sql)})
SELECT q.question_id, q.collection_id,
  CASE WHEN q.text IS NULL OR trim(q.text, {_WS_SQL_CHARS}) = '' THEN 'no_text'
       WHEN NOT coalesce({_valid_sql('q.embedding')}, false) THEN 'no_vector'
       WHEN q.collection_id NOT IN (SELECT collection_id FROM assistants) THEN 'unknown_collection'
       WHEN coalesce(cov.n_searchable, 0) = 0 THEN 'empty_collection' END AS reason
FROM q LEFT JOIN cov ON q.collection_id = cov.collection_id
WHERE reason IS NOT NULL
"""
