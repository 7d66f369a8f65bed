"""Hard negatives by exact search in a multiway hyperplane tree of all vectors.

Every split of the tree has several points; a vector belongs below its nearest one.
For each pair of siblings the split stores the least and greatest distance from one's
point to the vectors below the other.  A search looks for inner products inside a
window.  With one more component that gives all vectors the same length, such a window
is a ring around the question, and siblings whose distances miss the ring are left out.
What remains is compared exactly, leaf by leaf.  Leaves are packed into blocks, so that
a question travels once per block and not once per leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.session import ship_package

#: The split points are drawn from about this many vectors; all vectors are placed below them.
SAMPLE = 20_000
FANOUT, LEAF_ROWS, LEAST_SAMPLED = 16, 1_000, 8
#: One task compares at most about so many vectors with so many questions.
BLOCK, LEAST_BLOCK = 16_384, 2_048
#: So many questions look for their leaves at once, and at most so many scores are held at once.
SEARCHED, SCORES = 512, 1 << 22
#: Components are scaled by this and rounded down, so that scores are whole numbers.
SCALE = 256
#: Inner products are exact in double precision up to here.
MOST = 1 << 53


@dataclass
class Split:
    """``points[j]`` leads to ``children[j]``: another split, or leaf ``n`` written as ``-1 - n``.

    ``low[i, j]`` and ``high[i, j]`` bound the distances from point i to what lies below child j.
    """

    points: np.ndarray
    children: list[int]
    low: np.ndarray | None = None
    high: np.ndarray | None = None


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    squared = np.square(x).sum(axis=1)[:, None] + np.square(points).sum(axis=1) - 2 * x @ points.T
    return np.sqrt(np.maximum(squared, 0))


def grow(sample: np.ndarray, leaf: int, seed: int = 11) -> list[Split]:
    """A tree whose leaves hold at most ``leaf`` sampled vectors, unless these are all equal."""
    rng, tree, leaves = np.random.default_rng(seed), [], [0]

    def split(rows: np.ndarray) -> int:
        few = rows[rng.choice(len(rows), min(3 * FANOUT, len(rows)), replace=False)]
        points, gap = few[:1], distances(few, few[:1])[:, 0]
        while len(points) < FANOUT and gap.max() > 1e-3:
            points = np.r_[points, few[gap.argmax()][None]]
            gap = np.minimum(gap, distances(few, points[-1:])[:, 0])
        place, own = len(tree), Split(points, [])
        tree.append(own)
        nearest = distances(rows, points).argmin(axis=1)
        for j in range(len(points)):
            below = rows[nearest == j]
            if len(points) > 1 and len(below) > leaf and (below != below[0]).any():
                own.children.append(split(below))
            else:
                own.children.append(-1 - leaves[0])
                leaves[0] += 1
        return place

    split(sample)
    return tree


def descend(tree: list[Split], x: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For every split that some rows of ``x`` pass: its place, those rows, their distances and the child each takes."""
    waiting = [(0, np.arange(len(x)))]
    while waiting:
        place, rows = waiting.pop()
        away = distances(x[rows], tree[place].points)
        nearest = away.argmin(axis=1)
        yield place, rows, away, nearest
        for j, child in enumerate(tree[place].children):
            if child >= 0 and (nearest == j).any():
                waiting.append((child, rows[nearest == j]))


def leaves_in_ring(tree: list[Split], x: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``x`` and leaves that may hold a vector at a distance from ``inner`` to ``outer`` of them."""
    found, waiting = [], [(0, np.arange(len(x)))]
    while waiting:
        place, rows = waiting.pop()
        split = tree[place]
        away = distances(x[rows], split.points)[:, :, None]
        near, far = inner[rows][:, None, None], outer[rows][:, None, None]
        meets = (away + far >= split.low) & (np.maximum(away - far, near - away) <= split.high) & (split.low <= split.high)
        meets = meets.all(axis=1)
        for j, child in enumerate(split.children):
            left = rows[meets[:, j]]
            if len(left) and child >= 0:
                waiting.append((child, left))
            elif len(left):
                found.append((left, np.full(len(left), -1 - child)))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 2


def pack_leaves(sizes: list[int], most: int) -> tuple[np.ndarray, np.ndarray]:
    """The first block of each leaf and over how many it is dealt, for blocks of about ``most`` vectors.

    Small leaves share a block with the next ones; a leaf above ``most`` has blocks of its own.
    """
    first, parts, block, held = np.zeros(len(sizes), np.int64), np.ones(len(sizes), np.int64), 0, 0
    for leaf, size in enumerate(sizes):
        if held and held + size > most:
            block, held = block + 1, 0
        first[leaf], parts[leaf] = block, max(1, -(-size // most))
        block, held = block + parts[leaf] - 1, held + size
    return first, parts


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors as whole numbers, with their squared length."""
    for batch in batches:
        packed, squared = [], []
        for value in batch["vector"]:
            x = np.floor(SCALE * np.array(value.as_py() or [np.nan], np.float64))
            with np.errstate(over="ignore"):
                length = float(np.square(x).sum())
            packed.append(x.astype(np.int32).tobytes() if length < MOST else None)
            squared.append(int(length) if length < MOST else None)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["label"], pa.array(packed, pa.binary()), pa.array(squared, pa.int64())],
            names=["id", "label", "packed", "squared"],
        ).filter(pc.is_valid(pa.array(squared, pa.int64())))


def _matrix(packed: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Rows of ``size`` components; shorter vectors end in zeros."""
    out = np.zeros((len(packed), size))
    for row, value in zip(out, packed.to_pylist(), strict=True):
        x = np.frombuffer(value, np.int32)
        row[: len(x)] = x
    return out


def _levelled(packed: pa.Array, size: int, longest: int) -> np.ndarray:
    """The vectors with a last component that gives each the squared length ``longest``."""
    x = _matrix(packed, size)
    return np.c_[x, np.sqrt(np.maximum(longest - np.square(x).sum(axis=1), 0))]


class Tree:
    """All usable vectors of a table below the leaves of one tree, ready for searches by score."""

    def __init__(self, vectors: DataFrame, id_col: str, vector_col: str, label_col: str, leaf_rows: int = LEAF_ROWS,
                 sample: int = SAMPLE) -> None:
        spark = vectors.sparkSession
        ship_package(spark)
        self.kind = vectors.schema[id_col].dataType.simpleString()
        self.label = vectors.schema[label_col].dataType.simpleString()
        usable = (
            vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
            .where("id is not null and label is not null and vector is not null")
            .mapInArrow(_whole, f"id {self.kind}, label {self.label}, packed binary, squared long").checkpoint()
        )
        n, longest, size = usable.agg(F.count("*"), F.max("squared"), F.max(F.length("packed") / 4)).first()
        self.size, self.longest = int(size or 0), longest or 0
        drawn = usable.where(F.xxhash64("id") / 2.0**64 + 0.5 < sample / max(n, 1)).select("packed").toArrow()["packed"]
        few = _levelled(drawn, self.size, self.longest) if len(drawn) else np.zeros((1, self.size + 1))
        splits = grow(few, max(LEAST_SAMPLED, leaf_rows * len(few) // max(n, 1)))
        self.spark, self.splits = spark, splits
        size, longest, known = self.size, self.longest, spark.sparkContext.broadcast(splits)

        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf = np.zeros(batch.num_rows, np.int32)
                for place, rows, _, nearest in descend(known.value, _levelled(batch["packed"], size, longest)):
                    leaf[rows] = -1 - np.array(known.value[place].children)[nearest]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=[*batch.schema.names, "leaf"])

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for place, _, away, nearest in descend(known.value, _levelled(batch["packed"], size, longest)):
                    for j in np.unique(nearest):
                        below = away[nearest == j]
                        yield pa.RecordBatch.from_pydict({
                            "place": np.full(away.shape[1], place), "i": np.arange(away.shape[1]), "j": np.full(away.shape[1], j),
                            "low": below.min(axis=0), "high": below.max(axis=0),
                        })

        self.rows = usable.mapInArrow(
            placed, f"id {self.kind}, label {self.label}, packed binary, squared long, leaf int").checkpoint()
        # One row per pair of siblings of the tree.
        found = self.rows.select("packed").mapInArrow(ranges, "place long, i long, j long, low double, high double")
        found = found.groupBy("place", "i", "j").agg(F.min("low").alias("low"), F.max("high").alias("high")).toArrow()
        for split in splits:
            split.low = np.full((len(split.points),) * 2, np.inf)
            split.high = -split.low
        for r in found.to_pylist():
            splits[r["place"]].low[r["i"], r["j"]], splits[r["place"]].high[r["i"], r["j"]] = r["low"], r["high"]
        # One row per leaf, as many as the sample has vectors at most.
        sizes = [0] * (1 - min(child for split in splits for child in split.children))
        for r in self.rows.groupBy("leaf").count().toArrow().to_pylist():
            sizes[r["leaf"]] = r["count"]
        self.first, self.parts = pack_leaves(sizes, min(BLOCK, max(LEAST_BLOCK, n // 64)))

    def best(self, asked: DataFrame, windows: DataFrame, same_label: bool, k: int) -> DataFrame:
        """For each of ``windows(id, slot, least, most)`` the ``k`` rows with the highest scores in it.

        ``asked`` are rows of the tree, one per id.  Other ids of the same label count, or those of
        other labels.  Returns ``(id, slot, item, score)``; ties go to the smaller item id.
        """
        # The leaf of the question itself comes first: what it gives narrows the windows for all others.
        near = self._visit(asked, windows, same_label, k, at_home=True)
        bounds = near.groupBy("id", "slot").agg(F.when(F.count("*") == k, F.min("score")).alias("bound"))
        windows = windows.join(bounds.withColumnRenamed("slot", "_slot").withColumnRenamed("id", "_id"),
                               (F.col("id") == F.col("_id")) & F.col("slot").eqNullSafe(F.col("_slot")), "left")
        windows = windows.select("id", "slot", F.greatest("least", "bound").alias("least"), "most")
        far = self._visit(asked, windows, same_label, k, at_home=False)
        return _top(near.unionByName(far), k).checkpoint()

    def _visit(self, asked: DataFrame, windows: DataFrame, same_label: bool, k: int, at_home: bool) -> DataFrame:
        visits = self.visits(asked, windows, at_home).checkpoint()
        # One row per block.
        sets = F.broadcast(visits.groupBy("block").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("sets")))
        places = zip(range(len(self.first)), self.first.tolist(), self.parts.tolist())
        places = F.broadcast(self.spark.createDataFrame(list(places), "leaf int, first int, parts int"))
        draw = F.xxhash64("id")
        items = self.rows.join(places, "leaf").withColumn("block", (F.col("first") + F.pmod(draw, "parts")).cast("int"))
        items = items.join(sets, "block").select(
            "block", F.explode(F.sequence(F.lit(0), F.col("sets") - 1)).alias("set"), "leaf", "id", "label", "packed")
        visits = visits.join(sets, "block").withColumn("set", F.pmod(draw, "sets").cast("int")).drop("sets")
        items = items.toDF(*items.columns)  # Both sides come from the same rows; new columns tell them apart.
        found = items.groupBy("block", "set").cogroup(visits.groupBy("block", "set")).applyInArrow(
            _compare(self.size, same_label, k), f"id {self.kind}, slot {self.kind}, item {self.kind}, score long")
        return _top(found, k).checkpoint()

    def visits(self, asked: DataFrame, windows: DataFrame, at_home: bool) -> DataFrame:
        """Each question once per block that has leaves for it, with these ``leaves``.

        They are its own leaf, or all others in which the ring of its windows may hold vectors.
        """
        listed = windows.groupBy("id").agg(F.collect_list(F.struct("slot", "least", "most")).alias("windows"))
        form = f"id {self.kind}, label {self.label}, packed binary, windows array<struct<slot:{self.kind},least:long,most:long>>"
        size, longest, known = self.size, self.longest, self.spark.sparkContext.broadcast((self.splits, self.first, self.parts))
        slack, searched, most = 1e-6 * np.sqrt(longest) + 1e-9, SEARCHED, BLOCK

        def in_ring(batch: pa.RecordBatch, splits: list[Split]) -> tuple[np.ndarray, np.ndarray]:
            x = np.c_[_matrix(batch["packed"], size), np.zeros(batch.num_rows)]
            reach = longest + np.square(x).sum(axis=1)
            windows = batch["windows"].to_pylist()
            lowest = np.array([min(w["least"] for w in each) for each in windows], float)
            highest = np.array([max(w["most"] for w in each) for each in windows], float)
            inner, outer = (np.sqrt(np.maximum(reach - 2 * s, 0)) for s in (highest, lowest))
            row, leaf = leaves_in_ring(splits, x, inner - slack, outer + slack)
            away = leaf != batch["leaf"].to_numpy()[row]
            return row[away], leaf[away]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            splits, first, parts = known.value
            for whole in batches:
                for start in range(0, whole.num_rows, searched):
                    batch = whole.slice(start, searched)
                    row, leaf = (np.arange(batch.num_rows), batch["leaf"].to_numpy()) if at_home else in_ring(batch, splits)
                    times = parts[leaf]
                    part = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    row, leaf = np.repeat(row, times), np.repeat(leaf, times)
                    block = first[leaf] + part
                    order = np.lexsort((leaf, block, row))
                    row, leaf, block = row[order], leaf[order], block[order]
                    new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (block[1:] != block[:-1])][: len(row)])
                    ends = np.r_[new, len(row)]
                    for at in range(0, len(new), most):
                        here = new[at : at + most]
                        bounds = ends[at : at + len(here) + 1]
                        leaves = pa.ListArray.from_arrays(
                            pa.array(bounds - bounds[0], pa.int32()), pa.array(leaf[bounds[0] : bounds[-1]], pa.int32()))
                        asked = batch.take(pa.array(row[here]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(block[here], pa.int32()), leaves, *(asked[c] for c in ("id", "label", "packed", "windows"))],
                            names=["block", "leaves", "id", "label", "packed", "windows"])

        tasks = -(-asked.count() // SEARCHED) or 1
        return asked.join(listed, "id").select("leaf", "id", "label", "packed", "windows").repartition(tasks).mapInArrow(
            run, f"block int, leaves array<int>, {form}")


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("id", "slot").orderBy(F.desc("score"), "item")
    return found.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k).drop("_place")


def _compare(size: int, same_label: bool, k: int):
    """Score the questions of one block with its vectors; at most ``k`` rows per window leave it."""

    def run(items: pa.Table, asked: pa.Table) -> pa.Table:
        kind = items["id"].type
        out = {"id": [], "slot": [], "item": [], "score": []}
        if len(items) and len(asked):
            items = items.take(pc.sort_indices(items["leaf"]))
            ids, labels = (items[c].to_numpy() for c in ("id", "label"))
            place = np.argsort(pc.sort_indices(items["id"]).to_numpy())
            leaves, starts = np.unique(items["leaf"].to_numpy(), return_index=True)
            x, ends = _matrix(items["packed"], size), np.r_[starts[1:], len(items)]
            step = max(1, SCORES // len(items))
            for first in range(0, len(asked), step):
                _search(asked.slice(first, step), ids, place, labels, x, list(zip(leaves, starts, ends)), out)
        return pa.table({name: pa.array(values, pa.int64() if name == "score" else kind) for name, values in out.items()})

    def _search(asked: pa.Table, ids: np.ndarray, place: np.ndarray, labels: np.ndarray, x: np.ndarray, leaves: list[tuple],
                out: dict) -> None:
        questions, listed = _matrix(asked["packed"], size), asked["leaves"].combine_chunks()
        asker = np.repeat(np.arange(len(asked)), pc.list_value_length(listed).to_numpy())
        wanted = listed.flatten().to_numpy()
        scores = np.full((len(asked), len(x)), -np.inf)
        for leaf, start, end in leaves:
            rows = asker[wanted == leaf]
            scores[rows, start:end] = questions[rows] @ x[start:end].T
        for row, own, label, windows in zip(scores, *(asked[c].to_pylist() for c in ("id", "label", "windows")), strict=True):
            least, most = min(w["least"] for w in windows), max(w["most"] for w in windows)
            near = np.flatnonzero((row >= least) & (row <= most) & ((labels == label) == same_label) & (ids != own))
            found = row[near]
            for window in windows:
                inside = (found >= window["least"]) & (found <= window["most"])
                at, score = near[inside], found[inside]
                if len(at) > k:
                    best = score >= np.partition(score, -k)[-k]
                    at, score = at[best], score[best]
                order = np.lexsort((place[at], -score))[:k]
                out["id"] += [own] * len(order)
                out["slot"] += [window["slot"]] * len(order)
                out["item"] += ids[at[order]].tolist()
                out["score"] += score[order].astype(np.int64).tolist()

    return run


def mine_hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 5, least_percent: int = 80,
                        leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score nearly as high.

    Components are multiplied by 256 and rounded down; a row's score is its inner product
    with the anchor.  ``anchors`` is a condition on the columns of ``vectors``.  An anchor's
    positives are its ``positives`` highest-scoring other rows of the same label.  For each,
    the result has the ``negatives`` highest-scoring rows of other labels whose score is at
    most the positive's and at least ``least_percent`` of it: ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.  Ties go to
    smaller ids; with fewer rows, all are taken.

    Rows without an id or label take no part, nor do vectors that are null, empty, hold a null
    or non-finite component, or are so long that scores would not be exact (370,000 and more).
    A shorter vector counts as ending in zeros.  Repeated rows count each, but an anchor
    id that repeats is searched once.  An empty table gives an empty result.
    """
    tree = Tree(vectors, id_col, vector_col, label_col, leaf_rows)
    chosen = vectors.where(anchors).select(F.col(id_col).alias("id")).distinct()
    asked = tree.rows.join(chosen, "id").dropDuplicates(["id"]).checkpoint()
    everything = asked.select("id", F.lit(None).cast(tree.kind).alias("slot"), F.lit(-MOST).alias("least"), F.lit(MOST).alias("most"))
    found = tree.best(asked, everything, same_label=True, k=positives)
    found = found.select("id", F.col("item").alias("slot"), F.col("score").alias("most")).distinct().where("most >= 0")
    windows = found.withColumn("least", F.expr(f"({least_percent} * most + 99) div 100"))
    hard = tree.best(asked, windows.select("id", "slot", "least", "most"), same_label=False, k=negatives)
    order = Window.partitionBy("id", "slot").orderBy(F.desc("score"), "item")
    return hard.withColumn("rank", F.row_number().over(order)).join(found, ["id", "slot"]).select(
        F.col("id").alias("anchor_id"), F.col("slot").alias("positive_id"), "rank", F.col("item").alias("negative_id"),
        F.col("most").alias("positive_score"), F.col("score").alias("negative_score"),
    )
