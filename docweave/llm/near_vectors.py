"""Near-duplicate vectors: spherical k-means cells, blocked cosine products, one vector kept per group.

Equal vectors form a class first.  Cells are trained on a bounded sample and only
organise the work: every class is indexed in the cell of its nearest centre and also
visits the cells of the next ones, so the work grows with the vectors and not with
their square.  Similar vectors share their nearest centres but for rare cases; where none
may be missed, a class can visit every cell that could hold a partner instead.  Inside a
cell the products are taken block by block; a block gives counts and the links that join
its groups, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.graph import components
from docweave.session import ship_package

#: The centres are fitted to about this many vectors.
SAMPLE = 20_000
#: One centre for this many vectors, and at most this many centres (they are sent to every task).
VECTORS_PER_CELL, MOST_CELLS = 2_000, 1_024
#: Cells are trained for this many vector lengths, the commonest; vectors of any other length share one cell.
MOST_SIZES = 64
#: Cells a vector visits, nearest first.  A pair is found when either vector visits the other's own cell.
NEAR_CELLS = 3
ROUNDS = 12
BLOCK = 2_048


def train_cells(sample: np.ndarray, cells: int, rounds: int = ROUNDS, seed: int = 7) -> np.ndarray:
    """Unit centres by spherical k-means: assign to the largest cosine, then normalise the sums."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        lengths = np.linalg.norm(sums, axis=1)
        centres = np.where(lengths[:, None] > 0, sums / np.maximum(lengths, 1e-300)[:, None], centres)
    return centres


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unit rows of a column of binary double vectors of one size."""
    rows = column.to_pylist()
    x = np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1)
    x = x / np.abs(x).max(axis=1)[:, None]
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for values in batch["vector"]:
            x = np.array(values.as_py() or [np.nan], np.float64)
            x = x + 0.0  # -0.0 and 0.0 are one value
            out.append(x.tobytes() if np.isfinite(x).all() and x.any() else None)
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(out, pa.binary())], names=["id", "packed"])


def _visits(centres: dict[int, np.ndarray], similarity: float, near_cells: int | None):
    """Every vector with each ``cell`` it visits, its ``own`` one and, if their number is bounded, ``all`` of them."""
    reach = math.sqrt(max(0.0, 1 - similarity**2)) + 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch["size"].to_numpy()
            for one in np.unique(size):
                at = np.flatnonzero(size == one)
                part, c = batch.take(pa.array(at)), centres.get(int(one))
                row, cell, home, visited = np.arange(len(at)), np.zeros(len(at), int), np.zeros(len(at), int), None
                if c is not None:  # A length without centres has one cell.
                    cos = _matrix(part["packed"]) @ c.T
                    home = cos.argmax(axis=1)
                    if near_cells and near_cells < len(c):
                        visited = np.argsort(-cos, axis=1, kind="stable")[:, :near_cells]
                        row, cell = np.repeat(row, near_cells), visited.ravel()
                    else:
                        # Distance to the plane between two centres: a vector beyond it is at least that far away.
                        gaps = np.sqrt(np.maximum(2 - 2 * (c @ c.T), 0))[home]
                        behind = cos[np.arange(len(home)), home][:, None] - cos
                        row, cell = np.nonzero((behind <= reach * gaps) | (np.arange(len(c)) == home[:, None]))
                seen = pa.array([None] * len(row) if visited is None else list(visited[row].astype(np.int32)), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(row)), part["n"].take(pa.array(row)), part["packed"].take(pa.array(row)),
                     pa.array(size[at][row], pa.int32()), pa.array(cell, pa.int32()), pa.array(home[row], pa.int32()), seen],
                    names=["id", "n", "packed", "size", "cell", "own", "all"],
                )

    return run


def _block_links(similarity: float):
    """Compare the visitors of one block with its residents.

    Each linked vector gets one row with its links counted here (``n_links``) and the
    smallest id of its group in the block, which is enough to join the groups later.  A
    link counts for the visitor, and for the resident too unless that one visits the
    visitor's own cell and counts it there.
    """

    def run(block: pa.Table) -> pa.Table:
        home = block["resident"].to_numpy()
        ids, weight = block["id"].combine_chunks(), block["n"].to_numpy()
        x = _matrix(block["packed"])
        rank = np.empty(len(ids), np.int64)
        rank[pa.compute.sort_indices(ids).to_numpy()] = np.arange(len(ids))
        own_id = np.unique(ids.dictionary_encode().indices.to_numpy(), return_inverse=True)[1]
        visitors, residents = np.flatnonzero(~home), np.flatnonzero(home)
        near = x[visitors] @ x[residents].T >= similarity
        near &= own_id[visitors][:, None] != own_id[residents][None, :]
        counts = near @ weight[residents]
        if block["all"].null_count:  # Without a bound on visits, linked vectors visit each other.
            unreturned = np.zeros(len(residents), np.int64)
        else:
            own = block["own"].to_numpy()[visitors]
            seen = block["all"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[residents]
            returned = (own[:, None, None] == seen[None, :, :]).any(axis=2)
            unreturned = (near & ~returned).T @ weight[visitors]
        v, r = np.nonzero(near)
        lowest = rank.copy()
        while True:
            before = lowest.copy()
            np.minimum.at(lowest, visitors[v], lowest[residents[r]])
            np.minimum.at(lowest, residents[r], lowest[visitors[v]])
            if (before == lowest).all():
                break
        order = np.argsort(rank)
        linked = np.unique(np.concatenate([visitors[v], residents[r]]))
        n = np.zeros(len(ids), np.int64)
        n[visitors], n[residents] = counts, unreturned
        take = pa.array(linked)
        return pa.table({"id": ids.take(take), "n_links": pa.array(n[linked]),
                         "joined": ids.take(pa.array(order[lowest[linked]]))})

    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           similarity: float = 0.95, near_cells: int | None = NEAR_CELLS) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and whether it is ``kept``.

    Vectors of one size are linked when their cosine, in double precision, is at least
    ``similarity``.  ``n_links`` counts the other rows linked directly, ``component_id``
    is the smallest id reachable, and the vector bearing it is kept.  Every link reported
    is one; in large tables a few may be missed, unless ``near_cells`` is None, which
    compares all vectors that could be similar and takes longer.

    Vectors that are null, empty, zero or hold a null or non-finite value link with
    nothing and are kept, as are rows without an id, whose ``component_id`` is null.
    Repeated rows are linked copies.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kind = vectors.schema[id_col].dataType.simpleString()
    packed = (
        vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
        .mapInArrow(_packed, f"id {kind}, packed binary")
        .checkpoint()
    )
    classes = (
        packed.where("packed is not null and id is not null")
        .groupBy("packed").agg(F.min("id").alias("id"), F.count("*").alias("n"))
        .withColumn("size", (F.length("packed") / 8).cast("int"))
        .checkpoint()
    )
    centres = {}
    for size, total in classes.groupBy("size").count().orderBy(F.desc("count")).limit(MOST_SIZES).collect():
        few = classes.where(F.col("size") == size).orderBy(F.xxhash64("id")).limit(SAMPLE).select("packed").toArrow()
        centres[size] = train_cells(_matrix(few["packed"]), min(MOST_CELLS, math.ceil(total / VECTORS_PER_CELL)))
    visits = classes.select("id", "n", "packed", "size").mapInArrow(
        _visits(centres, similarity, near_cells), f"id {kind}, n long, packed binary, size int, cell int, own int, all array<int>"
    ).checkpoint()
    home = F.col("cell") == F.col("own")
    shares = visits.groupBy("size", "cell").agg(
        F.ceil(F.count_if(home) / BLOCK).cast("int").alias("homes"), F.ceil(F.count("*") / BLOCK).cast("int").alias("guests")
    ).where("homes > 0")
    placed = visits.join(F.broadcast(shares), ["size", "cell"])
    draw = F.xxhash64("id")
    # Residents of a block meet every block of visitors and the other way round.
    residents = placed.where(home).select(
        "*", F.lit(True).alias("resident"), F.pmod(draw, "homes").alias("i"), F.explode(F.sequence(F.lit(0), F.col("guests") - 1)).alias("j")
    )
    guests = placed.select(
        "*", F.lit(False).alias("resident"), F.explode(F.sequence(F.lit(0), F.col("homes") - 1)).alias("i"), F.pmod(draw, "guests").alias("j")
    )
    columns = ["size", "cell", F.col("i").cast("long"), F.col("j").cast("long"), "id", "n", "packed", "own", "all", "resident"]
    found = (
        residents.select(*columns).unionByName(guests.select(*columns))
        .groupBy("size", "cell", "i", "j")
        .applyInArrow(_block_links(similarity), f"id {kind}, n_links long, joined {kind}")
        .checkpoint()
    )
    named = components(found.select(F.col("id").alias("a"), F.col("joined").alias("b")))
    links = found.groupBy("id").agg(F.sum("n_links").alias("others"))
    result = (
        classes.join(links, "id", "left").join(named, "id", "left")
        .select("packed", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    own = F.coalesce("component", "id")
    own = F.when(F.col("id").isNotNull(), own)
    return packed.join(result, "packed", "left").select(
        F.col("id").alias(id_col), F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        own.alias("component_id"), F.col("id").eqNullSafe(own).alias("kept"),
    )
