"""Near-duplicate documents by word shingles, from sketches to confirmed groups.

Every text is reduced to the set of its distinct word shingles.  Documents with the
same set form a class at once; the classes are then sketched with SetSketch
registers, meet where a band of register values agrees, are pre-selected by the
similarity that makes their registers likeliest, and are linked only after the
full sets have been compared.  Groups are the connected components of the links.

Classes that share a band are compared with the band's smallest member first, so a
group of close copies costs one comparison per copy.  Only where that leaves a band
with unconnected members are those compared among themselves, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.graph import components
from docweave.llm.sketches import likeliest_similarity, registers
from docweave.llm.words import runs, shingle_sets, text_buffers
from docweave.plans.joins import bounded_broadcast
from docweave.session import ship_package

#: 32 bands of 6 registers: a pair of similarity 0.8 shares no band once in some 35,000 times, and unrelated
#: texts of one length share a given band once in some 6 billion times.
BANDS, BAND_WIDTH = 32, 6
REGISTERS = BANDS * BAND_WIDTH
#: The estimate's standard error is below 0.04, so this margin is over five of them.
ESTIMATE_MARGIN = 0.2
# Up to this many ids of documents with a candidate are broadcast to pick their texts, 8 bytes each for whole numbers.
BROADCAST_IDS = 1_000_000
# Shingles of one block of a band whose members are compared among themselves.
BLOCK_SHINGLES = 1 << 20


def _sketched(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_buffers(batch["text"])
            for first, last in runs(at):
                members, ends = shingle_sets(data, at[first : last + 1], shingle)
                sums = np.zeros(len(members) + 1, np.uint64)
                np.cumsum(members, dtype=np.uint64, out=sums[1:])
                squares = np.zeros(len(members) + 1, np.uint64)
                np.cumsum(members * (members | np.uint64(1)), dtype=np.uint64, out=squares[1:])
                sketch = registers(members, ends, REGISTERS)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(first, last - first),
                        pa.array(np.diff(ends), pa.int64()),
                        pa.array((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)),
                        pa.array((squares[ends[1:]] - squares[ends[:-1]]).view(np.int64)),
                        pa.array([row.tobytes() for row in sketch], pa.binary()),
                    ],
                    names=["id", "n_shingles", "sum1", "sum2", "sketch"],
                )

    return run


def _as_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), REGISTERS)


def _plausible(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = likeliest_similarity(
                    _as_rows(batch["sketch_a"]), _as_rows(batch["sketch_b"]),
                    batch["n_a"].to_numpy().astype(float), batch["n_b"].to_numpy().astype(float),
                )
                yield batch.select(["a", "b"]).filter(pa.array(near >= least))

    return run


def similar_enough(shared: int, left: int, right: int, percent: int) -> bool:
    """Whether two sets of these sizes and this overlap reach the similarity, in whole numbers."""
    return 100 * shared >= percent * (left + right - shared)


def _confirmed(shingle: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            (left, left_at), (right, right_at) = text_buffers(batch["text_a"]), text_buffers(batch["text_b"])
            for first, last in runs(left_at + right_at):
                a, a_ends = shingle_sets(left, left_at[first : last + 1], shingle)
                b, b_ends = shingle_sets(right, right_at[first : last + 1], shingle)
                for i in range(last - first):
                    x, y = a[a_ends[i] : a_ends[i + 1]], b[b_ends[i] : b_ends[i + 1]]
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    keep[first + i] = similar_enough(shared, len(x), len(y), percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _links_among(shingle: int, percent: int):
    """Links that join the known groups of one block: each member outside the largest group meets all others."""

    def run(block: pa.Table) -> pa.Table:
        data, at = text_buffers(block["text"].combine_chunks())
        parts = [shingle_sets(data, at[first : last + 1], shingle) for first, last in runs(at)]
        sizes = np.concatenate([np.diff(ends) for _, ends in parts])
        starts = np.concatenate([[0], np.cumsum(sizes)])
        _, codes = np.unique(np.concatenate([members for members, _ in parts]), return_inverse=True)
        _, group = np.unique(block["component"].to_numpy(), return_inverse=True)
        waiting, links = np.ones(len(sizes), bool), []
        while True:
            rest = np.flatnonzero(waiting & (group != np.bincount(group).argmax()))
            if not len(rest):
                break
            one = rest[0]
            waiting[one] = False
            own = np.zeros(codes.max() + 1, bool)
            own[codes[starts[one] : starts[one + 1]]] = True
            shared = np.add.reduceat(own[codes].astype(np.int64), starts[:-1])
            near = similar_enough(shared, sizes, sizes[one], percent) & (group != group[one])
            for other, at_member in zip(*np.unique(np.where(near, group, -1), return_index=True), strict=True):
                if other >= 0:
                    links.append((one, at_member))
                    group[group == other] = group[one]
        ids = block["id"].combine_chunks()
        a, b = (pa.array([x[i] for x in links], pa.int64()) for i in (0, 1))
        return pa.table({"a": ids.take(a), "b": ids.take(b)})

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and whether it is ``kept``.

    Two documents are linked when their sets of ``shingle``-word shingles share at
    least ``percent`` per cent of their union.  ``component_id`` is the smallest id
    reachable over links, and the document bearing it is the one kept.

    Empty, blank and null texts have no shingles, link with nothing and are kept.
    Rows that repeat an id count as one document with several texts and share their
    fate; a row without an id links with nothing, has a null ``component_id`` and is
    kept.  An empty table gives an empty result; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = texts.mapInArrow(
        _sketched(shingle), f"id {kind}, n_shingles long, sum1 long, sum2 long, sketch binary"
    ).checkpoint()
    one_set = ["n_shingles", "sum1", "sum2"]
    classes = (
        marked.where("n_shingles > 0 and id is not null")
        .groupBy(*one_set)
        .agg(F.min("id").alias("id"), F.min_by("sketch", "id").alias("sketch"))
        .checkpoint()
    )
    links = _class_links(texts, classes, shingle, percent)
    named = classes.join(components(links), "id", "left").select(
        *one_set, F.coalesce("component", "id").alias("component")
    )
    own = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (
        marked.drop("sketch").join(named, one_set, "left")
        .select(
            F.col("id").alias(id_col), "n_shingles", own.alias("component_id"), F.col("id").eqNullSafe(own).alias("kept")
        )
    )


def _class_links(texts: DataFrame, classes: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Confirmed links ``(a, b)`` that connect all similar classes, though not every similar pair."""
    ends = "a {0}, b {0}".format(classes.schema["id"].dataType.simpleString())
    bands = F.array(
        *(F.xxhash64(F.lit(i), F.substring("sketch", i * BAND_WIDTH + 1, BAND_WIDTH)) for i in range(BANDS))
    )
    members = classes.select("id", "n_shingles", F.explode(bands).alias("band"))
    centres = members.groupBy("band").agg(F.min("id").alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = members.join(centres, "band").where("id != centre").checkpoint()

    def side(name: str) -> DataFrame:
        return classes.select(F.col("id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                              F.col("sketch").alias(f"sketch_{name}"))

    plausible = (
        met.select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
        .join(side("a"), "a").join(side("b"), "b")
        .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
        .mapInArrow(_plausible(percent / 100 - ESTIMATE_MARGIN), ends)
        .checkpoint()
    )
    # Only texts with a candidate are moved.
    wanted = bounded_broadcast(plausible.select(F.explode(F.array("a", "b")).alias("id")).distinct(), BROADCAST_IDS)
    compared = texts.join(wanted, "id", "left_semi")

    def text(name: str) -> DataFrame:
        return compared.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))

    links = (
        plausible.join(text("a"), "a").join(text("b"), "b").mapInArrow(_confirmed(shingle, percent), ends).checkpoint()
    )
    grouped = met.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = (
        grouped.groupBy("band")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.sum("n_shingles").alias("n"))
        .where("low != high")
        .select("band", F.ceil(F.col("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    )
    own, other = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.col("other")
    blocks = (
        grouped.join(apart, "band")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where((F.col("blocks") == 1) | (own != other))
        .select("band", F.least(own, other).alias("i"), F.greatest(own, other).alias("j"), "id", "component")
        .join(texts, "id")
    )
    more = blocks.groupBy("band", "i", "j").applyInArrow(_links_among(shingle, percent), ends)
    return links.unionByName(more)
