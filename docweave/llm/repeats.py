"""Remove long byte strings that occur more than once in the corpus, within or across documents.

Suffixes can only be sorted where their texts lie together.  Every 200-byte string has
one anchor, the 40-byte piece inside it with the smallest hash, and equal strings have
equal anchors.  So the strings are dealt out by anchor; those whose anchor occurs once
are unique and stay where they are.  The others are sorted by a two-stage suffix sort
in portions of bounded size, and neighbours that share their first 200 bytes are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.suffixes import repeated_starts, rolling
from docweave.llm.words import runs, text_buffers
from docweave.plans.joins import bounded_broadcast
from docweave.session import ship_package

LENGTH = 200
ANCHOR = 40
#: Bytes of text sorted at a time; sorting takes about 60 times as much memory.
PORTION = 1 << 21
#: An anchor with more places than this is divided further, by what surrounds it.
HOT_PLACES = 2_000
#: Starts of a divided anchor that stay together.
HOT_STEP = 20
# Documents up to this number are picked by a broadcast of their ids, 16 bytes each.
BROADCAST_DOCS = 1_000_000


def anchors(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts of ``length`` bytes that share an anchor: hash, place of the anchor, first and last start."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.astype(np.uint64), none, none, none
    pieces = rolling(data, ANCHOR)
    width = length - ANCHOR + 1
    # The upper half decides, the lower half names the place, so the first of equal pieces wins.
    key = (pieces >> np.uint64(32) << np.uint64(32)) | np.arange(len(pieces), dtype=np.uint64)
    n = len(key) - width + 1
    blocks = np.full(-(-len(key) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(key)] = key
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    place = (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(at, np.arange(n), "right")
    inside = np.arange(n) + length <= at[np.minimum(text, len(at) - 1)]
    starts = np.flatnonzero(inside)
    if not len(starts):
        return none.astype(np.uint64), none, none, none
    new = np.r_[True, (place[starts[1:]] != place[starts[:-1]]) | (np.diff(starts) != 1)]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(starts)] - 1
    return pieces[place[starts[first]]], place[starts[first]], starts[first], starts[last]


def _anchored(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_buffers(batch["text"])
            for first, last in runs(at):
                own = at[first : last + 1] - at[first]
                hashes, _, starts, _ = anchors(data[at[first] : at[last]], own, length)
                cuts = np.searchsorted(starts, own)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(first, last - first), batch["digest"].slice(first, last - first),
                     pa.array(np.diff(own)), pa.LargeListArray.from_arrays(pa.array(cuts), pa.array(hashes.view(np.int64))).cast(pa.list_(pa.int64()))],
                    names=["id", "digest", "n_bytes", "anchors"],
                )

    return run


def _cut_out(length: int):
    """The surroundings of every shared anchor: just the bytes of the strings it stands for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data, at = text_buffers(batch["text"].slice(row, 1))
                data = data[at[0] : at[1]]
                shared = {a["anchor"]: a["places"] for a in batch["shared"][row].as_py()}
                out = []
                for key, place, start, end in zip(*(x.tolist() for x in _signed(anchors(data, at - at[0], length))), strict=True):
                    places = shared.get(key)
                    if places is None:
                        continue
                    if places <= HOT_PLACES:
                        out.append((key, start, end - start + 1, data[start : end + length].tobytes()))
                        continue
                    # Strings that start at most this far before the anchor all hold the same middle part.
                    for near in range((place - end) // HOT_STEP, (place - start) // HOT_STEP + 1):
                        low, high = max(start, place - near * HOT_STEP - HOT_STEP + 1), min(end, place - near * HOT_STEP)
                        middle = data[max(0, place - near * HOT_STEP) : place - near * HOT_STEP - HOT_STEP + 1 + length]
                        name = hashlib.blake2b(middle.tobytes() + bytes([near]), digest_size=8, key=key.to_bytes(8, "big", signed=True))
                        out.append((int.from_bytes(name.digest(), "big", signed=True), low, high - low + 1, data[low : high + length].tobytes()))
                if out:
                    group, start, count, text = zip(*out, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(group, pa.int64()), pa.array(text, pa.binary()), pa.array(count, pa.int32()),
                         pa.array([batch["digest"][row].as_py()] * len(out), pa.binary()), pa.array(start, pa.int64())],
                        names=["anchor", "part", "n", "digest", "start"],
                    )

    return run


def _signed(found: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    return (found[0].view(np.int64), *found[1:])


def _repeats(length: int):
    """Runs of repeated starts, from parts that arrive sorted by anchor and text."""

    def solved(rows: list[tuple]) -> pa.RecordBatch:
        # Equal parts are sorted once; all their starts are repeats.
        texts: dict[tuple, list[int]] = {}
        for i, (anchor, part, *_) in enumerate(rows):
            texts.setdefault((anchor, part), []).append(i)
        data = np.frombuffer(b"".join(part for _, part in texts), np.uint8)
        ends = np.cumsum([len(part) for _, part in texts])
        wanted = np.zeros(len(data), bool)
        for (_, part), end in zip(texts, ends, strict=True):
            wanted[end - len(part) : end - length + 1] = True
        repeated = repeated_starts(data, wanted, length)
        digest, start, stop = [], [], []
        for (_, part), members, end in zip(texts.keys(), texts.values(), ends, strict=True):
            hit = repeated[end - len(part) : end - length + 1] | (len(members) > 1)
            edge = np.flatnonzero(np.diff(np.r_[0, hit, 0]))
            for i in members:
                for a, b in zip(edge[::2].tolist(), edge[1::2].tolist(), strict=True):
                    digest.append(rows[i][2])
                    start.append(rows[i][3] + a)
                    stop.append(rows[i][3] + b - 1 + length)
        return pa.RecordBatch.from_arrays([pa.array(digest, pa.binary()), pa.array(start, pa.int64()), pa.array(stop, pa.int64())],
                                          names=["digest", "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, before = [], 0, None
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "part", "digest", "start")), strict=True):
                if size >= PORTION and row[0] != before:
                    yield solved(rows)
                    rows, size = [], 0
                # Copies of the part before share its bytes, so they take no room in the sort.
                size += len(row[1]) if not rows or row[1] != rows[-1][1] else 0
                rows.append(row)
                before = row[0]
        if rows:
            yield solved(rows)

    return run


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping runs, take them out, and hash what is left."""
    for batch in batches:
        removed, spans, digests = [], [], []
        for row in range(batch.num_rows):
            text = (batch["text"][row].as_py() or "").encode()
            left, end, n = hashlib.sha256(), 0, 0
            gone = 0
            for run in sorted((r["start"], r["stop"]) for r in batch["runs"][row].as_py()):
                if run[0] > end or not n:
                    left.update(text[end : run[0]])
                    n += 1
                    gone += run[1] - run[0]
                    end = run[1]
                elif run[1] > end:
                    gone += run[1] - end
                    end = run[1]
            left.update(text[end:])
            removed.append(gone)
            spans.append(n)
            digests.append(left.hexdigest())
        yield pa.RecordBatch.from_arrays([batch["digest"], pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests)],
                                         names=["digest", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    A byte is removed when some string of ``length`` bytes that covers it also starts
    elsewhere, in the same document or another; texts are taken as UTF-8 and judged as
    they came.  Documents with equal texts of that length therefore lose all of it.
    ``n_spans`` counts the unbroken stretches removed, and the digest is of what is left.

    Null and empty texts have no bytes and the digest of nothing.  Repeated rows count
    as copies and each get a row.  An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    kind = docs.schema[id_col].dataType.simpleString()
    found = texts.mapInArrow(_anchored(length), f"id {kind}, digest binary, n_bytes long, anchors array<long>").checkpoint()
    # Copies of a whole text need no search; one of them stands for all.
    single = found.groupBy("digest", "n_bytes").agg(
        F.count("*").alias("copies"), F.first("anchors").alias("anchors"), F.first("id", ignorenulls=True).alias("id")
    )
    places = single.select("digest", "id", F.explode("anchors").alias("anchor")).groupBy("digest", "id", "anchor").agg(F.count("*").alias("own"))
    shared = (
        places.select("*", F.expr("sum(own) over (partition by anchor)").alias("places"))
        .where("places > 1")
        .groupBy("digest")
        .agg(F.collect_list(F.struct("anchor", "places")).alias("shared"))
        .checkpoint()
    )
    chosen = _pick(texts, shared.select("digest")).groupBy("digest").agg(F.first("text").alias("text")).join(shared, "digest")
    parts = chosen.mapInArrow(_cut_out(length), "anchor long, part binary, n int, digest binary, start long")
    runs_found = (
        parts.drop("n").repartition("anchor").sortWithinPartitions("anchor", "part")
        .mapInArrow(_repeats(length), "digest binary, start long, stop long")
        .groupBy("digest").agg(F.collect_list(F.struct("start", "stop")).alias("runs"))
        .checkpoint()
    )
    cleaned = (
        _pick(texts, runs_found.select("digest")).groupBy("digest").agg(F.first("text").alias("text")).join(runs_found, "digest")
        .mapInArrow(_kept, "digest binary, n_removed long, n_spans long, kept_sha256 string")
    )
    copied = single.where((F.col("copies") > 1) & (F.col("n_bytes") >= length)).select("digest", F.lit(True).alias("copied"))
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return (
        found.drop("anchors").join(cleaned, "digest", "left").join(copied, "digest", "left")
        .select(
            F.col("id").alias(id_col), "n_bytes",
            F.when(F.col("copied"), F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(F.col("copied"), 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
            F.when(F.col("copied"), nothing).otherwise(F.coalesce("kept_sha256", F.lower(F.hex("digest")))).alias("kept_sha256"),
        )
    )


def _pick(texts: DataFrame, digests: DataFrame) -> DataFrame:
    """The rows of ``texts`` with one of the given digests."""
    return texts.join(bounded_broadcast(digests, BROADCAST_DOCS), "digest", "left_semi")
