"""Alignment of two tokenizers over a corpus: where their tokens end together, and which ids stand for each other.

Both tokenizers cut the same bytes of a text.  The ends of the shorter token list are
sought in the longer one by galloping: steps that double, then a binary search.  Ends
that both lists hold cut the tokens into groups.  The rank of each end among the other
tokenizer's ends gives, by difference, how many of its tokens every token overlaps.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.plans.joins import with_row_key
from docweave.session import new_run_dir, ship_package

#: How byte-level vocabularies of this family cut a text before they merge bytes.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A pair of ids with at least one in so many of all links is common; so there are at most as many common pairs.
COMMON_PAIRS = 200_000
#: Texts are aligned in runs of about this many characters; a task remembers about so many aligned stretches.
RUN_CHARS, REMEMBERED = 2_000_000, 300_000
#: Text up to the next space that follows a word; white space before it belongs to it.
STRETCH = re.compile(r".[^ ]*(?:(?<!\S) [^ ]*)*", re.DOTALL)


@dataclass(frozen=True)
class Tokens:
    """One tokenizer: ``encode`` gives the ids of each text, ``pieces`` the bytes of every id."""

    encode: Callable[[list[str]], list[list[int]]]
    pieces: list[bytes]


@lru_cache(maxsize=2)
def byte_level_tokens(vocabulary: bytes) -> Tokens:
    """A byte-level BPE tokenizer from the JSON text of its vocabulary.

    The vocabulary writes printable bytes as themselves and the others as the characters
    from U+0100 on.  Its merges must be in the order of their ids, as the ids then rank them.
    """
    import tiktoken

    model = json.loads(vocabulary)["model"]
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    merged = [model["vocab"][m.replace(" ", "", 1) if isinstance(m, str) else "".join(m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the merges of this vocabulary are not in the order of their ids")
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in model["vocab"].items() if all(c in byte_of for c in piece)}
    ranks = {piece: i for piece, i in ranks.items() if len(piece) == 1 or i <= merged[-1]}
    encoding = tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece
    return Tokens(lambda texts: [encoding.encode_ordinary(text) for text in texts], pieces)


@lru_cache(maxsize=2)
def piece_tokens(model: bytes) -> Tokens:
    """A sentence-piece tokenizer from the bytes of its model file, for texts that begin with a space."""
    import sentencepiece

    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [encoder.id_to_piece(i) for i in range(encoder.get_piece_size())]
    if any(re.search("[^▁]▁", name) for name in names):
        raise ValueError("this model has pieces that go on after a space")
    pieces = [bytes([int(n[3:5], 16)]) if encoder.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    space = [encoder.piece_to_id("▁")]

    def encode(texts: list[str]) -> list[list[int]]:
        # The model puts a space before a text by itself, but not before an empty one.
        found = encoder.encode([text[1:] for text in texts], num_threads=1)
        return [ids if len(text) > 1 else space for text, ids in zip(texts, found, strict=True)]

    return Tokens(encode, pieces)


def common_values(first: list[int], second: list[int]) -> tuple[list[int], list[int]]:
    """The places, in each of two ascending lists, of the values that both hold; the shorter gallops through the longer."""
    if len(first) > len(second):
        return common_values(second, first)[::-1]
    found, matched, low, size = [], [], 0, len(second)
    for i, value in enumerate(first):
        if low < size and second[low] < value:
            step = 1
            while low + step < size and second[low + step] < value:
                step *= 2
            low = bisect_left(second, value, low + step // 2 + 1, min(low + step, size))
        if low == size:
            break
        if second[low] == value:
            found.append(i)
            matched.append(low)
    return found, matched


def overlaps(a_end: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first B token that each A token overlaps, and how many; ``*_end`` are the tokens' last offsets."""
    # Ranks among B's ends: tokens that end by the start of an A token lie before it, the first to reach its end is the last.
    first = np.r_[0, np.searchsorted(b_end, a_end[:-1], "right")]
    return first, np.searchsorted(b_end, a_end, "left") - first + 1


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of every range, one range after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


class _Aligner:
    """Aligns texts by stretches that start at a space after a word; neither tokenizer merges across such a place.

    Every stretch is aligned once and remembered.
    """

    def __init__(self, one: Tokens, two: Tokens) -> None:
        self.tokens = one, two
        self.sizes = [np.array([len(p) for p in t.pieces]) for t in self.tokens]
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.groups: list[str] = []
        #: Per stretch: A tokens, B tokens, groups, links, and 1 if a tokenizer does not give it back.
        self.counts = np.zeros((0, 5), np.int64)
        self.starts, self.pairs = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, stretches: list[str]) -> None:
        ids = [t.encode(stretches) for t in self.tokens]
        given = [[b"".join(map(t.pieces.__getitem__, x)) for x in found] for t, found in zip(self.tokens, ids, strict=True)]
        failed = np.zeros(len(stretches), np.int64)
        for i, (stretch, *back) in enumerate(zip(stretches, *given, strict=True)):
            if not stretch.encode() == back[0] == back[1]:
                failed[i], ids[0][i], ids[1][i] = 1, [], []
        a, b = (np.fromiter(chain.from_iterable(found), np.int64) for found in ids)
        n_a, n_b = (np.fromiter(map(len, found), np.int64, len(found)) for found in ids)
        a_end, b_end = self.sizes[0][a].cumsum(), self.sizes[1][b].cumsum()
        cuts = common_values(a_end.tolist(), b_end.tolist())
        a_name, b_name, groups, i, j = list(map(str, a.tolist())), list(map(str, b.tolist())), [], 0, 0
        for last_a, last_b in zip(*cuts, strict=True):
            groups.append(f"{','.join(a_name[i : last_a + 1])}|{','.join(b_name[j : last_b + 1])}")
            i, j = last_a + 1, last_b + 1
        # Every stretch ends where a group ends.
        group_end = np.searchsorted(np.array(cuts[0], np.int64), n_a.cumsum())
        n_groups = np.diff(group_end, prepend=0)
        self.groups += [";".join(groups[end - n : end]) for end, n in zip(group_end.tolist(), n_groups.tolist(), strict=True)]
        first, times = overlaps(a_end, b_end) if len(a) else (a, a)
        pairs = np.repeat(a, times) * len(self.sizes[1]) + b[_spread(first, times)]
        link_end = np.r_[0, times.cumsum()][n_a.cumsum()]
        n_links = np.diff(link_end, prepend=0)
        self.places |= zip(stretches, range(len(self.places), len(self.places) + len(stretches)), strict=True)
        self.counts = np.concatenate([self.counts, np.c_[n_a, n_b, n_groups, n_links, failed]])
        self.starts = np.concatenate([self.starts, len(self.pairs) + link_end - n_links])
        self.pairs = np.concatenate([self.pairs, pairs])

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """Per text its counts, the digest of its groups, and its distinct linked pairs with how often each occurs."""
        if len(self.places) > REMEMBERED:
            self._forget()
        parts = [STRETCH.findall(" " + text) if text else [] for text in texts]
        self._learn(list({s for part in parts for s in part if s not in self.places}))
        for part in parts:
            at = np.fromiter(map(self.places.__getitem__, part), np.int64, len(part))
            counts = self.counts[at].sum(axis=0)
            if counts[4] or not part:
                yield 0, 0, 0, 0, "", self.pairs[:0], self.pairs[:0]
                continue
            groups = ";".join([self.groups[i] for i in at.tolist()])
            linked = self.pairs[_spread(self.starts[at], self.counts[at, 3])]
            yield *counts[:4].tolist(), sha256(groups.encode()).hexdigest(), *np.unique(linked, return_counts=True)


def _aligned(first_file: bytes, second_file: bytes):
    def packed(rows: list[tuple], keys: pa.Array) -> pa.RecordBatch:
        *counts, digest, pairs, times = zip(*rows, strict=True)
        ends = pa.array(np.r_[0, np.cumsum([len(p) for p in pairs])], pa.int32())
        return pa.RecordBatch.from_arrays(
            [keys, *(pa.array(c, pa.int64()) for c in counts), pa.array(digest),
             pa.ListArray.from_arrays(ends, pa.array(np.concatenate(pairs))),
             pa.ListArray.from_arrays(ends, pa.array(np.concatenate(times), pa.int32()))],
            names=["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(byte_level_tokens(first_file), piece_tokens(second_file))
        for batch in batches:
            texts, begun, held = [], 0, 0
            for text in batch["text"]:
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                if held >= RUN_CHARS:
                    yield packed(list(aligner.align(texts)), batch["key"].slice(begun, len(texts)))
                    begun, texts, held = begun + len(texts), [], 0
            if texts:
                yield packed(list(aligner.align(texts)), batch["key"].slice(begun, len(texts)))

    return run


def align_tokens(docs: DataFrame, byte_vocabulary: bytes, piece_model: bytes, id_col: str = "doc_id",
                 text_col: str = "text", common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """One row per document with how its tokens A (byte-level) and B (sentence pieces) lie on each other.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the groups between ends that both
    share, ``n_links`` the pairs of an A and a B token whose bytes overlap.  A pair of ids
    counts as often as its tokens are linked in the whole corpus: ``count_sum`` adds that
    count over the document's links, and ``n_best`` counts the links whose count is the
    highest of their B id, ties included.  ``groups_sha256`` digests the groups, written
    ``a1,a2|b1;a3|b2,b3``.

    Texts that are null or empty, or that either tokenizer does not give back byte for
    byte, have no tokens: zeros, and an empty string instead of the digest.  Repeated rows
    each get a row and count each.  An empty table gives an empty result.

    The two files are sent to every task.  So are pairs with at least one in
    ``common_pairs`` of all links, of which there can be no more than ``common_pairs``;
    the others are joined by shuffle, where no single pair can then weigh much.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[id_col].dataType.simpleString()
    files = spark.sparkContext.broadcast((byte_vocabulary, piece_model))
    n_b = len(piece_tokens(piece_model).pieces)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _aligned(*files.value)(batches)

    keyed = with_row_key(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "at")
    folder = new_run_dir(spark, "alignment")
    keyed.select(F.struct("at", "id").alias("key"), "text").mapInArrow(
        aligned, f"key struct<at:long,id:{kind}>, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "pairs array<long>, times array<int>"
    ).select("key.at", "key.id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times").write.option(
        "compression", "zstd").parquet(folder)
    texts = spark.read.parquet(folder)

    uses = texts.select("at", F.explode(F.arrays_zip("pairs", "times")).alias("use")).select(
        "at", F.col("use.pairs").alias("pair"), F.col("use.times").alias("times"))
    counts = uses.groupBy("pair").agg(F.sum("times").alias("n"))
    counts = counts.withColumn("b", (F.col("pair") % n_b).cast("int")).checkpoint()
    # At most one row per id of the second vocabulary.
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    counts = counts.join(F.broadcast(highest), "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    total = texts.agg(F.sum("n_links")).first()[0] or 0
    is_common = F.col("n") * common_pairs >= total

    tried = uses.join(F.broadcast(counts.where(is_common)), "pair", "left")
    rare = tried.where("n is null").select("at", "pair", "times").join(counts.where(~is_common), "pair")
    sums = [F.sum(F.col("n") * F.col("times")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best")]
    found = (
        tried.where("n is not null").groupBy("at").agg(*sums)
        .unionByName(rare.groupBy("at").agg(*sums))
        .groupBy("at").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    )
    return texts.drop("pairs", "times").join(found, "at", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"), F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"),
        "groups_sha256",
    )
