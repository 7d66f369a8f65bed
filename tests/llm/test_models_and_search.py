"""Language prediction, token alignment and hard negatives against plain re-statements of their results."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docweave.llm import hard_negatives, language, token_alignment

FOLDER = Path(os.environ["TOKENIZER_DIR"])
PIECES = (FOLDER / "piece_bpe_32k.model").read_bytes()
#: Word endings that tell two languages made up for these tests apart.
ENDINGS = {"xa": ("ung", "en", "heit"), "xb": ("ción", "os", "ar")}


def made_text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices("bdmnrst", k=3)) + rng.choice(ENDINGS[lang]) for _ in range(words))


def test_forward_sums_all_segmentations():
    vocabulary = language.Vocabulary(["▁", "a", "b", "ab", "▁a", "ba"])
    chances = np.random.default_rng(1).random((8, 2))
    chances[vocabulary.none] = 0

    def cut(word):
        if not word:
            yield 1.0
        for end in range(1, len(word) + 1):
            known = word[:end] in vocabulary.pieces
            if known or end == 1:
                piece = vocabulary.pieces.index(word[:end]) if known else vocabulary.unknown
                yield from (chances[piece] * rest for rest in cut(word[end:]))

    words = ["a", "ab", "abba", "bab", "axb", "abab"]
    got = language.log_likelihoods(words, vocabulary, chances)
    np.testing.assert_allclose(got, [np.log(sum(cut("▁" + w))) for w in words])
    # Long runs neither vanish nor overflow.
    long = language.log_likelihoods(["ab" * 3000], vocabulary, chances / 1e6)
    assert np.isfinite(long).all() and (long < -10_000).all()


def test_expected_pieces_add_up_to_the_words():
    vocabulary = language.Vocabulary(["▁", "a", "b", "ab"])
    chances = np.array([0.2, 0.3, 0.1, 0.3, 0.1, 0.0])
    found = language.expected_pieces(["ab", "b"], np.array([2.0, 1.0]), vocabulary, chances)
    whole, parts = 0.3, 0.3 * 0.1
    assert found[0] == pytest.approx(3)
    assert found[3] == pytest.approx(2 * whole / (whole + parts))
    assert found[1] == pytest.approx(2 * parts / (whole + parts))
    assert found[2] == pytest.approx(1 + 2 * parts / (whole + parts))


def test_language_is_learnt_from_other_documents(spark):
    rng = random.Random(5)
    rows = [(i, made_text(rng, lang, rng.randint(8, 60)), lang, 0) for i, lang in enumerate(["xa", "xb"] * 150)]
    odd = [(1000, None, "xa"), (1001, "", None), (1002, "12 ² -- 3", "xb"), (1003, "x" * 5000, None), (1004, rows[0][1], None), (1004, rows[0][1], None)]
    docs = spark.createDataFrame(rows + [(*r, 0) for r in odd], "doc_id long, text string, lang string, score int").repartition(3)
    got = language.predict_language(docs, PIECES).collect()
    assert len(got) == len(rows) + len(odd)
    by_id = {r.doc_id: r for r in got}
    assert all(by_id[i].lang_pred == lang for i, _, lang, _ in rows if by_id[i].held_out)
    assert sum(r.held_out for r in got) > 40 and all(0 <= r.score <= 1 for r in got)
    assert [by_id[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3
    assert by_id[1003].lang_pred in ENDINGS and by_id[1004].lang_pred == "xa"
    # Held-out labels and ids have no say.
    hidden = docs.withColumn("lang", F.when(~language.held_out("doc_id"), F.col("lang")))
    assert sorted(map(tuple, language.predict_language(hidden, PIECES).collect())) == sorted(map(tuple, got))
    unlabelled = language.predict_language(docs.withColumn("lang", F.lit(None)), PIECES)
    assert {(r.lang_pred, r.score) for r in unlabelled.collect()} == {("und", 0.0)}
    assert language.predict_language(docs.limit(0), PIECES).count() == 0


def test_common_values_equal_set_intersection():
    rng = random.Random(2)
    for size in (0, 1, 5, 200):
        a = sorted(rng.sample(range(400), size))
        b = sorted(rng.sample(range(400), rng.randint(0, 50)))
        in_a, in_b = token_alignment.common_values(a, b)
        assert [a[i] for i in in_a] == [b[j] for j in in_b] == sorted(set(a) & set(b))


TEXTS = [
    None, "", " ", "the quick brown fox", "the quick brown fox", "Überraschung!  naïve\n\tcafé", "<|endoftext|> <s> ▁x", "日本語 text 123456",
    "a\x00b   \x85", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "don't they're 🙂🙃", "the the the quick " * 40, "x",
]


def test_aligned_tokens_match_all_overlaps(spark):
    first = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=PIECES)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}

    def tokens(text):
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i, p in ((i, second.id_to_piece(i)) for i in second.encode(text))]
        whole = (" " + text).encode()
        return (a, b) if b"".join(x for _, x in a) == whole == b"".join(x for _, x in b) else ([], [])

    def spans(found):
        ends = [0, *itertools.accumulate(len(x) for _, x in found)]
        return [(i, s, e) for (i, _), s, e in zip(found, ends, ends[1:], strict=False)]

    cut = [tuple(map(spans, tokens(t))) if t else ([], []) for t in TEXTS]
    links = [[(i, j) for i, s, e in a for j, u, v in b if s < v and u < e] for a, b in cut]
    counts = Counter(pair for each in links for pair in each)
    highest = Counter()
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, id int").repartition(3)
    for common in (token_alignment.COMMON_PAIRS, 4):
        got = {r.doc_id: r for r in token_alignment.align_tokens(docs, (FOLDER / "byte_bpe_50k.json").read_bytes(), PIECES, common_pairs=common).collect()}
        assert len(got) == len(TEXTS)
        for at, ((a, b), pairs) in enumerate(zip(cut, links, strict=True)):
            both = sorted({e for *_, e in a} & {e for *_, e in b})
            groups = [
                ",".join(str(i) for i, _, e in a if low < e <= high) + "|" + ",".join(str(i) for i, _, e in b if low < e <= high)
                for low, high in zip([0, *both], both, strict=False)
            ]
            r = got[at]
            assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(both), len(pairs))
            assert r.n_best == sum(counts[p] == highest[p[1]] for p in pairs) and r.count_sum == sum(counts[p] for p in pairs)
            assert r.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
    assert token_alignment.align_tokens(docs.limit(0), (FOLDER / "byte_bpe_50k.json").read_bytes(), PIECES).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    rows = []
    for i in range(700):
        x = centres[i % 6] + rng.normal(size=8) * 0.4
        rows.append((i, [float(v) for v in x], int(rng.integers(0, 4)), i))
    rows += [(700 + i, rows[i % 3][1], i % 4, 0) for i in range(60)]  # many equal vectors: ties everywhere
    rows += [(800, None, 1, 0), (801, [math.nan] * 8, 1, 0), (802, [0.0] * 8, 1, 0), (803, rows[0][1], None, 0),
             (804, [None] * 8, 2, 0), (805, [], 2, 0), (806, [1e300] * 8, 2, 0), (None, rows[0][1], 1, 0)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, score long").repartition(4)


def test_hard_negatives_match_brute_force(vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 64)
    rows = {
        r.vec_id: (np.floor(256 * np.array(r.embedding)), r.label) for r in vectors.collect()
        if r.vec_id is not None and r.label is not None and r.embedding and None not in r.embedding and abs(sum(r.embedding)) < 1e9
    }
    want = set()
    for a in (i for i in rows if i % 20 == 0):
        x, label = rows[a]
        scored = sorted(((int(x @ y), i, kind) for i, (y, kind) in rows.items() if i != a), key=lambda s: (-s[0], s[1]))
        for top, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 80 * top <= 100 * s[0] <= 100 * top][:5]
            want |= {(a, positive, rank, i, top, s) for rank, (s, i, _) in enumerate(fit, 1)}
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 20 == 0, leaf_rows=40).collect()]
    assert len(got) == len(set(got)) > 300 and set(got) == want


def test_siblings_outside_the_ring_are_left_out():
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(size=(200, 4)) + c for c in (0, 60, 140)])
    tree = hard_negatives.grow(x, 100)
    leaf = np.zeros(len(x), int)
    for split in tree:
        split.low = np.full((len(split.points),) * 2, np.inf)
        split.high = -split.low
    for place, rows, away, nearest in hard_negatives.descend(tree, x):
        leaf[rows] = -1 - np.array(tree[place].children)[nearest]
        for j in set(nearest):
            tree[place].low[:, j], tree[place].high[:, j] = away[nearest == j].min(axis=0), away[nearest == j].max(axis=0)
    asked = x[::50]
    row, found = hard_negatives.leaves_in_ring(tree, asked, np.full(len(asked), 1.0), np.full(len(asked), 4.0))
    away = hard_negatives.distances(asked, x)
    needed = {(i, leaf[j]) for i, j in zip(*np.nonzero((away >= 1) & (away <= 4)), strict=True)}
    assert needed <= set(zip(row, found, strict=True))
    assert len(row) < len(asked) * len(set(leaf)) / 2


def test_questions_travel_once_per_block_of_leaves(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAST_BLOCK", 500)
    x = np.random.default_rng(5).normal(size=(2_000, 8))
    rows = spark.createDataFrame([(i, v.tolist(), i % 3) for i, v in enumerate(x)], "id long, vector array<double>, label int")
    tree = hard_negatives.Tree(rows, "id", "vector", "label", leaf_rows=20)
    asked = tree.rows.where("id % 100 = 0")
    everything = asked.selectExpr("id", "id slot", f"{-hard_negatives.MOST} least", f"{hard_negatives.MOST} most")
    visits = tree.visits(asked, everything, at_home=False).collect()
    leaves = {r.leaf for r in tree.rows.select("leaf").distinct().collect()}
    own = {r.id: r.leaf for r in asked.collect()}
    assert len(visits) <= len(own) * 8 < len(own) * len(leaves) / 8
    for i, leaf in own.items():
        found = [other for v in visits if v.id == i for other in v.leaves]
        assert len(found) == len(set(found)) and set(found) == leaves - {leaf}


def test_large_leaves_are_dealt_over_blocks_of_their_own():
    first, parts = hard_negatives.pack_leaves([3, 4, 2, 25, 1, 0, 9, 1], 10)
    assert first.tolist() == [0, 0, 0, 1, 4, 4, 4, 5] and parts.tolist() == [1, 1, 1, 3, 1, 1, 1, 1]


def test_hard_negatives_of_an_empty_table(vectors):
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
