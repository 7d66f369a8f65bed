"""The language of a text, by unigram piece models that sum over all ways to cut each word.

The pieces are those of a fixed public vocabulary.  Each language gives every piece a
chance, learnt from labelled texts by expectation maximisation.  A word's likelihood is
the sum over all its segmentations, computed by a forward pass; a text's is the product
over its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.quality import held_out
from docweave.session import ship_package

#: Each language is fitted to about this many of its labelled texts, drawn by a hash of their ids.
FIT_ROWS = 1_000
ROUNDS = 3
#: Weight that every piece has in every language before any text is seen.
PRIOR = 0.05
#: For fitting, letter runs are cut after so many letters.
FIT_LETTERS = 40
#: Texts are scored in runs of about this many characters; a task remembers at most so many scored strings.
RUN_CHARS, REMEMBERED = 1_000_000, 400_000
#: Words of equal length are cut together, so many at a time.
WORDS_AT_ONCE = 10_000
UNKNOWN_LANGUAGE = "und"
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def _step(hashes: np.ndarray | int, letters: np.ndarray) -> np.ndarray:
    """The 64-bit hashes of strings that grow by one letter each."""
    return (hashes + letters + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)


def _letters(words: Sequence[str]) -> np.ndarray:
    """A row of code points for each of some words of equal length."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1).astype(np.uint64)


@dataclass
class Vocabulary:
    """The pieces that words are cut into; a word starts with ``▁``.

    A piece's number is its place in the list.  The next two numbers are an unknown letter and no piece.
    """

    pieces: list[str]

    def __post_init__(self) -> None:
        self.unknown, self.none = len(self.pieces), len(self.pieces) + 1
        self.longest = max(map(len, self.pieces), default=1)
        hashes = np.zeros(len(self.pieces), np.uint64)
        for size in range(1, self.longest + 1):
            at = [i for i, piece in enumerate(self.pieces) if len(piece) == size]
            for letters in _letters([self.pieces[i] for i in at]).T if at else ():
                hashes[at] = _step(hashes[at], letters)
        self.numbers = np.argsort(hashes).astype(np.int32)
        self.hashes = hashes[self.numbers]
        # Most strings are no pieces; their first hash bits tell so at once.
        self.may_be = np.zeros(1 << 20, bool)
        self.may_be[self.hashes >> np.uint64(44)] = True

    def cuts(self, words: Sequence[str]) -> np.ndarray:
        """For words of equal length, the piece of every length (from 1) at every start in every word."""
        letters = _letters(words)
        out = np.full((min(self.longest, letters.shape[1]), *letters.shape[::-1]), self.none, np.int32)
        hashes = np.zeros_like(letters)
        for length in range(1, len(out) + 1):
            hashes = _step(hashes[:, : letters.shape[1] - length + 1], letters[:, length - 1 :])
            word, start = np.nonzero(self.may_be[hashes >> np.uint64(44)])
            sought = hashes[word, start]
            at = np.minimum(np.searchsorted(self.hashes, sought), len(self.hashes) - 1)
            found = self.hashes[at] == sought
            if length == 1:
                out[0] = self.unknown
            out[length - 1, start[found], word[found]] = self.numbers[at[found]]
        return out


def read_vocabulary(model: bytes) -> Vocabulary:
    """The lower-case letter pieces of a sentence-piece model file."""
    import sentencepiece

    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = map(encoder.id_to_piece, range(encoder.get_piece_size()))
    letters = [p for p in dict.fromkeys(pieces) if p == p.lower() and (p == "▁" or WORD.fullmatch(p.removeprefix("▁")))]
    return Vocabulary(letters)


def forward(cuts: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The summed chances of all ways to reach each place of the words, and the logarithms taken out of them.

    ``chances`` has a row per piece and a column per model.  Values near the smallest
    numbers are scaled up on the way, so a word may have any length.
    """
    longest, size, words = cuts.shape
    reached = np.zeros((size + 1, words, chances.shape[1]))
    reached[0] = 1
    taken = np.zeros(reached.shape[1:])
    for end in range(1, size + 1):
        for length in range(1, min(longest, end) + 1):
            reached[end] += reached[end - length] * chances[cuts[length - 1, end - length]]
        if reached[end].min(initial=1) < 1e-200:
            scale = reached[end].copy()
            taken += np.log(scale)
            reached[max(0, end - longest) : end + 1] /= scale
    return reached, taken


def by_length(words: Iterable[str]) -> Iterator[tuple[int, list[int]]]:
    """Places of words of equal length, in portions."""
    groups: dict[int, list[int]] = {}
    for at, word in enumerate(words):
        groups.setdefault(len(word), []).append(at)
    for size, places in groups.items():
        for first in range(0, len(places), WORDS_AT_ONCE):
            yield size, places[first : first + WORDS_AT_ONCE]


def log_likelihoods(words: list[str], vocabulary: Vocabulary, chances: np.ndarray) -> np.ndarray:
    """For each word and model, the logarithm of the sum over all segmentations."""
    out = np.zeros((len(words), chances.shape[1]))
    words = ["▁" + word for word in words]
    for size, places in by_length(words):
        reached, taken = forward(vocabulary.cuts([words[i] for i in places]), chances)
        out[places] = np.log(reached[size]) + taken
    return out


def expected_pieces(words: list[str], counts: np.ndarray, vocabulary: Vocabulary, chances: np.ndarray) -> np.ndarray:
    """How often each piece is expected in these words under one model, over all segmentations."""
    expected = np.zeros(len(chances))
    words = ["▁" + word for word in words]
    for size, places in by_length(words):
        cuts = vocabulary.cuts([words[i] for i in places])
        reached = forward(cuts, chances[:, None])[0][:, :, 0]
        # The same from the end: the summed chances of all ways to go on from each place.
        onward = np.zeros_like(reached)
        onward[size] = counts[places] / reached[size]
        for start in range(size - 1, -1, -1):
            for length in range(1, min(len(cuts), size - start) + 1):
                piece = cuts[length - 1, start]
                used = chances[piece] * onward[start + length]
                onward[start] += used
                expected += np.bincount(piece, used * reached[start], len(chances))
    return expected


def _fit_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: Counter = Counter()
        for language, text in zip(batch["language"].to_pylist(), batch["text"].to_pylist(), strict=True):
            for word in WORD.findall((text or "").lower()):
                for first in range(0, len(word), FIT_LETTERS):
                    seen[language, word[first : first + FIT_LETTERS]] += 1
        languages, words = zip(*seen, strict=True) if seen else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(languages, pa.string()), pa.array(words, pa.string()), pa.array(seen.values(), pa.int64())],
            names=["language", "word", "n"],
        )


def fit_pieces(texts: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> tuple[list[str], np.ndarray]:
    """The languages in ``texts(language, text)``, and the chance of every piece in each of them."""
    spark = texts.sparkSession
    words = (
        texts.mapInArrow(_fit_words, "language string, word string, n long")
        .groupBy("language", "word").agg(F.sum("n").alias("n")).checkpoint()
    )
    languages = sorted(r["language"] for r in words.select("language").distinct().collect())
    size = vocabulary.none + 1
    chances = np.full((size, len(languages)), 1 / size)
    chances[vocabulary.none] = 0
    for _ in range(rounds if languages else 0):
        current = spark.sparkContext.broadcast((vocabulary, dict(zip(languages, chances.T, strict=True))))

        def expect(batches: Iterator[pa.RecordBatch], current=current) -> Iterator[pa.RecordBatch]:
            known, models = current.value
            totals = {}
            for batch in batches:
                kind = np.array(batch["language"].to_pylist(), object)
                counts = batch["n"].to_numpy().astype(float)
                for language in set(kind):
                    at = np.flatnonzero(kind == language)
                    found = expected_pieces(batch["word"].take(pa.array(at)).to_pylist(), counts[at], known, models[language])
                    totals[language] = totals.get(language, 0) + found
            for language, total in totals.items():
                piece = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(piece), pa.string()), pa.array(piece), pa.array(total[piece])],
                    names=["language", "piece", "expected"],
                )

        # At most one row per language and piece of the vocabulary.
        sums = words.mapInArrow(expect, "language string, piece long, expected double").groupBy("language", "piece").agg(
            F.sum("expected").alias("expected")).toArrow()
        chances = np.full_like(chances, PRIOR)
        column = {language: i for i, language in enumerate(languages)}
        chances[sums["piece"].to_numpy(), [column[x] for x in sums["language"].to_pylist()]] += sums["expected"].to_numpy()
        chances[vocabulary.none] = 0
        chances /= chances.sum(axis=0)
    return languages, chances


class _TextScorer:
    """Log-likelihoods of texts, remembering those of strings between white space."""

    def __init__(self, vocabulary: Vocabulary, chances: np.ndarray) -> None:
        self.vocabulary, self.chances = vocabulary, chances
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.table = np.zeros((0, self.chances.shape[1] + 1))

    def _learn(self, strings: list[str]) -> None:
        found = [WORD.findall(s) for s in strings]
        words = {word: i for i, word in enumerate(dict.fromkeys(w for each in found for w in each))}
        scores = log_likelihoods(list(words), self.vocabulary, self.chances)
        rows = np.zeros((len(strings), self.table.shape[1]))
        owner = np.repeat(np.arange(len(strings)), [len(each) for each in found])
        picked = np.fromiter((words[w] for each in found for w in each), np.int64, len(owner))
        np.add.at(rows, owner, np.c_[scores, np.ones(len(scores))][picked])
        self.places |= zip(strings, range(len(self.table), len(self.table) + len(strings)), strict=True)
        self.table = np.concatenate([self.table, rows])

    def score(self, texts: list[str]) -> np.ndarray:
        """Per text the log-likelihood of each language, then its number of words."""
        if len(self.places) > REMEMBERED:
            self._forget()
        parts = [text.lower().split() for text in texts]
        self._learn(list({s for part in parts for s in part if s not in self.places}))
        place = self.places.__getitem__
        return np.array([self.table[np.fromiter(map(place, part), np.int64, len(part))].sum(axis=0) for part in parts])


def predict_language(docs: DataFrame, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text",
                     language_col: str = "lang", fit_rows: int = FIT_ROWS) -> DataFrame:
    """One row per document: its id, ``held_out``, the predicted language ``lang_pred`` and its ``score``.

    Languages are learnt from rows of ``docs`` that name one and whose id is not held out.
    Only the text decides a prediction: ``score`` is the chance of the language, from 0 to 1,
    if all are equally likely beforehand; ties go to the first in order.  A text that is null
    or holds no letter is ``und`` with score 0, and so is every text if no row names a
    language.  Repeated rows each get a row.  An empty table gives an empty result.

    The model sent to every task has a number per language and piece of the vocabulary.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(language_col).cast("string").alias("language"))
    known = rows.where(F.col("language").isNotNull() & ~held_out("id"))
    # One row per language.
    shares = known.groupBy("language").agg(F.least(F.lit(1.0), fit_rows / F.count("*")).alias("share"))
    drawn = known.join(F.broadcast(shares), "language").where((F.xxhash64("id") / 2.0**64 + 0.5) < F.col("share"))
    vocabulary = read_vocabulary(piece_model)
    languages, chances = fit_pieces(drawn.select("language", "text"), vocabulary)
    model = spark.sparkContext.broadcast((vocabulary, chances))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _TextScorer(*model.value)

        def finish(texts: list[str], ids: pa.Array) -> pa.RecordBatch:
            scores = scorer.score(texts)
            likely, words = scores[:, :-1], scores[:, -1]
            best = likely.argmax(axis=1)
            chance = 1 / np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1)
            found = [languages[b] if n else UNKNOWN_LANGUAGE for b, n in zip(best, words, strict=True)]
            return pa.RecordBatch.from_arrays(
                [ids, pa.array(found), pa.array(np.where(words > 0, chance, 0.0))], names=["id", "lang_pred", "score"])

        for batch in batches:
            texts, begun, held = [], 0, 0
            for text in batch["text"]:
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                if held >= RUN_CHARS:
                    yield finish(texts, batch["id"].slice(begun, len(texts)))
                    begun, texts, held = begun + len(texts), [], 0
            if texts:
                yield finish(texts, batch["id"].slice(begun, len(texts)))

    texts = rows.select("id", "text")
    if languages:
        scored = texts.mapInArrow(predicted, f"id {kind}, lang_pred string, score double")
    else:
        scored = texts.select("id", F.lit(UNKNOWN_LANGUAGE).alias("lang_pred"), F.lit(0.0).alias("score"))
    return scored.select(F.col("id").alias(id_col), held_out("id").alias("held_out"), "lang_pred", "score")
