"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after the other.  Each has a logistic model over
words and word beginnings (inflected insults share their stem) and over the chances
already predicted for the categories before it.  While fitting, those chances come
from models that have not seen the document, so a later model does not learn to trust
an earlier one more than it may.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.words import mix, runs, text_buffers, word_prefixes
from docweave.session import ship_package

#: The chain is fitted to at most about this many labelled documents, drawn by a hash of their ids.
FIT_ROWS = 20_000
#: Word beginnings, in bytes, that count as features next to whole words.
PREFIXES = (4, 5, 6, 7, 8)
#: Features kept per category, those that tell its documents apart best.
FEATURES = 3_000
#: Weaker features are left out: among a million random ones, hardly any gets this far.
LEAST_CHI_SQUARE = 25
FOLDS = 4
THRESHOLD = 0.4


def text_features(data: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all words and word beginnings, each with the index of its text."""
    for size, hashes, text in word_prefixes(data, at, PREFIXES):
        yield mix(hashes + np.uint64(size)), text


@dataclass
class Chain:
    """Sorted feature hashes and, per category, their weights, those of earlier categories, and the bias."""

    features: np.ndarray
    weights: list[np.ndarray]

    def __post_init__(self) -> None:
        self.hint = np.zeros(1 << 16, bool)
        self.hint[(self.features & np.uint64(0xFFFF)).astype(np.int64)] = True

    def present(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct known features of each text, as pairs of text and feature numbers."""
        found = []
        for hashes, text in text_features(data, at):
            maybe = np.flatnonzero(self.hint[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
            place = np.searchsorted(self.features, hashes[maybe])
            hit = self.features[np.minimum(place, len(self.features) - 1)] == hashes[maybe] if len(self.features) else []
            found.append(text[maybe][hit] * max(1, len(self.features)) + place[hit])
        pairs = np.unique(np.concatenate(found))
        return pairs // max(1, len(self.features)), pairs % max(1, len(self.features))

    def predict(self, rows: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
        """The chance of every category for each of ``n`` texts."""
        out = np.zeros((n, len(self.weights)))
        for i, w in enumerate(self.weights):
            out[:, i] = _chance(w, rows, columns, out[:, :i])
        return out


def _chance(w: np.ndarray, rows: np.ndarray, columns: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    k = earlier.shape[1]
    total = np.bincount(rows, w[columns], len(earlier)) + earlier @ w[len(w) - 1 - k : -1] + w[-1]
    return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def fit_logistic(rows: np.ndarray, columns: np.ndarray, n_columns: int, earlier: np.ndarray, y: np.ndarray,
                 steps: int = 80, ridge: float = 1e-4, rate: float = 0.3) -> np.ndarray:
    """Weights of a logistic model with a small ridge penalty, by adaptive gradient steps."""
    w = np.zeros(n_columns + earlier.shape[1] + 1)
    if not len(y) or y.min() == y.max():
        w[-1] = 20.0 * (2 * y.max() - 1) if len(y) else -20.0
        return w
    weight = 1 / len(y)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        error = (_chance(w, rows, columns, earlier) - y) * weight
        slope = np.r_[np.bincount(columns, error[rows], n_columns), earlier.T @ error, error.sum()] + ridge * w
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    return w


def fit_chain(features: np.ndarray, rows: np.ndarray, columns: np.ndarray, y: np.ndarray, fold: np.ndarray) -> Chain:
    """One model per column of ``y``, each given the out-of-fold chances of the columns before it."""
    earlier, weights = np.zeros((len(y), 0)), []
    for i in range(y.shape[1]):
        weights.append(fit_logistic(rows, columns, len(features), earlier, y[:, i]))
        if i + 1 < y.shape[1]:
            unseen = np.zeros(len(y))
            for k in range(FOLDS):
                learn = fold != k
                number = np.cumsum(learn) - 1
                used = learn[rows]
                w = fit_logistic(number[rows[used]], columns[used], len(features), earlier[learn], y[learn, i])
                unseen[~learn] = _chance(w, rows, columns, earlier)[~learn]
            earlier = np.column_stack([earlier, unseen])
    return Chain(features, weights)


def _counted(n_categories: int):
    """Per batch, in how many documents of each category a feature occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_buffers(batch["text"])
            y = np.array(batch["y"].to_pylist(), np.int64).reshape(-1, n_categories)
            for first, last in runs(at):
                hashes, texts = (np.concatenate(x) for x in zip(*text_features(data, at[first : last + 1]), strict=True))
                _, once = np.unique(hashes ^ mix(texts.astype(np.uint64) + np.uint64(1)), return_index=True)
                names, where = np.unique(hashes[once], return_inverse=True)
                columns = [np.bincount(where, minlength=len(names))]
                columns += [np.bincount(where, y[first + texts[once], i], len(names)) for i in range(n_categories)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names.view(np.int64)), *(pa.array(c.astype(np.int64)) for c in columns)],
                    names=["feature", "n", *(f"n{i}" for i in range(n_categories))],
                )

    return run


def classify_toxicity(docs: DataFrame, labels: DataFrame, categories: Mapping[str, Column], id_col: str = "doc_id",
                      text_col: str = "text", fit_rows: int = FIT_ROWS, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: its id, the chance ``p_<category>`` of each category, and ``toxic``.

    ``categories`` maps names, in the order of the chain, to conditions over ``labels``
    that tell whether a labelled document belongs; a null condition leaves the document
    out of fitting.  ``toxic`` holds where the last category's chance reaches
    ``threshold``.  Null and empty texts have no features.  Without labels nothing is
    toxic.  Repeated rows each get a row; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind, n = docs.schema[id_col].dataType.simpleString(), len(categories)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.array(*(c.cast("int") for c in categories.values())).alias("y")).where(
        F.col("id").isNotNull() & ~F.exists("y", lambda v: v.isNull())
    )
    share = fit_rows / max(fit_rows, known.count())
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    labelled = texts.join(drawn, "id").checkpoint()
    totals = labelled.agg(F.count("*"), *(F.coalesce(F.sum(F.col("y")[i]), F.lit(0)) for i in range(n))).first()
    sums = ", ".join(["feature long", "n long", *(f"n{i} long" for i in range(n))])
    counted = labelled.mapInArrow(_counted(n), sums).groupBy("feature").agg(*(F.sum(c).alias(c) for c in ("n", *(f"n{i}" for i in range(n))))).where("n > 1").checkpoint()
    chosen = set()
    for i in range(n):
        inside, outside = max(1, totals[i + 1]), max(1, totals[0] - totals[i + 1])
        gap = F.col(f"n{i}") / inside - (F.col("n") - F.col(f"n{i}")) / outside
        rate = (F.col("n") + 1) / (totals[0] + 2)
        chi_square = gap * gap / (rate * (1 - rate)) * (inside * outside / (inside + outside))
        best = counted.where(chi_square >= LEAST_CHI_SQUARE).orderBy(chi_square.desc(), "feature").limit(FEATURES)
        chosen.update(row.feature for row in best.select("feature").collect())
    features = np.sort(np.array(sorted(chosen), np.int64).view(np.uint64))
    finder = Chain(features, [])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_buffers(batch["text"])
            for first, last in runs(at):
                rows, columns = finder.present(data, at[first : last + 1])
                ends = np.searchsorted(rows, np.arange(last - first + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch["y"].slice(first, last - first), batch["fold"].slice(first, last - first),
                     pa.array([columns[a:b].astype(np.int32) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.list_(pa.int32()))],
                    names=["y", "fold", "features"],
                )

    # Copies of a text share a fold, so that none is judged by a model that has seen it.
    fold = F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold")
    sample = labelled.select("text", "y", fold).mapInArrow(found, "y array<int>, fold int, features array<int>").toArrow()
    counts = np.array([len(x) for x in sample["features"]], np.int64)
    columns = np.array([c for x in sample["features"].to_pylist() for c in x], np.int64)
    y = np.array(sample["y"].to_pylist(), float).reshape(-1, n)
    chain = spark.sparkContext.broadcast(
        fit_chain(features, np.repeat(np.arange(len(y)), counts), columns, y, sample["fold"].to_numpy())
    )

    chances = [f"p_{c}" for c in categories]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_buffers(batch["text"])
            for first, last in runs(at):
                chance = chain.value.predict(*chain.value.present(data, at[first : last + 1]), last - first)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(first, last - first), *(pa.array(c) for c in chance.T)],
                    names=["id", *chances],
                )

    result = texts.mapInArrow(scored, ", ".join([f"id {kind}", *(f"{c} double" for c in chances)]))
    return result.withColumnRenamed("id", id_col).withColumn("toxic", F.col(chances[-1]) >= threshold)
