"""Document quality by a regularised quadratic discriminant over text statistics.

Each class of labelled documents is described by the mean and the shrunken covariance
of transformed statistics of its texts.  A document's score is the chance of the good
class given the difference of the two Gaussian log-densities; their Mahalanobis
distances use Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.words import runs, text_buffers, word_hashes
from docweave.session import ship_package

#: The discriminant is fitted to at most about this many labelled documents, drawn by a hash of their ids.
FIT_ROWS = 50_000
#: Weight of the pooled diagonal in each class covariance.
SHRINKAGE = 0.1
THRESHOLD = 0.7

#: Bytes whose share of a text is a statistic.
GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "stop": b".",
    "comma": b",;:",
    "mark": b"!?",
    "symbol": b"#$%&*+=<>@^~_\\/",
    "bar": b"|-[]{}()",
    "space": b" \t",
    "line": b"\r\n",
    "high": bytes(range(128, 256)),
}
STATISTICS = (*GROUPS, "length", "word_length", "distinct", "top_word", "run")


def text_statistics(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of transformed statistics per text; an empty text gets the values of no evidence."""
    words, first = word_hashes(data, at)
    data, at = data[at[0] : at[-1]], at - at[0]
    size, n_words = np.diff(at).astype(float), np.diff(first).astype(float)
    out = np.zeros((len(size), len(STATISTICS)))
    for i, group in enumerate(GROUPS.values()):
        member = np.zeros(256, bool)
        member[list(group)] = True
        total = np.zeros(len(data) + 1, np.int64)
        np.cumsum(member[data], out=total[1:])
        out[:, i] = np.sqrt((total[at[1:]] - total[at[:-1]]) / (size + 20))
    out[:, len(GROUPS)] = np.log1p(size)
    out[:, len(GROUPS) + 1] = np.log((size + 60) / (n_words + 10))
    repeats = np.zeros(len(words) + 1, np.int64)
    np.cumsum(np.r_[False, words[1:] == words[:-1]][: len(words)], out=repeats[1:])
    for row, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
        if b > a:
            _, counts = np.unique(words[a:b], return_counts=True)
            out[row, len(GROUPS) + 2] = np.log((len(counts) + 10) / (b - a + 10))
            out[row, len(GROUPS) + 3] = np.sqrt((counts.max() - 1) / (b - a + 20))
            out[row, len(GROUPS) + 4] = np.sqrt((repeats[b] - repeats[a]) / (b - a + 20))
    return out


@dataclass
class Discriminant:
    """Per class: its log prior, mean, inverse Cholesky factor and log determinant."""

    prior: np.ndarray
    mean: np.ndarray
    factor: np.ndarray
    log_det: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of class 1 for each row."""
        density = [
            p - 0.5 * (np.square((x - m) @ f.T).sum(axis=1) + d)
            for p, m, f, d in zip(self.prior, self.mean, self.factor, self.log_det, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit_discriminant(x: np.ndarray, good: np.ndarray, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit both classes; one without rows gets the spread of all rows, so scores fall back to the prior."""
    dims = len(STATISTICS)
    x = x.reshape(-1, dims)
    pooled = x.var(axis=0) + 1e-4 if len(x) else np.ones(dims)
    parts = []
    for label in (0, 1):
        rows = x[good == label]
        n = len(rows)
        mean = rows.mean(axis=0) if n else (x.mean(axis=0) if len(x) else np.zeros(dims))
        spread = np.cov(rows.T, bias=True) if n > 1 else np.diag(pooled)
        weight = max(shrinkage, dims / (dims + n))
        spread = (1 - weight) * spread + weight * np.diag(pooled)
        factor = np.linalg.cholesky(spread)
        parts.append((np.log((n + 1) / (len(x) + 2)), mean, np.linalg.inv(factor), 2 * np.log(np.diag(factor)).sum()))
    return Discriminant(*(np.array(p) for p in zip(*parts, strict=True)))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, at = text_buffers(batch["text"])
        for first, last in runs(at):
            x = text_statistics(data, at[first : last + 1])
            yield pa.RecordBatch.from_arrays(
                [batch["id"].slice(first, last - first), pa.array(list(x), pa.list_(pa.float64()))], names=["id", "x"]
            )


def held_out(id_column: str | Column) -> Column:
    """A fixed quarter of all ids, never used for fitting."""
    column = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.coalesce(F.crc32(column.cast("string")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", fit_rows: int = FIT_ROWS, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: its id, ``held_out``, ``score`` from 0 to 1 and ``predicted``.

    ``labels`` marks good documents with 1 and bad ones with 0; other values and null
    are ignored, and so are held-out ids.  Only the text decides a score; null counts as
    empty.  Repeated rows each get a row.  Without usable labels every score is the
    prior, one half.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[id_col].dataType.simpleString()
    measured = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(_measured, f"id {kind}, x array<double>")
        .checkpoint()
    )
    known = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("good"))
        .where(F.col("good").isin(0, 1) & F.col("id").isNotNull() & ~held_out("id"))
    )
    share = fit_rows / max(fit_rows, known.count())
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    fitted = measured.join(drawn, "id").select("x", F.col("good").cast("int").alias("good")).toArrow()
    x = np.array(fitted["x"].to_pylist(), float)
    model = spark.sparkContext.broadcast(fit_discriminant(x, fitted["good"].to_numpy()))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch["x"].flatten().to_numpy().reshape(-1, len(STATISTICS))
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(model.value.score(rows))], names=["id", "score"])

    return measured.mapInArrow(scored, f"id {kind}, score double").select(
        F.col("id").alias(id_col), held_out("id").alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
