"""Embedding vectors: validity checks and norms as built-in array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of the embeddings the hosted model returns.
VECTOR_SIZE = 64


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vector_issue(c="embedding", size: int = VECTOR_SIZE) -> Column:
    """Why a vector cannot be searched, or NULL when it can.

    The first that applies of ``null``, ``wrong_size`` (not exactly ``size``
    values), ``non_finite`` (a NULL, NaN or infinite value) and ``zero``.
    """
    v = _col(c)
    non_finite = F.exists(
        v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    )
    any_nonzero = F.exists(v, lambda x: x != F.lit(0.0))
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(F.size(v) != F.lit(size), F.lit("wrong_size"))
        .when(non_finite, F.lit("non_finite"))
        .when(~any_nonzero, F.lit("zero"))
    )


def is_valid_vector(c="embedding", size: int = VECTOR_SIZE) -> Column:
    return vector_issue(c, size).isNull()


def norm(c="embedding") -> Column:
    """Euclidean length, accumulated in double precision."""
    return F.sqrt(
        F.aggregate(_col(c), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    )


def unit_vector(c="embedding") -> Column:
    """The vector scaled to unit length, as ``array<double>``."""
    v = _col(c)
    n = norm(v)
    return F.transform(v, lambda x: x.cast("double") / n)
