"""The embedding table: quarantine, current vector per key, and reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.functions.vectors import VECTOR_SIZE, norm, vector_issue

DEFAULT_MODEL = "text-embed-small-v2"


def vector_quality(vectors: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Embedding rows that cannot be searched, with the first reason that applies."""
    return (
        vectors.dropDuplicates()
        .select(
            "search_id",
            "model",
            "embedded_at",
            F.size("embedding").alias("n_values"),
            vector_issue("embedding", size).alias("reason"),
        )
        .where(F.col("reason").isNotNull())
        .select(
            "search_id",
            "model",
            "embedded_at",
            F.when(F.col("reason") == "null", F.lit(None)).otherwise(F.col("n_values")).cast("int").alias("n_values"),
            "reason",
        )
    )


def latest_vectors(vectors: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Per ``(search_id, model)`` the newest valid embedding and its norm.

    Ties on ``embedded_at`` go to the vector that is smaller at the first
    differing position.  ``min_by`` keeps the reduction map-side.
    """
    valid = vectors.where(vector_issue("embedding", size).isNull())
    order_key = F.struct((-F.unix_micros("embedded_at")).alias("t"), F.col("embedding").alias("e"))
    return (
        valid.groupBy("search_id", "model")
        .agg(F.min_by(F.struct("embedded_at", "embedding"), order_key).alias("v"))
        .select("search_id", "model", "v.embedded_at", "v.embedding", norm("v.embedding").alias("norm"))
    )


def cosine(a, b) -> Column:
    """Cosine similarity of two equal-length vector columns, in double precision."""
    a, b = F.col(a) if isinstance(a, str) else a, F.col(b) if isinstance(b, str) else b
    dot = F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0).cast("double"), lambda s, v: s + v
    )
    return dot / (norm(a) * norm(b))


def embedding_drift(vectors: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """How far each re-embedding moved an item's vector.

    Valid vectors of one ``(search_id, model)`` are ordered by ``embedded_at``
    (ties by the smaller vector); every vector after the first yields a row
    with the previous time and the cosine between the two.  A drop in cosine
    flags a model change or a corrupted write.  Each key's history is small,
    so the window per key stays small.
    """
    valid = vectors.where(vector_issue("embedding", size).isNull()).dropDuplicates()
    order = Window.partitionBy("search_id", "model").orderBy("embedded_at", "embedding")
    paired = valid.select(
        "search_id",
        "model",
        "embedded_at",
        "embedding",
        F.lag("embedded_at").over(order).alias("previous_at"),
        F.lag("embedding").over(order).alias("previous"),
    ).where(F.col("previous").isNotNull())
    return paired.select(
        "search_id", "model", "previous_at", "embedded_at", cosine("previous", "embedding").alias("cosine")
    )


def model_vectors(vectors: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """``latest_vectors`` restricted to one model (the filter reaches the scan)."""
    return latest_vectors(vectors.where(F.col("model") == F.lit(model)))


def index_coverage(index: DataFrame, vectors: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """Index keys lacking a usable vector, and vectors for keys not in the index."""
    keys = index.select("search_id", F.lit(True).alias("in_index"))
    usable = model_vectors(vectors, model).select("search_id", F.lit(True).alias("has_vector"))
    counts = vectors.dropDuplicates().groupBy("search_id").agg(F.count(F.lit(1)).alias("n_vector_rows"))
    joined = keys.join(counts, "search_id", "full_outer").join(usable, "search_id", "left")
    issue = (
        F.when(F.col("in_index") & F.col("has_vector").isNull(), F.lit("missing_vector"))
        .when(F.col("in_index").isNull() & F.col("n_vector_rows").isNotNull(), F.lit("orphan_vector"))
    )
    return joined.select(
        "search_id",
        issue.alias("issue"),
        F.coalesce("in_index", F.lit(False)).alias("in_index"),
        F.coalesce("n_vector_rows", F.lit(0)).cast("long").alias("n_vector_rows"),
    ).where(F.col("issue").isNotNull())


def reembed_queue(index_with_commit: DataFrame, vectors: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """Index keys whose vector is missing or older than the change that set their text."""
    current = model_vectors(vectors, model).select("search_id", "embedded_at")
    joined = index_with_commit.select("search_id", "set_at").join(current, "search_id", "left")
    reason = (
        F.when(F.col("embedded_at").isNull(), F.lit("missing"))
        .when(F.col("embedded_at") < F.col("set_at"), F.lit("stale"))
    )
    return joined.select("search_id", "set_at", "embedded_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


_VALID_SQL = (
    "embedding IS NOT NULL AND len(embedding) = {size} "
    "AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) "
    "AND list_bool_or(list_transform(embedding, lambda x: x <> 0))"
)

VECTOR_QUALITY_SQL = """
SELECT search_id, model, embedded_at, CAST(len(embedding) AS INTEGER) AS n_values,
  CASE WHEN embedding IS NULL THEN 'null'
       WHEN len(embedding) <> 64 THEN 'wrong_size'
       WHEN list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN 'non_finite'
       WHEN NOT list_bool_or(list_transform(embedding, lambda x: x <> 0)) THEN 'zero' END AS reason
FROM (SELECT DISTINCT * FROM item_vectors)
WHERE NOT coalesce(""" + _VALID_SQL.format(size=64) + """, false)
"""

LATEST_VECTORS_SQL = """
WITH v AS (SELECT * FROM item_vectors WHERE """ + _VALID_SQL.format(size=64) + """),
r AS (SELECT *, row_number() OVER (PARTITION BY search_id, model ORDER BY embedded_at DESC, embedding ASC) AS rn FROM v)
SELECT search_id, model, embedded_at, embedding,
       sqrt(list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS norm
FROM r WHERE rn = 1
"""


def reembed_queue_sql(live_sql: str) -> str:
    """Keys of the index over ``live_sql`` (live gold rows with commit times) needing a new vector."""
    from docweave.operators.search import MODEL_VECTORS_SQL

    return f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY path, text) AS rn FROM ({live_sql})),
x AS (SELECT search_id, _commit_timestamp AS set_at FROM r WHERE rn = 1)
SELECT x.search_id, x.set_at, v.embedded_at,
       CASE WHEN v.embedded_at IS NULL THEN 'missing' ELSE 'stale' END AS reason
FROM x LEFT JOIN ({MODEL_VECTORS_SQL}) v ON x.search_id = v.search_id
WHERE v.embedded_at IS NULL OR v.embedded_at < x.set_at
"""


def index_coverage_sql(index_sql: str) -> str:
    from docweave.operators.search import MODEL_VECTORS_SQL

    return f"""
WITH i AS (SELECT search_id FROM ({index_sql})),
v AS (SELECT search_id FROM ({MODEL_VECTORS_SQL})),
n AS (SELECT search_id, count(*) AS n_vector_rows FROM (SELECT DISTINCT * FROM item_vectors) GROUP BY search_id)
SELECT coalesce(i.search_id, n.search_id) AS search_id,
       CASE WHEN i.search_id IS NOT NULL THEN 'missing_vector' ELSE 'orphan_vector' END AS issue,
       i.search_id IS NOT NULL AS in_index, coalesce(n.n_vector_rows, 0) AS n_vector_rows
FROM i FULL OUTER JOIN n ON i.search_id = n.search_id
WHERE (i.search_id IS NOT NULL AND i.search_id NOT IN (SELECT search_id FROM v))
   OR (i.search_id IS NULL AND n.search_id IS NOT NULL)
"""


EMBEDDING_DRIFT_SQL = """
WITH v AS (SELECT DISTINCT * FROM item_vectors WHERE """ + _VALID_SQL.format(size=64) + """),
p AS (SELECT search_id, model, embedded_at, embedding,
             lag(embedded_at) OVER w AS previous_at, lag(embedding) OVER w AS previous
      FROM v WINDOW w AS (PARTITION BY search_id, model ORDER BY embedded_at, embedding))
SELECT search_id, model, previous_at, embedded_at,
  list_sum(list_transform(list_zip(CAST(previous AS DOUBLE[]), CAST(embedding AS DOUBLE[])), lambda x: x[1] * x[2]))
  / (sqrt(list_sum(list_transform(CAST(previous AS DOUBLE[]), lambda x: x * x)))
     * sqrt(list_sum(list_transform(CAST(embedding AS DOUBLE[]), lambda x: x * x)))) AS cosine
FROM p WHERE previous IS NOT NULL
"""
