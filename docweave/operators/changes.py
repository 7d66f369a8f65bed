"""The gold table's row change feed: table state as of a version, and index sync.

A change row carries the full item image plus ``_change_type``,
``_commit_version`` and ``_commit_timestamp``.  Rows may arrive twice and out
of version order, so nothing here depends on arrival order: every
``(search_id, path)`` pair is decided by its greatest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.operators.items import index_rows
from docweave.schemas import GOLD_COLUMNS, INDEX_COLUMNS

LIVE_TYPES = ("insert", "update_postimage")
PAIR = ["search_id", "path"]


def pair_state(changes: DataFrame, version: int | None = None) -> DataFrame:
    """Per ``(search_id, path)`` the distinct change rows at its greatest version.

    Pre-images and exact repeats are dropped first.  Delete rows are kept as
    tombstones, so a late, older change can never revive a deleted pair.  The
    window and the de-duplication share one shuffle on the pair.
    """
    c = changes.where(F.col("_change_type") != "update_preimage")
    if version is not None:
        c = c.where(F.col("_commit_version") <= F.lit(version))
    top = F.max("_commit_version").over(Window.partitionBy(*PAIR))
    return c.withColumn("_top", top).where(F.col("_commit_version") == F.col("_top")).drop("_top").dropDuplicates()


def live_rows(changes: DataFrame, version: int | None = None) -> DataFrame:
    """Live gold rows as of ``version`` (all versions when ``None``), with their commit."""
    return pair_state(changes, version).where(F.col("_change_type").isin(*LIVE_TYPES))


def gold_as_of_version(changes: DataFrame, version: int) -> DataFrame:
    """The gold item table as it stood after commit ``version``."""
    cols = ["search_id"] + [c for c in GOLD_COLUMNS if c != "search_id"]
    return live_rows(changes, version).select(*cols)


def index_as_of(changes: DataFrame, version: int | None = None) -> DataFrame:
    """The search index as of ``version``: one row per live key, smallest path then text."""
    return index_rows(live_rows(changes, version)).select(*INDEX_COLUMNS)


def index_with_commit(changes: DataFrame, version: int | None = None) -> DataFrame:
    """Index rows plus ``set_at``, the commit time of the version that decided each row."""
    live = live_rows(changes, version)
    return (
        live.groupBy("search_id")
        .agg(F.min(F.struct("path", "text", "id", "content_hash", "_commit_timestamp")).alias("k"))
        .select(
            "search_id",
            F.col("k.id").alias("id"),
            F.col("k.text").alias("text"),
            F.col("k.path").alias("path"),
            F.col("k.content_hash").alias("content_hash"),
            F.col("k._commit_timestamp").alias("set_at"),
        )
    )


def change_summary(changes: DataFrame) -> DataFrame:
    """Per commit: inserted, updated and deleted rows, and keys and paths touched.

    Exact repeats are dropped with converted bytes replaced by their SHA-256,
    so the de-duplicating shuffle carries hashes, not file bytes.
    """
    return (
        changes.withColumn("converted_content", F.sha2("converted_content", 256))
        .dropDuplicates()
        .groupBy(F.col("_commit_version").alias("commit_version"))
        .agg(
            F.max("_commit_timestamp").alias("commit_timestamp"),
            F.count(F.when(F.col("_change_type") == "insert", 1)).alias("n_inserts"),
            F.count(F.when(F.col("_change_type") == "update_postimage", 1)).alias("n_updates"),
            F.count(F.when(F.col("_change_type") == "delete", 1)).alias("n_deletes"),
            F.count_distinct("search_id").alias("n_keys"),
            F.count_distinct("path").alias("n_paths"),
        )
    )


def net_changes(changes: DataFrame, from_version: int, to_version: int) -> DataFrame:
    """What the index must apply to go from ``from_version`` to ``to_version``."""
    old = index_as_of(changes, from_version)
    new = index_as_of(changes, to_version)
    return change_feed(old, new, "search_id").select(
        "search_id", F.col("change_type").alias("change"), "id", "text", "path", "content_hash"
    )


def outdated_items(gold: DataFrame, current_files: DataFrame) -> DataFrame:
    """Index items to drop or repoint because their file was deleted or overwritten.

    ``gold`` holds an index's items and ``current_files`` the ``path,
    content_hash`` of the folder's current files.  A key without a current file
    is a ``delete``; one whose path or text comes from another copy now is an
    ``update``.  The new ``id`` and ``content_hash`` are returned too, so that
    the index can be changed without gold.
    """
    live = current_files.select("path", "content_hash", F.lit(True).alias("_live")).distinct()
    row = F.struct("path", "text", "id", "content_hash")
    keys = gold.join(live, ["path", "content_hash"], "left").groupBy("search_id").agg(
        F.min(row).alias("old"), F.min(F.when(F.col("_live"), row)).alias("new")
    )
    same = F.struct("old.path", "old.text").eqNullSafe(F.struct("new.path", "new.text"))
    return keys.where(F.col("new").isNull() | ~same).select(
        "search_id",
        F.when(F.col("new").isNull(), "delete").otherwise("update").alias("change"),
        F.col("old.path").alias("old_path"),
        "new.path", "new.text", "new.id", "new.content_hash",
    )


LIVE_ROWS_SQL = """
WITH c AS (
  SELECT DISTINCT * FROM gold_changes WHERE _change_type <> 'update_preimage' AND _commit_version <= {version}
), t AS (
  SELECT *, max(_commit_version) OVER (PARTITION BY search_id, path) AS top FROM c
)
SELECT * EXCLUDE (top) FROM t WHERE _commit_version = top AND _change_type IN ('insert', 'update_postimage')
"""

GOLD_AS_OF_VERSION_SQL = """
WITH c AS (
  SELECT DISTINCT * FROM gold_changes WHERE _change_type <> 'update_preimage' AND _commit_version <= {version}
), t AS (
  SELECT *, max(_commit_version) OVER (PARTITION BY search_id, path) AS top FROM c
)
SELECT search_id, content_hash, path, converted_content, id, type, page_id, page_number, text
FROM t WHERE _commit_version = top AND _change_type IN ('insert', 'update_postimage')
"""

INDEX_SYNC_SQL = """
WITH live AS ({live}), r AS (
  SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY path, text) AS rn FROM live
)
SELECT search_id, id, text, path, content_hash FROM r WHERE rn = 1
"""

CHANGE_SUMMARY_SQL = """
SELECT _commit_version AS commit_version, max(_commit_timestamp) AS commit_timestamp,
       count(*) FILTER (WHERE _change_type = 'insert') AS n_inserts,
       count(*) FILTER (WHERE _change_type = 'update_postimage') AS n_updates,
       count(*) FILTER (WHERE _change_type = 'delete') AS n_deletes,
       count(DISTINCT search_id) AS n_keys, count(DISTINCT path) AS n_paths
FROM (SELECT DISTINCT * FROM gold_changes) GROUP BY _commit_version
"""


def gold_as_of_version_sql(version: int) -> str:
    return GOLD_AS_OF_VERSION_SQL.format(version=version)


def index_sync_sql(version: int | None = None) -> str:
    v = "(SELECT max(_commit_version) FROM gold_changes)" if version is None else str(version)
    return INDEX_SYNC_SQL.format(live=GOLD_AS_OF_VERSION_SQL.format(version=v))


def net_changes_sql(from_version: int, to_version: int) -> str:
    return f"""
WITH a AS ({index_sync_sql(from_version)}), b AS ({index_sync_sql(to_version)})
SELECT coalesce(b.search_id, a.search_id) AS search_id,
       CASE WHEN a.search_id IS NULL THEN 'insert' WHEN b.search_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       CASE WHEN b.search_id IS NULL THEN a.id ELSE b.id END AS id,
       CASE WHEN b.search_id IS NULL THEN a.text ELSE b.text END AS text,
       CASE WHEN b.search_id IS NULL THEN a.path ELSE b.path END AS path,
       CASE WHEN b.search_id IS NULL THEN a.content_hash ELSE b.content_hash END AS content_hash
FROM a FULL OUTER JOIN b ON a.search_id = b.search_id
WHERE a.search_id IS NULL OR b.search_id IS NULL
   OR a.id IS DISTINCT FROM b.id OR a.text IS DISTINCT FROM b.text
   OR a.path IS DISTINCT FROM b.path OR a.content_hash IS DISTINCT FROM b.content_hash
"""


def change_feed(old: DataFrame, new: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows inserted, updated or deleted between two snapshots keyed by ``key``.

    Each snapshot must hold one row per key.  Values compare NULL-safely;
    ``change_type`` is ``insert``, ``update`` or ``delete``, and the row
    carries the new values (the old ones for deletes).
    """
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in new.columns if c not in keys]
    o = old.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in values], F.lit(True).alias("_in_old"))
    n = new.select(*keys, *values, F.lit(True).alias("_in_new"))
    joined = o.join(n, keys, "full_outer")
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("insert"))
        .when(F.col("_in_new").isNull(), F.lit("delete"))
        .when(~same, F.lit("update"))
    )
    picked = [F.when(F.col("_in_new").isNull(), F.col(f"_old_{c}")).otherwise(F.col(c)).alias(c) for c in values]
    return joined.select(*keys, *picked, change.alias("change_type")).where(F.col("change_type").isNotNull())


def live_rows_sql(version: int | None = None) -> str:
    v = "(SELECT max(_commit_version) FROM gold_changes)" if version is None else str(version)
    return LIVE_ROWS_SQL.format(version=v)
