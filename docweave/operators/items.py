"""Parser output turned into items: the gold layer and its diagnostics.

Everything here is row-wise (projections, array functions, explode) until the
final aggregations, so gold itself needs no shuffle and no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions.items import PARTS, parsed_variant, with_item_arrays
from docweave.functions.keys import search_id
from docweave.functions.text import clean_text
from docweave.schemas import GOLD_COLUMNS, ITEM_FIELDS


def _tag(arr: Column, name: str) -> Column:
    """Add the source array name and 0-based position to every item."""
    return F.transform(
        F.coalesce(arr, F.array()),
        lambda x, i: F.struct(
            F.lit(name).alias("array"),
            i.alias("position"),
            *[x[f].alias(f) for f in ITEM_FIELDS],
            x["content"].alias("content"),
        ),
    )


def tagged_items(df: DataFrame, parsed_col: str = "parsed") -> DataFrame:
    """Add ``items``: elements then pages, each item tagged with array and position."""
    with_arrays = with_item_arrays(df, parsed_col)
    return with_arrays.withColumn("items", F.concat(_tag(F.col("elements"), "elements"), _tag(F.col("pages"), "pages")))


def parsed_items(silver: DataFrame) -> DataFrame:
    """One typed record per element or page, raw content, before any cleaning."""
    return (
        tagged_items(silver)
        .select("content_hash", "path", F.explode("items").alias("item"))
        .select(
            "content_hash",
            "path",
            "item.array",
            "item.position",
            *[f"item.{f}" for f in ITEM_FIELDS],
            "item.content",
        )
    )


def _ensure_converted(df: DataFrame) -> DataFrame:
    if "converted_content" in df.columns:
        return df
    return df.withColumn("converted_content", F.lit(None).cast("binary"))


def file_index(silver: DataFrame, keep_origin: bool = False, strict: bool = False) -> DataFrame:
    """Gold layer: one row per item with non-NULL cleaned text and a stable key.

    Works on batch and streaming DataFrames alike.  With ``keep_origin`` the
    source array name is kept as column ``array``.  ``strict=True`` drops a
    whole document when either array is missing.
    """
    df = tagged_items(_ensure_converted(silver))
    if strict:
        df = df.where(F.col("elements").isNotNull() & F.col("pages").isNotNull())
    exploded = df.select(
        "content_hash", "path", "converted_content", F.explode("items").alias("item")
    ).select(
        "content_hash",
        "path",
        "converted_content",
        *[F.col(f"item.{f}").alias(f) for f in ITEM_FIELDS],
        F.col("item.array").alias("array"),
        clean_text(F.col("item.content")).alias("text"),
    )
    gold = exploded.where(F.col("text").isNotNull()).withColumn("search_id", search_id())
    cols = GOLD_COLUMNS + (["array"] if keep_origin else [])
    return gold.select(*cols)


def parse_outcomes(silver: DataFrame) -> DataFrame:
    """Per parsed row: elements and pages returned, searchable items, and a status.

    Invalid JSON is ``null_parse``; valid JSON lacking a document object is
    ``no_document``.
    """
    parsed = parsed_variant(F.col("parsed"), silver.schema["parsed"].dataType)
    doc = F.try_variant_get(parsed, "$.document", "map<string, variant>")
    df = with_item_arrays(silver).withColumn("_has_doc", doc.isNotNull())
    items_ = F.concat(F.coalesce(F.col("elements"), F.array()), F.coalesce(F.col("pages"), F.array()))
    n_items = F.size(F.filter(items_, lambda x: clean_text(x["content"]).isNotNull()))
    status = (
        F.when(F.col("_has_doc"), F.when(n_items == 0, F.lit("empty")).otherwise(F.lit("ok")))
        .when(parsed.isNull(), F.lit("null_parse"))
        .otherwise(F.lit("no_document"))
    )
    counted = F.col("status").isin("ok", "empty")
    return (
        df.select("content_hash", "path", "elements", "pages", n_items.alias("n_items"), status.alias("status"))
        .select(
            "content_hash",
            "path",
            F.when(counted, F.size(F.coalesce("elements", F.array()))).otherwise(0).cast("int").alias("n_elements"),
            F.when(counted, F.size(F.coalesce("pages", F.array()))).otherwise(0).cast("int").alias("n_pages"),
            F.when(counted, F.col("n_items")).otherwise(0).cast("int").alias("n_items"),
            "status",
        )
    )


def document_stats(silver: DataFrame) -> DataFrame:
    """Per distinct parsed file: searchable items from elements and pages and their characters."""
    # Converted bytes play no part in the counts; de-duplicate on their hash.
    dedup = _ensure_converted(silver).withColumn("converted_content", F.sha2("converted_content", 256)).dropDuplicates()
    gold = file_index(dedup.withColumn("converted_content", F.lit(None).cast("binary")), keep_origin=True)
    per_file = gold.groupBy("content_hash", "path").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count(F.when(F.col("array") == "elements", 1)).alias("n_element_items"),
        F.count(F.when(F.col("array") == "pages", 1)).alias("n_page_items"),
        F.sum(F.char_length("text")).alias("n_chars"),
        F.count_distinct("search_id").alias("n_search_ids"),
    )
    keys = dedup.select("content_hash", "path").distinct()
    return keys.join(per_file, ["content_hash", "path"], "left").select(
        "content_hash",
        "path",
        F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("n_element_items", F.lit(0)).cast("long").alias("n_element_items"),
        F.coalesce("n_page_items", F.lit(0)).cast("long").alias("n_page_items"),
        F.coalesce("n_chars", F.lit(0)).cast("long").alias("n_chars"),
        F.coalesce("n_search_ids", F.lit(0)).cast("long").alias("n_search_ids"),
    )


def file_texts(silver: DataFrame) -> DataFrame:
    """The whole text of each parsed file, for people and models that need more than its fragments.

    The cleaned texts of a file's elements are joined in reading order; pages serve only
    where no element has text, since they repeat it.  Of several parser results for one
    file the longest text counts, then the smallest.  A file without text has a null
    ``text`` and no items.
    """
    def texts(items_: str) -> Column:
        return F.filter(F.transform(F.coalesce(items_, F.array()), lambda x: clean_text(x["content"])), lambda t: t.isNotNull())

    own = with_item_arrays(silver).select("content_hash", "path", texts("elements").alias("e"), texts("pages").alias("p"))
    chosen = own.select("content_hash", "path", F.when(F.size("e") > 0, F.col("e")).otherwise(F.col("p")).alias("texts"))
    joined = chosen.select("content_hash", "path", F.size("texts").alias("n_items"), F.array_join("texts", "\n\n").alias("text"))
    best = F.min(F.when(F.col("n_items") > 0, F.struct((-F.char_length("text")).alias("order"), "text", "n_items")))
    return joined.groupBy("content_hash", "path").agg(best.alias("best")).select(
        "content_hash", "path", "best.text", F.coalesce("best.n_items", F.lit(0)).alias("n_items")
    )


def item_key_collisions(gold: DataFrame) -> DataFrame:
    """Search keys held by several gold rows, with the row the index keeps."""
    return (
        gold.groupBy("search_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("path").alias("n_paths"),
            F.count_distinct("text").alias("n_texts"),
            F.min(F.struct("path", "text")).alias("kept"),
        )
        .where(F.col("n_rows") >= 2)
        .select(
            "search_id",
            "n_rows",
            "n_paths",
            "n_texts",
            F.col("kept.path").alias("kept_path"),
            F.col("kept.text").alias("kept_text"),
        )
    )


def index_rows(gold: DataFrame) -> DataFrame:
    """One row per search key: the row with the smallest path, then smallest text.

    Strings compare in code-point order.  ``min`` over a struct combines
    map-side, so a key shared by thousands of paths costs one partial row per
    task.
    """
    return (
        gold.groupBy("search_id")
        .agg(F.min(F.struct("path", "text", "id", "content_hash")).alias("kept"))
        .select(
            "search_id",
            F.col("kept.id").alias("id"),
            F.col("kept.text").alias("text"),
            F.col("kept.path").alias("path"),
            F.col("kept.content_hash").alias("content_hash"),
        )
    )


__all__ = [
    "PARTS",
    "document_stats",
    "file_index",
    "file_texts",
    "index_rows",
    "item_key_collisions",
    "parse_outcomes",
    "parsed_items",
    "tagged_items",
]


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, over a view named parsed_files.
# ---------------------------------------------------------------------------

_WS_RE = r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# The whitespace set as DuckDB characters, for trim.
_WS_SQL_CHARS = "||".join(
    f"chr({c})"
    for c in [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
)
_SCALAR_JSON = "('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN', 'VARCHAR')"

# Items of every row of {source}: row number, array (0 elements, 1 pages),
# 1-based position, typed fields and raw content, following the JSON rules of
# the reader above.
_ITEMS_SQL = """
WITH src AS (
  SELECT row_number() OVER () AS rid, content_hash, path, converted_content, parsed FROM {source}
), doc AS (
  SELECT *, CASE WHEN json_valid(parsed) THEN json_extract(parsed, '$.document') END AS d FROM src
), parts AS (
  SELECT rid, content_hash, path, converted_content, 0 AS part, json_extract(d, '$.elements') AS a FROM doc
  UNION ALL
  SELECT rid, content_hash, path, converted_content, 1 AS part, json_extract(d, '$.pages') AS a FROM doc
), arrays AS (
  SELECT *, CASE json_type(a)
      WHEN 'ARRAY' THEN CASE WHEN json_array_length(a) = 0
                               OR list_bool_and(list_transform(json_extract(a, '$[*]'), lambda e: json_type(e) = 'OBJECT'))
                             THEN json_extract(a, '$[*]') END
      WHEN 'OBJECT' THEN [a]
    END AS members
  FROM parts
), items AS (
  SELECT rid, content_hash, path, converted_content, part, u.e, u.pos
  FROM arrays, unnest(members) WITH ORDINALITY AS u(e, pos)
)
SELECT rid, content_hash, path, converted_content, part, pos,
  CASE WHEN json_type(e, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.id') AS BIGINT) END AS id,
  CASE WHEN json_type(e, '$.type') IN {scalar} THEN json_extract_string(e, '$.type') END AS type,
  CASE WHEN json_type(e, '$.page_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.page_id') AS BIGINT) END AS page_id,
  CASE WHEN json_type(e, '$.page_number') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(e, '$.page_number') AS INTEGER) END AS page_number,
  CASE WHEN json_type(e, '$.content') IN {scalar} THEN json_extract_string(e, '$.content') END AS content
FROM items
"""

_GOLD_SQL = """
WITH typed AS ({items}), cleaned AS (
  SELECT *, nullif(trim(regexp_replace(content, '{ws}+\\n', chr(10), 'g'), {chars}), '') AS text FROM typed
)
SELECT rid, part, pos, content_hash, path, converted_content, id, type, page_id, page_number,
       lower(sha256(concat_ws('|', content_hash, coalesce(CAST(id AS VARCHAR), '_'), coalesce(type, '_'),
              coalesce(CAST(page_id AS VARCHAR), '_'), coalesce(CAST(page_number AS VARCHAR), '_')))) AS search_id,
       text
FROM cleaned WHERE text IS NOT NULL
"""


def _items_sql(source: str = "parsed_files") -> str:
    return _ITEMS_SQL.format(source=source, scalar=_SCALAR_JSON)


def _gold_sql(source: str = "parsed_files") -> str:
    return _GOLD_SQL.format(items=_items_sql(source), ws=_WS_RE, chars=_WS_SQL_CHARS)


FILE_INDEX_SQL = f"""
SELECT content_hash, path, converted_content, id, type, page_id, page_number, search_id, text
FROM ({_gold_sql()})
"""

PARSED_ITEMS_SQL = f"""
SELECT content_hash, path, CASE part WHEN 0 THEN 'elements' ELSE 'pages' END AS array,
       CAST(pos - 1 AS INTEGER) AS position, id, type, page_id, page_number, content
FROM ({_items_sql()})
"""

INDEX_BUILD_SQL = f"""
WITH g AS ({_gold_sql()}),
r AS (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY path, text) AS rn FROM g)
SELECT search_id, id, text, path, content_hash FROM r WHERE rn = 1
"""

ITEM_KEY_COLLISIONS_SQL = f"""
WITH g AS ({_gold_sql()}),
k AS (SELECT search_id, count(*) AS n_rows, count(DISTINCT path) AS n_paths, count(DISTINCT text) AS n_texts,
             min(path) AS kept_path
      FROM g GROUP BY search_id HAVING count(*) >= 2)
SELECT k.search_id, n_rows, n_paths, n_texts, kept_path,
       (SELECT min(text) FROM g WHERE g.search_id = k.search_id AND g.path = k.kept_path) AS kept_text
FROM k
"""

DOCUMENT_STATS_SQL = f"""
WITH g AS ({_gold_sql("(SELECT DISTINCT * FROM parsed_files)")}),
per AS (SELECT content_hash, path, count(*) AS n_items,
               count(*) FILTER (WHERE part = 0) AS n_element_items,
               count(*) FILTER (WHERE part = 1) AS n_page_items,
               sum(length(text)) AS n_chars, count(DISTINCT search_id) AS n_search_ids
        FROM g GROUP BY content_hash, path),
keys AS (SELECT DISTINCT content_hash, path FROM parsed_files)
SELECT keys.content_hash, keys.path,
       coalesce(n_items, 0) AS n_items, coalesce(n_element_items, 0) AS n_element_items,
       coalesce(n_page_items, 0) AS n_page_items, coalesce(n_chars, 0) AS n_chars,
       coalesce(n_search_ids, 0) AS n_search_ids
FROM keys LEFT JOIN per ON keys.content_hash = per.content_hash AND keys.path = per.path
"""

FILE_TEXTS_SQL = f"""
WITH g AS ({_gold_sql()}),
per AS (SELECT rid, content_hash, path, part, string_agg(text, chr(10) || chr(10) ORDER BY pos) AS text, count(*) AS n_items
        FROM g GROUP BY ALL),
own AS (SELECT * FROM per QUALIFY part = min(part) OVER (PARTITION BY rid)),
best AS (SELECT * FROM own
         QUALIFY row_number() OVER (PARTITION BY content_hash, path ORDER BY length(text) DESC, text, n_items) = 1)
SELECT k.content_hash, k.path, best.text, CAST(coalesce(best.n_items, 0) AS INTEGER) AS n_items
FROM (SELECT DISTINCT content_hash, path FROM parsed_files) k
LEFT JOIN best ON k.content_hash = best.content_hash AND k.path = best.path
"""

PARSE_OUTCOMES_SQL = f"""
WITH src AS (SELECT row_number() OVER () AS rid, content_hash, path, parsed FROM parsed_files),
it AS ({_items_sql()}),
g AS ({_gold_sql()}),
counts AS (SELECT rid, count(*) FILTER (WHERE part = 0) AS n_el, count(*) FILTER (WHERE part = 1) AS n_pg
           FROM it GROUP BY rid),
kept AS (SELECT rid, count(*) AS n_items FROM g GROUP BY rid),
st AS (
  SELECT src.rid, src.content_hash, src.path,
    CASE WHEN parsed IS NULL OR NOT json_valid(parsed) THEN 'null_parse'
         WHEN coalesce(json_type(parsed, '$.document'), '') <> 'OBJECT' THEN 'no_document'
         WHEN coalesce(kept.n_items, 0) = 0 THEN 'empty' ELSE 'ok' END AS status,
    coalesce(counts.n_el, 0) AS n_el, coalesce(counts.n_pg, 0) AS n_pg, coalesce(kept.n_items, 0) AS n_it
  FROM src LEFT JOIN counts ON src.rid = counts.rid LEFT JOIN kept ON src.rid = kept.rid
)
SELECT content_hash, path,
  CAST(CASE WHEN status IN ('ok', 'empty') THEN n_el ELSE 0 END AS INTEGER) AS n_elements,
  CAST(CASE WHEN status IN ('ok', 'empty') THEN n_pg ELSE 0 END AS INTEGER) AS n_pages,
  CAST(CASE WHEN status IN ('ok', 'empty') THEN n_it ELSE 0 END AS INTEGER) AS n_items,
  status
FROM st
"""
