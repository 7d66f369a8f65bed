"""Passages whose borders depend on the words themselves, so that an edit moves only those next to it.

A passage ends after each word whose hash falls in a small range, about one in 128.
When a file is overwritten, passages that both versions have keep their stored vectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.functions.keys import content_hash
from docweave.operators.retrieval import HASHED_TERMS, TextEncoder, embed_with, words
from docweave.plans.joins import join_in_place, with_row_identity

#: A passage ends after a word whose SHA-256 begins with one of these.
BORDERS = ("00", "01")
TEXT_FILES = r"\.(txt|md)$"


def cut_at_borders(found: Column) -> Column:
    """The passages of a list of words, as ``array<struct<text, n_words>>``."""
    is_border = F.transform(found, lambda w: F.substring(F.sha2(w, 256), 1, 2).isin(*BORDERS))
    inner = F.filter(F.transform(is_border, lambda border, i: F.when(border, i + 1)), lambda i: i.isNotNull())
    ends = F.array_distinct(F.concat(inner, F.array(F.size(found))))
    ranges = F.arrays_zip(F.concat(F.array(F.lit(0)), ends).alias("start"), ends.alias("end"))
    pieces = F.transform(F.filter(ranges, lambda r: r["end"] > r["start"]), lambda r: F.slice(found, r["start"] + 1, r["end"] - r["start"]))
    return F.transform(pieces, lambda p: F.struct(F.array_join(p, " ").alias("text"), F.size(p).alias("n_words")))


def last_two_versions(stored: DataFrame) -> DataFrame:
    """``_file, _row, current`` of each path's newest version and of the one before it.

    Versions are ordered by time, then hash; exact repeats are one version.
    """
    listing = stored.select("path", F.struct("modificationTime", content_hash("content").alias("hash")).alias("version"), "_file", "_row")
    versions = listing.groupBy("path", "version").agg(F.min(F.struct("_file", "_row")).alias("at")).checkpoint()
    newest = versions.groupBy("path").agg(F.max("version").alias("newest"))
    earlier = versions.join(newest, "path").where(F.col("version") < F.col("newest"))
    before = earlier.groupBy("path").agg(F.max_by("at", "version").alias("at"))
    current = versions.groupBy("path").agg(F.max_by("at", "version").alias("at"))
    return current.select("at.*", F.lit(True).alias("current")).unionByName(before.select("at.*", F.lit(False).alias("current")))


def passage_updates(files: DataFrame) -> DataFrame:
    """What overwriting did to the passages of the folder's text files.

    One row per file and distinct passage text of its current or its previous version:
    ``doc_uri, text, change, n_words``.  ``change`` is ``embed`` for a passage that only the
    current version has, ``drop`` for one that only the previous has, else ``keep``.  A
    version that is missing or not valid UTF-8 has no passages.  File contents are cut where
    they are stored; only passages are shuffled.
    """
    stored = with_row_identity(files.where(F.lower("path").rlike(TEXT_FILES)))
    chosen = join_in_place(stored, last_two_versions(stored))
    texts = chosen.select("path", "current", F.col("content").cast("string").alias("text")).where(F.is_valid_utf8("text"))
    # The words are a column of their own before they are cut, so that each text is split once.
    split = texts.select("path", "current", words(F.col("text")).alias("found"))
    passages = split.select("path", "current", F.explode(cut_at_borders(F.col("found"))).alias("p"))
    both = passages.groupBy(F.col("path").alias("doc_uri"), "p.text").agg(
        F.bool_or("current").alias("now"), F.bool_or(~F.col("current")).alias("before"), F.first("p.n_words").alias("n_words"))
    change = F.when(~F.col("before"), "embed").when(~F.col("now"), "drop").otherwise("keep")
    return both.select("doc_uri", "text", change.alias("change"), "n_words")


def refresh_vectors(updates: DataFrame, stored: DataFrame, encoder: TextEncoder = HASHED_TERMS) -> DataFrame:
    """``doc_uri, text, embedding`` of all current passages, embedding only those that ``stored`` lacks."""
    current = updates.where("change != 'drop'").select("doc_uri", "text").join(stored, ["doc_uri", "text"], "left")
    fresh = embed_with(encoder, current.where("embedding is null").drop("embedding"))
    return current.where("embedding is not null").unionByName(fresh)


def passage_updates_sql() -> str:
    """The result of :func:`passage_updates` over ``landing_files``, in DuckDB SQL."""
    from docweave.operators.items import _WS_RE

    return f"""
WITH v AS (
  SELECT DISTINCT path, modificationTime, lower(sha256(content)) AS hash, content FROM landing_files
  WHERE regexp_matches(lower(path), '\\.(txt|md)$')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY modificationTime DESC, hash DESC) AS age FROM v
), t AS (
  SELECT path, age, list_filter(regexp_split_to_array(try(decode(content)), '{_WS_RE}+'), lambda x: x <> '') AS words
  FROM r WHERE age <= 2
), w AS (
  SELECT path, age, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM t WHERE len(words) > 0
), b AS (
  SELECT *, count(*) FILTER (WHERE substr(sha256(word), 1, 2) IN ('00', '01'))
              OVER (PARTITION BY path, age ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS passage FROM w
), p AS (
  SELECT path, age, string_agg(word, ' ' ORDER BY i) AS text, count(*) AS n FROM b GROUP BY path, age, passage
)
SELECT path AS doc_uri, text, CASE WHEN min(age) = 2 THEN 'drop' WHEN max(age) = 1 THEN 'embed' ELSE 'keep' END AS change,
       CAST(any_value(n) AS INTEGER) AS n_words
FROM p GROUP BY path, text
"""
