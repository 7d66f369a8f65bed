"""Retrieval over both knowledge sources: the folder's text files and the index.

* :func:`file_passages` cuts current text files into overlapping word windows;
* :func:`knowledge_corpus` unions them with index items as one corpus;
* :func:`embed_text` adds a vector per text (hashed term counts by default,
  after Weinberger et al., 2009; a model can be plugged in);
* :func:`retrieve_context` ranks passages per question inside its collection;
* :func:`answer_questions` extracts a cited answer from the retrieved passages;
* :func:`retrieval_hit_rate` measures how often planted passages are found.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.functions.keys import content_hash
from docweave.functions.text import WS_CLASS, is_blank
from docweave.operators.search import item_scope, blocked_top_k, collection_scope, latest_questions
from docweave.plans.joins import bounded_broadcast, join_in_place, with_row_identity
from docweave.session import ship_package

# Passage sizing: 200 words, consecutive passages sharing 40.
MAX_WORDS = 200
OVERLAP = 40
# Hashed term-count encoder: name and width recorded with every index.
HASHING_ENCODER = "hashed-terms"
HASHING_DIM = 256
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# Benchmark keys up to this number are sent to the documents, about 30 bytes each; beyond it the join shuffles.
BROADCAST_KEYS = 1_000_000


def words(text: Column) -> Column:
    """Maximal runs of non-whitespace characters (zero-width space is not whitespace)."""
    return F.filter(F.split(text, WS_CLASS + "+"), lambda w: w != F.lit(""))


def passages(doc_words: Column, max_words: int = MAX_WORDS, overlap: int = OVERLAP) -> Column:
    """``array<struct<passage_index, text, n_words>>`` of overlapping word windows.

    Passage ``i`` holds words ``i*step`` up to ``i*step + max_words - 1``;
    the last passage is the first that reaches the final word.  Pass a column
    reference, not an expression: the lambda reads it once per passage.
    """
    step = max_words - overlap
    n = F.size(doc_words)
    count = F.when(n <= 0, F.lit(0)).when(n <= max_words, F.lit(1)).otherwise(
        F.ceil((n - F.lit(max_words)) / F.lit(step)).cast("int") + 1
    )
    return F.when(
        count > 0,
        F.transform(
            F.sequence(F.lit(0), count - 1),
            lambda i: F.struct(
                i.cast("int").alias("passage_index"),
                F.array_join(F.slice(doc_words, i * step + 1, max_words), " ").alias("text"),
                F.size(F.slice(doc_words, i * step + 1, max_words)).cast("int").alias("n_words"),
            ),
        ),
    ).otherwise(F.array())


def file_passages(files: DataFrame, max_words: int = MAX_WORDS, overlap: int = OVERLAP) -> DataFrame:
    """The folder's current ``.txt`` and ``.md`` files as overlapping word passages.

    Only valid UTF-8 files qualify.  The current version of each path is
    decided from keys alone and one stored row per path is picked where it is
    stored, so file text is decoded and cut where it is read and never shuffled.
    """
    stored = with_row_identity(files).where(F.lower(F.col("path")).rlike(r"\.(txt|md)$"))
    version = F.struct("modificationTime", content_hash("content").alias("content_hash"))
    newest = stored.groupBy("path").agg(F.max_by(F.struct("_file", "_row"), version).alias("at"))
    chosen = join_in_place(stored, newest.select("at.*"))
    decoded = chosen.select("path", F.col("content").cast("string").alias("text")).where(F.is_valid_utf8("text"))
    doc_words = decoded.select("path", words(F.col("text")).alias("w"))
    return (
        doc_words.select("path", F.explode(passages(F.col("w"), max_words, overlap)).alias("p"))
        .select(F.col("path").alias("doc_uri"), "p.passage_index", "p.text", "p.n_words")
    )


def union_sources(
    sources: list[tuple[str, DataFrame, str, Column | str, str]], carried: tuple[str, ...] = ()
) -> DataFrame:
    """Present several knowledge sources as one corpus.

    Each source is ``(name, df, uri_col, passage_id, text_col)``; every row
    becomes ``source, doc_uri, passage_id, text`` and all rows are kept.
    Columns named in ``carried`` exist in every source and follow unchanged.
    """
    parts = []
    for name, df, uri_col, passage_id, text_col in sources:
        pid = F.col(passage_id) if isinstance(passage_id, str) else passage_id
        parts.append(
            df.select(
                F.lit(name).alias("source"),
                F.col(uri_col).alias("doc_uri"),
                pid.cast("string").alias("passage_id"),
                F.col(text_col).alias("text"),
                *carried,
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def knowledge_corpus(file_passages_df: DataFrame, index: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """One corpus of the folder's passages and the index's items, each naming its source."""
    passage_id = F.concat(F.col("doc_uri"), F.lit("#"), F.col("passage_index").cast("string"))
    return union_sources(
        [
            ("files", file_passages_df, "doc_uri", passage_id, "text"),
            ("index", index, "path", "search_id", "text"),
        ],
        carried,
    )


# ---------------------------------------------------------------------------
# Embedding
# ---------------------------------------------------------------------------

# A model encoder maps a batch of texts to a (rows x dim) float matrix.
Encoder = Callable[[pd.Series], np.ndarray]


def _term_buckets(text: Column, dim: int) -> Column:
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    return F.transform(tokens, lambda t: F.pmod(F.xxhash64(t), F.lit(dim)).cast("int"))


def embed_text(
    df: DataFrame,
    text_col: str = "text",
    out_col: str = "embedding",
    dim: int = HASHING_DIM,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Add a vector per text.

    By default texts are tokenised and hashed into ``dim`` buckets on the JVM,
    and only the bucket counting runs in an Arrow-batched pandas UDF.  A model
    ``encoder`` replaces both and is called once per Arrow batch.
    """
    ship_package(df.sparkSession)
    if encoder is None:

        @F.pandas_udf("array<float>")
        def count(buckets: pd.Series) -> pd.Series:
            return pd.Series(
                [np.bincount(np.asarray(b, dtype=np.int64), minlength=dim).astype(np.float32) for b in buckets]
            )

        return df.withColumn(out_col, count(_term_buckets(F.col(text_col), dim)))

    @F.pandas_udf("array<float>")
    def encode(texts: pd.Series) -> pd.Series:
        matrix = encoder(texts.fillna(""))
        return pd.Series([np.asarray(r, dtype=np.float32) for r in matrix])

    return df.withColumn(out_col, encode(F.col(text_col)))


@dataclass(frozen=True)
class TextEncoder:
    """An embedding model by the name and vector size that an index records; without ``encode``, hashed terms."""

    name: str
    dim: int
    encode: Encoder | None = None


def count_trigrams(texts: pd.Series) -> np.ndarray:
    """Counts of three consecutive characters, hashed into 256 places; a blank text counts none."""
    out = np.zeros((len(texts), 256), dtype=np.float32)
    for row, text in zip(out, texts):
        words = " ".join(text.lower().split())
        if words:
            c = np.frombuffer(f" {words} ".encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
            row += np.bincount((961 * c[:-2] + 31 * c[1:-1] + c[2:]) % 256, minlength=256)
    return out


HASHED_TERMS = TextEncoder(HASHING_ENCODER, HASHING_DIM)
TRIGRAMS = TextEncoder("character-trigrams", 256, count_trigrams)


def embed_with(encoder: TextEncoder, df: DataFrame) -> DataFrame:
    """Add ``embedding``, the vector of ``text``."""
    return embed_text(df, "text", "embedding", encoder.dim, encoder.encode)


# ---------------------------------------------------------------------------
# Retrieval, context and answers
# ---------------------------------------------------------------------------


def retrieve_context(
    questions: DataFrame, assistants: DataFrame, corpus: DataFrame, k: int = 5, instructions: str | None = None,
    encoder: TextEncoder = HASHED_TERMS,
) -> DataFrame:
    """Per question, the ``k`` best passages of its collection's corpus and their context.

    Questions and passages are matched within the collection's volume.  A
    corpus with an ``embedding`` column keeps those vectors, which ``encoder``
    must have made; only the questions are then embedded.  ``context`` starts with the collection's
    answering instructions (or ``instructions`` when given) and lists the
    passages in rank order, each with its source and URI.
    """
    scopes = collection_scope(assistants).join(
        assistants.select("collection_id", F.col("instructions").alias("_instructions")), "collection_id"
    )
    asked = (
        latest_questions(questions)
        .drop("instructions")
        .where(~is_blank(F.col("text")))
        .join(scopes, "collection_id")
        .where(F.col("scope").isNotNull())
    )
    usable = F.exists("embedding", lambda x: x != 0)
    docs = corpus.withColumn("scope", item_scope("doc_uri")).where(F.col("scope").isNotNull())
    embedded = docs if "embedding" in corpus.columns else embed_with(encoder, docs)
    hits = blocked_top_k(
        embedded.where(usable).select(F.col("passage_id").alias("item_id"), F.col("embedding").alias("vec"), "scope"),
        embed_with(encoder, asked.drop("embedding")).where(usable).select(
            F.col("question_id").alias("query_id"), F.col("embedding").alias("vec"), "scope"
        ),
        k,
        ["scope"],
    )
    ranked = hits.join(
        docs.select(F.col("passage_id").alias("item_id"), "source", "doc_uri", "text"), "item_id"
    ).select(
        F.col("query_id").alias("question_id"),
        F.col("rank").cast("int").alias("rank"),
        "source",
        "doc_uri",
        F.col("item_id").alias("passage_id"),
        "text",
        "score",
    )
    entries = F.array_sort(F.collect_list(F.struct("rank", "source", "doc_uri", "passage_id", "text", "score")))
    given = F.lit(instructions) if instructions is not None else F.col("_instructions")
    header = F.when(F.length(F.coalesce(given, F.lit(""))) > 0, F.concat(given, F.lit("\n\n"))).otherwise(F.lit(""))
    context = F.concat(
        header,
        F.array_join(
            F.transform(
                "passages",
                lambda p: F.concat(
                    F.lit("["), p["rank"].cast("string"), F.lit("] ("), p["source"], F.lit(": "), p["doc_uri"],
                    F.lit(")\n"), p["text"],
                ),
            ),
            "\n\n",
        ),
    )
    return (
        ranked.groupBy("question_id")
        .agg(entries.alias("passages"))
        .join(asked.select("question_id", "collection_id", "_instructions"), "question_id")
        .select("question_id", "collection_id", F.size("passages").cast("int").alias("n_passages"), "passages",
                context.alias("context"))
    )


def answer_questions(ranked: DataFrame, questions: DataFrame) -> DataFrame:
    """An extractive answer per question, cited by passage rank.

    ``ranked`` holds the retrieved passages: ``question_id, collection_id,
    rank, path, text``.  The answer is the sentence sharing most terms with the
    question (earlier passages and sentences win ties), followed by its
    citation; ``citations`` lists every passage's path in rank order.  Each
    question's work is bounded by its ``k`` passages.
    """

    def terms(text: Column | str) -> Column:
        return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0))

    asked = latest_questions(questions).select("question_id", terms(F.coalesce("text", F.lit(""))).alias("q_terms"))
    found = ranked.groupBy("question_id", "collection_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "path", "text"))).alias("hits")
    )
    sentences = (
        found.join(asked, "question_id")
        .withColumn("citations", F.transform("hits", lambda h: F.struct(h["rank"].alias("n"), h["path"].alias("path"))))
        .select("question_id", "collection_id", "q_terms", "citations", F.explode("hits").alias("hit"))
        .select("*", F.posexplode(F.split("hit.text", r"(?<=[.!?])\s+|\n")).alias("pos", "sentence"))
        .where(F.length(F.trim("sentence")) > 0)
    )
    overlap = F.size(F.array_intersect(terms("sentence"), "q_terms"))
    return (
        sentences.groupBy("question_id", "collection_id")
        .agg(
            F.max_by(F.struct("sentence", "hit.rank"), F.struct(overlap, -F.col("hit.rank"), -F.col("pos"))).alias("best"),
            F.first("citations").alias("citations"),
        )
        .select(
            "question_id",
            "collection_id",
            F.concat(F.trim("best.sentence"), F.lit(" ["), F.col("best.rank").cast("string"), F.lit("]")).alias("answer"),
            "citations",
        )
    )


def retrieval_hit_rate(documents: DataFrame, benchmark: DataFrame, k: int = 10, shingle: int = 8) -> DataFrame:
    """How often the top ``k`` passages for a benchmark text come from a document holding it.

    Ground truth is found by an equi-join on hashed word shingles (the first
    ``shingle`` words of each benchmark text, or all of a shorter one, against
    every shingle of every document) and confirmed by substring match on
    whitespace-normalised text, so no document is compared with every
    benchmark item.
    """
    docs = documents.select(
        F.col("doc_id").cast("string").alias("doc_uri"), words(F.col("text")).alias("w")
    ).checkpoint(eager=True)
    bench = benchmark.select("item_id", words(F.col("text")).alias("bw")).where(F.size("bw") > 0)
    # A shingle key hashes the hashes of its words, so each word is hashed once.
    keys = bench.select(
        "item_id",
        F.least(F.size("bw"), F.lit(shingle)).alias("n"),
        F.xxhash64(F.slice(F.transform("bw", lambda x: F.xxhash64(x)), 1, shingle)).alias("h"),
    )
    # At most ``shingle`` lengths occur.
    lengths = [row["n"] for row in keys.select("n").distinct().collect()] or [shingle]

    def shingles(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size("wh") - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.struct(F.lit(n).alias("n"), F.xxhash64(F.slice("wh", i, n)).alias("h")))

    hashed = docs.where(F.size("w") > 0).select("doc_uri", F.transform("w", lambda x: F.xxhash64(x)).alias("wh"))
    doc_keys = hashed.select("doc_uri", F.inline(F.concat(*(shingles(n) for n in lengths))))
    matched = (
        doc_keys.join(bounded_broadcast(keys, BROADCAST_KEYS), ["n", "h"])
        .select("item_id", "doc_uri").distinct()
        .join(bench, "item_id").join(docs, "doc_uri")
        .where(F.instr(F.array_join("w", " "), F.array_join("bw", " ")) > 0)
        .select("item_id", "doc_uri").distinct()
    )
    doc_passages = docs.select("doc_uri", F.explode(passages(F.col("w"))).alias("p")).select(
        "doc_uri", F.concat("doc_uri", F.lit("#"), F.col("p.passage_index").cast("string")).alias("item_id"),
        F.col("p.text").alias("text"),
    )
    doc_passages = embed_text(doc_passages, "text", "vec").where(F.exists("vec", lambda x: x != 0))
    asked = embed_text(benchmark.select(F.col("item_id").alias("query_id"), "text"), "text", "vec").where(
        F.exists("vec", lambda x: x != 0)
    )
    top = blocked_top_k(doc_passages.select("item_id", "vec"), asked.select("query_id", "vec"), k)
    found = (
        top.select(F.col("query_id").alias("item_id"), F.substring_index("item_id", "#", 1).alias("doc_uri"))
        .join(matched, ["item_id", "doc_uri"])
        .select("item_id")
        .distinct()
        .withColumn("_hit", F.lit(1))
    )
    per_item = (
        benchmark.select("item_id").distinct()
        .join(matched.select("item_id").distinct().withColumn("_planted", F.lit(1)), "item_id", "left")
        .join(found, "item_id", "left")
    )
    return per_item.agg(
        F.lit(k).alias("k"),
        F.count(F.lit(1)).alias("n_benchmark"),
        F.count("_planted").alias("n_planted"),
        F.count("_hit").alias("n_hits"),
        (F.count("_hit") / F.greatest(F.count("_planted"), F.lit(1))).alias("hit_rate"),
    )


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL (views: landing_files, parsed_files).
# ---------------------------------------------------------------------------


def file_passages_sql(max_words: int = MAX_WORDS, overlap: int = OVERLAP) -> str:
    from docweave.operators.items import _WS_RE

    step = max_words - overlap
    return f"""
WITH v AS (
  SELECT DISTINCT path, modificationTime, lower(sha256(content)) AS content_hash, content FROM landing_files
), r AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY modificationTime DESC, content_hash DESC) AS rn FROM v
), t AS (
  SELECT path, try(decode(content)) AS text FROM r
  WHERE rn = 1 AND regexp_matches(lower(path), '\\.(txt|md)$')
), w AS (
  SELECT path, list_filter(regexp_split_to_array(text, '{_WS_RE}+'), lambda x: x <> '') AS words
  FROM t WHERE text IS NOT NULL
), n AS (
  SELECT *, CASE WHEN len(words) = 0 THEN 0 WHEN len(words) <= {max_words} THEN 1
                 ELSE CAST(ceil((len(words) - {max_words}) / {step}) AS INTEGER) + 1 END AS n_pass
  FROM w
), p AS (
  SELECT path, i, list_slice(words, i * {step} + 1, i * {step} + {max_words}) AS chunk
  FROM n, generate_series(0, n_pass - 1) AS g(i) WHERE n_pass > 0
)
SELECT path AS doc_uri, CAST(i AS INTEGER) AS passage_index, array_to_string(chunk, ' ') AS text,
       CAST(len(chunk) AS INTEGER) AS n_words
FROM p
"""


def knowledge_corpus_sql() -> str:
    from docweave.operators.items import INDEX_BUILD_SQL

    return f"""
SELECT 'files' AS source, doc_uri, doc_uri || '#' || CAST(passage_index AS VARCHAR) AS passage_id, text
FROM ({file_passages_sql()})
UNION ALL
SELECT 'index' AS source, path AS doc_uri, search_id AS passage_id, text FROM ({INDEX_BUILD_SQL})
"""
