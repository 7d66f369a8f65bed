"""Training-data jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm import (
    credentials, decontaminate, language, mixing, near_text, near_vectors, page_text, quality, repeats, token_alignment, toxicity,
)
from docweave.sources.tables import read_table


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents say nearly the same, and which one of each group stays."""
    return near_text.near_duplicates(read_table(spark, root, "documents"), shingle=2)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How often each document enters the training mix, so that sources meet their target weights."""
    mixed = mixing.mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Which embeddings are nearly the same vector, and which one of each group stays."""
    return near_vectors.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold credentials, with a digest of the certain finds."""
    return credentials.secret_digests(credentials.find_secrets(read_table(spark, root, "documents"))).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    )


def toxicity_categories() -> dict[str, Column]:
    """The judgements in the ``labels`` table, in the order in which they are predicted."""
    return {"unfit": F.col("quality") == 0, "toxic": F.col("toxic") == 1}


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are toxic, judged after whether they are fit to read at all."""
    return toxicity.classify_toxicity(
        read_table(spark, root, "documents"), read_table(spark, root, "labels"), toxicity_categories()
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How good every document's text is, by its statistics."""
    return quality.score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold benchmark items, and where."""
    return decontaminate.find_benchmark_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    return page_text.extract_text(read_table(spark, root, "pages"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once strings of 200 bytes that occur elsewhere are gone."""
    return repeats.remove_repeats(read_table(spark, root, "documents"))


def _tokenizer_file(name: str, folder: str | None) -> bytes:
    """A vocabulary file from ``folder`` on the driver, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def document_language(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Which language every document is in, learnt from those that say so."""
    return language.predict_language(read_table(spark, root, "documents"), _tokenizer_file("piece_bpe_32k.model", tokenizers))


def aligned_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers lie on each other in every document, and how usual each overlap is."""
    files = (_tokenizer_file(name, tokenizers) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align_tokens(read_table(spark, root, "documents"), *files)
