"""From raw documents to a training mix, in stages that each work on all that the one before kept.

Run it with ``run(spark, folder)``; every stage is written as Parquet below
``spark.checkpoint.dir`` and read again by the next, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm import credentials, decontaminate, jobs, mixing, near_text, toxicity
from docweave.plans.joins import bounded_broadcast, with_row_key
from docweave.session import new_run_dir
from docweave.sources.tables import read_table

# Row keys up to this number are sent to every task, 8 bytes each; beyond it the join shuffles.
BROADCAST_KEYS = 1_000_000
#: The column that tells rows apart inside a stage, as ids may be missing or repeated.
KEY = "_key"


def _without(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """``keyed`` less the rows with one of these keys, and without the key column."""
    return keyed.join(bounded_broadcast(keys.select(KEY).distinct(), BROADCAST_KEYS), KEY, "left_anti").drop(KEY)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not judged toxic."""
    keyed = with_row_key(docs, KEY)
    labels = keyed.select(KEY, "doc_id").join(read_table(spark, root, "labels"), "doc_id").drop("doc_id").checkpoint()
    return _without(keyed, toxicity.classify_toxicity(keyed, labels, jobs.toxicity_categories(), id_col=KEY).where("toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group that shares four fifths of its five-word shingles, the document with the smallest id."""
    keyed = with_row_key(docs, KEY)
    copies = near_text.near_duplicates(keyed, id_col=KEY).where("not kept").select(KEY, F.col("component_id").alias("_group")).checkpoint()
    members = copies.unionByName(copies.select(F.col("_group").alias(KEY), "_group").distinct())
    members = keyed.select(KEY, "doc_id").join(bounded_broadcast(members, BROADCAST_KEYS), KEY).checkpoint()
    first = members.groupBy("_group").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", KEY))[KEY].alias("_first"))
    return _without(keyed, members.join(first, "_group").where(F.col(KEY) != F.col("_first")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = with_row_key(docs, KEY)
    return _without(keyed, decontaminate.find_benchmark_items(keyed, read_table(spark, root, "benchmark"), id_col=KEY))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, credentials in their texts masked."""
    return credentials.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document as often as brings its source to its target: up to three rows, or none."""
    mixed = mixing.mix_sources(docs).where("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("_copy")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``root``."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
