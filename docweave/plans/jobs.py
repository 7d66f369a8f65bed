"""Ready-to-run jobs over a folder of the service's tables.

Every function takes ``(spark, root)``, where ``root`` holds one Parquet file
per table (``landing_files.parquet``, ``parsed_files.parquet``, ...), and
returns a DataFrame over the whole tables.  Jobs that maintain state (layer
tables, index snapshots, stream checkpoints) write below the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions.keys import content_hash
from docweave.operators import (
    changes, content, diversity, folder, freshness, history, items, keywords, neighbours, passages, retrieval, search, vectors,
)
from docweave.plans import layers
from docweave.plans.index import build_index, prune_index, read_snapshot, search_both_ways, search_index, sync_index, sync_new_files
from docweave.session import new_run_dir
from docweave.sources.tables import read_table

# Fixed decision time used by the assistant jobs: 2026-03-20 00:00 UTC.
DECISION_NOW_MS = 1_773_964_800_000
# Versions compared by the net-change job.
NET_CHANGES_FROM = 240
NET_CHANGES_TO = 480
# Version the as-of job reconstructs.
GOLD_AS_OF = 240


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _spread(df: DataFrame) -> DataFrame:
    """Spread a CPU-heavy input over every core when it arrives in fewer splits.

    A table stored as a few large files reads as a few tasks; parsing JSON or
    splitting long texts then runs on a few cores.  Below the session's
    parallelism the rows are redistributed once; at cluster scale inputs have
    far more splits than cores and this does nothing.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return _spread(_t(spark, root, "parsed_files"))


# -- folder ----------------------------------------------------------------


def latest_file_versions(spark, root):
    return folder.latest_file_versions(_t(spark, root, "landing_files"))


def duplicate_contents(spark, root):
    return folder.duplicate_contents(_t(spark, root, "landing_files"))


def folder_inventory(spark, root):
    return folder.folder_inventory(_t(spark, root, "landing_files"))


def approx_distinct_contents(spark, root):
    return folder.approx_distinct_contents(_t(spark, root, "landing_files"))


def daily_arrivals(spark, root):
    return folder.daily_arrivals(_t(spark, root, "landing_files"))


def ingest_quarantine(spark, root):
    return folder.ingest_quarantine(_t(spark, root, "landing_files"))


def local_paths(spark, root):
    return folder.local_paths(_t(spark, root, "landing_files"))


# -- bronze and content ----------------------------------------------------


def file_ingest(spark, root):
    """Bronze over the folder listing, written to a table tagged ``quality=bronze``."""
    bronze = layers.file_ingest(_t(spark, root, "landing_files"))
    out = new_run_dir(spark, "bronze")
    from docweave.sources.layers import write_layer

    return write_layer(bronze, out, "bronze")


def detect_file_type(spark, root):
    return content.detect_file_type(_t(spark, root, "landing_files"))


def mime_parts(spark, root):
    return content.mime_parts(layers.file_ingest(_t(spark, root, "landing_files")))


def fetch_content(spark, root):
    return layers.fetch_content(_t(spark, root, "landing_files"))


def _image_rows_with_bytes(spark, root) -> DataFrame:
    """Image rows of bronze with their current bytes (NULL when overwritten since)."""
    files = _t(spark, root, "landing_files").select("path", "modificationTime", "length", "content")
    images = content.with_file_type(layers.with_readable(files)).where(F.col("mime_type").like("image/%"))
    return images.withColumn("content", F.when(F.col("readable"), F.col("content"))).drop("readable")


def file_parse(spark, root):
    """Silver over the folder's image files, written to a table tagged ``quality=silver``."""
    silver = layers.file_parse(_image_rows_with_bytes(spark, root))
    from docweave.sources.layers import write_layer

    return write_layer(silver, new_run_dir(spark, "silver"), "silver")


def convert_content(spark, root):
    rows = _image_rows_with_bytes(spark, root)
    converted = content.convert_content(rows)
    return converted.select(
        "path",
        "content_hash",
        "mime_type",
        F.col("conversion.converted").alias("converted"),
        F.sha2(F.col("conversion.content"), 256).alias("output_hash"),
        F.col("conversion.error").alias("error"),
    )


def parse_documents(spark, root):
    files = _t(spark, root, "landing_files")
    typed = content.with_file_type(files.select("path", "content")).withColumn("content_hash", content_hash("content"))
    parsed = content.parse_documents(typed)
    v = F.col("parsed")
    return parsed.select(
        "path",
        "content_hash",
        "mime_type",
        F.size(F.coalesce(F.try_variant_get(v, "$.document.elements", "array<variant>"), F.array())).alias("n_elements"),
        F.size(F.coalesce(F.try_variant_get(v, "$.document.pages", "array<variant>"), F.array())).alias("n_pages"),
        F.to_json(v).alias("parsed_json"),
        "error",
    )


# -- gold and parser diagnostics -------------------------------------------


def _gold(spark, root) -> DataFrame:
    return items.file_index(_parsed(spark, root))


def file_index(spark, root):
    """Gold over the parsed files, written as commit 0 of a gold table tagged ``quality=gold``.

    The table's row changes are then readable with
    ``docweave.streaming.pipeline.read_change_feed`` for index sync.
    """
    from docweave.sources.layers import write_properties
    from docweave.plans.snapshots import BATCH_COL, write_batch_once

    gold_dir = new_run_dir(spark, "gold")
    # Converted bytes are kept here, so rows stay where they are read.
    write_batch_once(items.file_index(_t(spark, root, "parsed_files")), gold_dir, 0)
    write_properties(spark, gold_dir, {"quality": "gold"})
    return spark.read.parquet(gold_dir).drop(BATCH_COL)


def parsed_items(spark, root):
    return items.parsed_items(_parsed(spark, root))


def parse_outcomes(spark, root):
    return items.parse_outcomes(_parsed(spark, root))


def document_stats(spark, root):
    return items.document_stats(_parsed(spark, root))


def file_texts(spark, root):
    return items.file_texts(_parsed(spark, root))


def item_key_collisions(spark, root):
    return items.item_key_collisions(_gold(spark, root))


def index_build(spark, root):
    """Initial index load from gold, embedded and written as a new snapshot."""
    index_dir = new_run_dir(spark, "index")
    build_index(_gold(spark, root), index_dir)
    return read_snapshot(spark, index_dir).select("search_id", "id", "text", "path", "content_hash")


def index_prune(spark, root):
    """Build the index, then drop or repoint the items whose files are gone or overwritten; returns those items."""
    gold = _gold(spark, root).select("search_id", "path", "text", "id", "content_hash").checkpoint()
    index_dir = new_run_dir(spark, "index")
    build_index(gold, index_dir)
    current = folder.latest_file_versions(_t(spark, root, "landing_files"))
    outdated = changes.outdated_items(gold, current).checkpoint()
    prune_index(index_dir, outdated)
    return outdated.select("search_id", "change", "old_path", "path", "text")


def parse_backlog(spark, root):
    return folder.parse_backlog(_t(spark, root, "landing_files"), _t(spark, root, "parsed_files"))


# -- change feed -----------------------------------------------------------


def gold_as_of_version(spark, root):
    return changes.gold_as_of_version(_t(spark, root, "gold_changes"), GOLD_AS_OF)


def change_summary(spark, root):
    return changes.change_summary(_t(spark, root, "gold_changes"))


def index_sync(spark, root):
    """Create the index from the gold change feed and bring it to the newest commit."""
    index_dir = new_run_dir(spark, "index")
    sync_new_files(_t(spark, root, "gold_changes"), index_dir)
    return read_snapshot(spark, index_dir).select("search_id", "id", "text", "path", "content_hash")


def index_search(spark, root):
    """Sync an index that counts character trigrams, then answer every question from its stored vectors."""
    index_dir = new_run_dir(spark, "index")
    sync_index(_t(spark, root, "gold_changes"), index_dir, encoder=retrieval.TRIGRAMS)
    return search_index(_t(spark, root, "questions"), index_dir, retrieval.TRIGRAMS)


def keyword_search(spark, root):
    """Index items found by the words of each question."""
    return keywords.keyword_search(_t(spark, root, "questions"), changes.index_as_of(_t(spark, root, "gold_changes")).checkpoint())


def hybrid_search(spark, root):
    """Sync an index, search it by words and by its stored vectors, and merge both rankings."""
    index_dir, questions = new_run_dir(spark, "index"), _t(spark, root, "questions")
    sync_index(_t(spark, root, "gold_changes"), index_dir, encoder=retrieval.TRIGRAMS)
    return search_both_ways(questions, index_dir, retrieval.TRIGRAMS)


def net_changes(spark, root):
    return changes.net_changes(_t(spark, root, "gold_changes"), NET_CHANGES_FROM, NET_CHANGES_TO)


# -- vectors ---------------------------------------------------------------


def vector_quality(spark, root):
    return vectors.vector_quality(_t(spark, root, "item_vectors"))


def latest_vectors(spark, root):
    return vectors.latest_vectors(_t(spark, root, "item_vectors"))


def index_coverage(spark, root):
    index = changes.index_as_of(_t(spark, root, "gold_changes"))
    return vectors.index_coverage(index, _t(spark, root, "item_vectors"))


def embedding_drift(spark, root):
    return vectors.embedding_drift(_t(spark, root, "item_vectors"))


def reembed_queue(spark, root):
    index = changes.index_with_commit(_t(spark, root, "gold_changes"))
    return vectors.reembed_queue(index, _t(spark, root, "item_vectors"))


# -- freshness and the assistant -------------------------------------------


def source_freshness(spark, root):
    return freshness.source_freshness(_t(spark, root, "source_status"))


def freshness_history(spark, root):
    return freshness.freshness_history(_t(spark, root, "source_status"))


def blocked_periods(spark, root):
    return freshness.blocked_periods(_t(spark, root, "source_status"))


def source_health(spark, root):
    return freshness.source_health(_t(spark, root, "source_status"))


def sync_decision(spark, root):
    return freshness.sync_decision(_t(spark, root, "assistants"), _t(spark, root, "source_status"), DECISION_NOW_MS)


def assistant_sync(spark, root):
    """The assistant task: per collection its names and decision; the requests go to an outbox table."""
    assistants = _t(spark, root, "assistants")
    plan = freshness.assistant_sync(assistants, _t(spark, root, "source_status"), DECISION_NOW_MS)
    freshness.assistant_outbox(plan, assistants).write.mode("overwrite").parquet(
        f"{new_run_dir(spark, 'assistant_outbox')}/requests"
    )
    return plan


def index_sync_due(spark, root):
    return freshness.index_sync_due(
        _t(spark, root, "assistants"), _t(spark, root, "source_status"), _t(spark, root, "gold_changes")
    )


def resource_names(spark, root):
    return freshness.resource_names(_t(spark, root, "assistants"))


# -- search ----------------------------------------------------------------


def _search_inputs(spark, root):
    q = search.usable_questions(_t(spark, root, "questions"))
    it = vectors.model_vectors(_t(spark, root, "item_vectors"))
    return q, it


def vector_search(spark, root):
    q, it = _search_inputs(spark, root)
    return search.vector_search(q, it, k=10)


def vector_search_ann(spark, root):
    """Approximate search; a report table has its recall over one question in twenty, by a hash of the id."""
    q, it = _search_inputs(spark, root)
    run = new_run_dir(spark, "ann")
    neighbours.build_graph(it).write.parquet(f"{run}/graph")
    found = neighbours.search_graph(spark.read.parquet(f"{run}/graph"), q, k=10).checkpoint()
    compared = q.where(F.pmod(F.xxhash64("question_id"), F.lit(20)) == 0).checkpoint()
    search.recall_report(compared, found, search.vector_search(compared, it, k=10)).write.parquet(f"{run}/report")
    return found


def index_recall(spark, root):
    questions = _search_inputs(spark, root)[0]
    return search.recall_report(questions, vector_search_ann(spark, root), vector_search(spark, root))


def ivf_centroids(spark, root):
    return search.ivf_centroids(vectors.model_vectors(_t(spark, root, "item_vectors")), k=40, max_rounds=25)


def _scoped(spark, root, k):
    return search.scoped_search(
        _t(spark, root, "questions"),
        _t(spark, root, "assistants"),
        changes.index_as_of(_t(spark, root, "gold_changes")),
        vectors.model_vectors(_t(spark, root, "item_vectors")),
        k=k,
    )


def scoped_search(spark, root):
    return _scoped(spark, root, 10).select("question_id", "rank", "search_id", "path", "score")


def question_context(spark, root):
    return search.question_context(_scoped(spark, root, 5))


def file_demand(spark, root):
    index = changes.index_as_of(_t(spark, root, "gold_changes"))
    return search.file_demand(_scoped(spark, root, 10), _t(spark, root, "questions"), index)


def context_as_asked(spark, root):
    """The context each question could be given when it was asked, to audit past answers."""
    return history.context_as_asked(*(_t(spark, root, name) for name in ("questions", "assistants", "gold_changes")))


def diverse_context(spark, root):
    found = _scoped(spark, root, diversity.CANDIDATES)
    return diversity.diverse_context(found, vectors.model_vectors(_t(spark, root, "item_vectors")))


def collection_coverage(spark, root):
    return search.collection_coverage(
        _t(spark, root, "assistants"),
        changes.index_as_of(_t(spark, root, "gold_changes")),
        vectors.model_vectors(_t(spark, root, "item_vectors")),
    )


def question_triage(spark, root):
    coverage = collection_coverage(spark, root)
    return search.question_triage(_t(spark, root, "questions"), _t(spark, root, "assistants"), coverage)


# -- retrieval over both sources --------------------------------------------


def file_passages(spark, root):
    return retrieval.file_passages(_t(spark, root, "landing_files"))


def passage_updates(spark, root):
    """Passages to embed, keep or drop; stored vectors of the earlier versions are carried over to the current ones."""
    run = new_run_dir(spark, "passages")
    passages.passage_updates(_t(spark, root, "landing_files")).write.parquet(f"{run}/updates")
    updates = spark.read.parquet(f"{run}/updates")
    earlier = updates.where("change != 'embed'").select("doc_uri", "text")
    retrieval.embed_with(retrieval.HASHED_TERMS, earlier).write.parquet(f"{run}/before")
    passages.refresh_vectors(updates, spark.read.parquet(f"{run}/before")).write.parquet(f"{run}/now")
    return updates


def knowledge_corpus(spark, root):
    from_files = retrieval.file_passages(_t(spark, root, "landing_files"))
    index = items.index_rows(_gold(spark, root))
    return retrieval.knowledge_corpus(from_files, index)


def embed_text(spark, root):
    gold_items = changes.index_as_of(_t(spark, root, "gold_changes")).select(
        F.lit("item").alias("kind"), F.col("search_id").alias("key"), "text"
    )
    asked = search.latest_questions(_t(spark, root, "questions")).select(
        F.lit("question").alias("kind"), F.col("question_id").cast("string").alias("key"), "text"
    )
    return retrieval.embed_text(gold_items.unionByName(asked), "text")


def retrieve_context(spark, root):
    """Contexts from the folder's passages and a stored index, whose vectors are used as they are."""
    index_dir = new_run_dir(spark, "index")
    build_index(_gold(spark, root), index_dir)
    from_files = retrieval.embed_with(retrieval.HASHED_TERMS, retrieval.file_passages(_t(spark, root, "landing_files")))
    corpus = retrieval.knowledge_corpus(from_files, read_snapshot(spark, index_dir), ("embedding",))
    return retrieval.retrieve_context(_t(spark, root, "questions"), _t(spark, root, "assistants"), corpus, k=5)


def answer_questions(spark, root):
    return retrieval.answer_questions(_scoped(spark, root, 5), _t(spark, root, "questions"))


def retrieval_hit_rate(spark, root):
    return retrieval.retrieval_hit_rate(_spread(_t(spark, root, "documents")), _t(spark, root, "benchmark"), k=10)
