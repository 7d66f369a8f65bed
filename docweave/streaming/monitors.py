"""Continuous monitors: source freshness per collection, and search as questions arrive."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from docweave.functions.vectors import vector_issue
from docweave.operators.freshness import UPDATED
from docweave.operators.search import vector_search
from docweave.session import ship_package
from docweave.streaming.pipeline import BATCH_COL, run_until_caught_up, write_batch_once

FRESHNESS_OUT = "collection_id long, polled_us long, n_file_sources int, freshness_ms long"
FRESHNESS_STATE = "polled_us long, rows string"


def _poll_result(rows: set) -> tuple[int, int | None]:
    """``(n_file_sources, freshness_ms)`` of one poll's distinct rows."""
    files = [r for r in rows if r[1] is not None and r[1].strip().lower() == "files"]
    if not files:
        return 0, None
    if any(r[2] != UPDATED or r[3] is None or r[3] == 0 for r in files):
        return len(files), None
    return len(files), max(r[3] for r in files)


def _latest_per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop polls that a later one in the same rows replaces, and repeated rows, before anything is shuffled."""
    for batch in batches:
        newest = batch.groupby("collection_id", dropna=False)["polled_us"].transform("max")
        yield batch[batch["polled_us"] == newest].drop_duplicates()


def _track_latest_poll(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Per collection: keep the rows of its latest poll; older polls change nothing."""
    (collection_id,) = key
    polled, rows = None, set()
    if state.exists:
        polled, stored = state.get
        rows = {tuple(r) for r in json.loads(stored)}
    for batch in batches:
        for r in batch.itertuples(index=False):
            row = (
                r.source_name,
                r.kind,
                None if pd.isna(r.state) else r.state,
                None if pd.isna(r.last_update_ms) else int(r.last_update_ms),
            )
            t = int(r.polled_us)
            if polled is None or t > polled:
                polled, rows = t, {row}
            elif t == polled:
                rows.add(row)
    state.update((polled, json.dumps(sorted(rows, key=repr))))
    n_files, freshness = _poll_result(rows)
    yield pd.DataFrame(
        {
            "collection_id": [collection_id],
            "polled_us": [polled],
            "n_file_sources": [n_files],
            "freshness_ms": pd.array([freshness], dtype="Int64"),
        }
    )


def freshness_stream(status_stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Maintain each collection's freshness as status polls stream in, in any order.

    Polls are first reduced where they are read, so a collection polled very
    often sends few rows to its state.  That state holds only the latest
    poll's distinct rows, so it stays small too.  Each micro-batch
    emits the updated collections into its own batch folder.
    """
    ship_package(status_stream.sparkSession)
    prepared = status_stream.select(
        "collection_id", "source_name", "kind", "state", "last_update_ms",
        F.unix_micros("polled_at").alias("polled_us"),
    )
    reduced = prepared.mapInPandas(_latest_per_task, prepared.schema)
    updates = reduced.groupBy("collection_id").applyInPandasWithState(
        _track_latest_poll, FRESHNESS_OUT, FRESHNESS_STATE, "update", GroupStateTimeout.NoTimeout
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, out_dir, batch_id)

    run_until_caught_up(updates, lambda w: w.outputMode("update").foreachBatch(sink).start(), checkpoint)


def read_freshness(spark, out_dir: str) -> DataFrame:
    """Current freshness per collection: its row from the latest batch that updated it."""
    rows = spark.read.parquet(out_dir)
    return (
        rows.groupBy("collection_id")
        .agg(F.max_by(F.struct("polled_us", "n_file_sources", "freshness_ms"), F.col(BATCH_COL)).alias("r"))
        .select(
            "collection_id",
            F.timestamp_micros("r.polled_us").alias("polled_at"),
            F.col("r.n_file_sources").cast("int").alias("n_file_sources"),
            F.col("r.freshness_ms").alias("freshness_ms"),
        )
    )


def search_stream(questions_stream: DataFrame, items: DataFrame, out_dir: str, checkpoint: str, k: int = 10) -> None:
    """Answer each arriving question with its top ``k`` items from a static vector table.

    ``items`` (``search_id, embedding``) is a read of a stored table, prepared
    once for all batches.  Answers are appended per batch with the
    question row they answer; :func:`read_answers` keeps the latest row's.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        latest = (
            batch.groupBy("question_id")
            .agg(
                F.min_by(
                    F.struct("asked_at", "collection_id", "embedding"),
                    F.struct((-F.unix_micros("asked_at")).alias("t"), F.col("collection_id").alias("c")),
                ).alias("q")
            )
            .select("question_id", "q.asked_at", "q.collection_id", "q.embedding")
        )
        usable = latest.where(vector_issue("embedding").isNull())
        answers = vector_search(usable.select("question_id", "embedding"), items, k, stored_items=True)
        # A question that cannot be answered leaves one row without a rank, which replaces older answers.
        rows = latest.select("question_id", "asked_at", "collection_id").join(answers, "question_id", "left")
        write_batch_once(rows, out_dir, batch_id)

    run_until_caught_up(questions_stream, lambda w: w.foreachBatch(process).start(), checkpoint)


def read_answers(spark, out_dir: str) -> DataFrame:
    """The answer per question for its latest row (greatest asked_at, then smallest collection)."""
    rows = spark.read.parquet(out_dir)
    chosen = rows.groupBy("question_id").agg(
        F.min(
            F.struct(
                (-F.unix_micros("asked_at")).alias("t"), F.col("collection_id").alias("c"), (-F.col(BATCH_COL)).alias("b")
            )
        ).alias("k")
    )
    keyed = rows.withColumn(
        "k",
        F.struct(
            (-F.unix_micros("asked_at")).alias("t"), F.col("collection_id").alias("c"), (-F.col(BATCH_COL)).alias("b")
        ),
    )
    return keyed.join(chosen, ["question_id", "k"]).where("rank is not null").select(
        "question_id", F.col("rank").cast("int"), "search_id", "score"
    )
