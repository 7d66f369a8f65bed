"""Collections whose status polls stop for more than a day, kept up to date as polls stream in.

Per collection the state is a short list of periods within which polls followed each other
closely.  A poll that comes late extends a period or closes the gap between two, so a
silence that it disproves disappears from the next report.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from docweave.session import ship_package
from docweave.streaming.pipeline import BATCH_COL, run_until_caught_up, write_batch_once

#: Microseconds without a poll that are not yet a silence.
LONGEST_PAUSE = 24 * 3600 * 1_000_000


def merge_periods(periods: Iterable[tuple[int, int]], pause: int = LONGEST_PAUSE) -> list[tuple[int, int]]:
    """Periods ``(first, last)`` in order, those no more than ``pause`` apart as one."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(periods):
        if merged and first - merged[-1][1] <= pause:
            merged[-1] = merged[-1][0], max(last, merged[-1][1])
        else:
            merged.append((first, last))
    return merged


def _periods_per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Few periods instead of many polls, before anything is shuffled."""
    for batch in batches:
        rows = [
            (collection, first, last)
            for collection, polls in batch.groupby("collection_id")["polled_us"]
            for first, last in merge_periods((int(t), int(t)) for t in polls.unique())
        ]
        yield pd.DataFrame(rows, columns=["collection_id", "first", "last"])


def _track(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    periods = [tuple(p) for p in json.loads(state.get[0])] if state.exists else []
    for batch in batches:
        periods += zip(map(int, batch["first"]), map(int, batch["last"]), strict=True)
    periods = merge_periods(periods)
    state.update((json.dumps(periods),))
    firsts, lasts = zip(*periods, strict=True)
    yield pd.DataFrame({"collection_id": [key[0]], "firsts": [list(firsts)], "lasts": [list(lasts)]})


def silence_stream(status_stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Take in status polls in any order; after each micro-batch :func:`read_silences` gives the current report."""
    ship_package(status_stream.sparkSession)
    polls = status_stream.where("polled_at is not null").select("collection_id", F.unix_micros("polled_at").alias("polled_us"))
    updates = polls.mapInPandas(_periods_per_task, "collection_id long, first long, last long").groupBy("collection_id").applyInPandasWithState(
        _track, "collection_id long, firsts array<long>, lasts array<long>", "periods string", "update", GroupStateTimeout.NoTimeout)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, out_dir, batch_id)

    run_until_caught_up(updates, lambda w: w.outputMode("update").foreachBatch(sink).start(), checkpoint)


def read_silences(spark: SparkSession, out_dir: str) -> DataFrame:
    """``collection_id, silent_from, resumed_at``: the last poll before each silence of over a day and the next one after it.

    A silence that still lasts has no ``resumed_at``; it is reported as soon as polls of any
    other collection show that a day has passed.
    """
    current = spark.read.parquet(out_dir).groupBy("collection_id").agg(F.max_by(F.struct("firsts", "lasts"), BATCH_COL).alias("p"))
    now = current.agg(F.max(F.array_max("p.lasts"))).first()[0]
    # The start of the next period, or nothing after the last one.
    gaps = F.arrays_zip(F.col("p.lasts").alias("silent"), F.slice("p.firsts", F.lit(2), F.size("p.firsts")).alias("resumed"))
    found = current.select("collection_id", F.explode(gaps).alias("gap"))
    return found.where(F.col("gap.resumed").isNotNull() | (F.lit(now) - F.col("gap.silent") > LONGEST_PAUSE)).select(
        "collection_id", F.timestamp_micros("gap.silent").alias("silent_from"), F.timestamp_micros("gap.resumed").alias("resumed_at"))


SILENT_COLLECTIONS_SQL = """
WITH p AS (SELECT DISTINCT collection_id, polled_at FROM source_status),
n AS (SELECT *, lead(polled_at) OVER (PARTITION BY collection_id ORDER BY polled_at) AS next, max(polled_at) OVER () AS now FROM p)
SELECT collection_id, polled_at AS silent_from, next AS resumed_at FROM n
WHERE coalesce(next, now) - polled_at > INTERVAL 24 HOUR
"""
