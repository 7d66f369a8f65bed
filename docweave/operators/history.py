"""What the search index held when a question was asked.

The gold table's change feed says from which commit to which each row lived.  From
that follow the periods of every index row, and an audit scores each question against
the rows that were in the index at its moment, without rebuilding an index per question.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.operators.changes import LIVE_TYPES
from docweave.operators.retrieval import TRIGRAMS, TextEncoder, embed_with
from docweave.operators.search import SCORE_CHUNK, blocked_top_k, collection_scope, item_scope, unit_rows
from docweave.plans.joins import with_row_key


def _blocks(since: Column, until: Column, bits: int) -> Column:
    """The fewest aligned blocks ``(level, block)`` of ``2**level`` versions that fill ``since`` to ``until``."""

    def at(level: Column) -> Column:
        width = F.pow(F.lit(2), level)
        low, high = F.ceil(since / width).cast("long"), F.floor(until / width).cast("long")
        odd = lambda x: (low < high) & (x % 2 == 1)
        ends = F.array(F.when(odd(low), low), F.when(odd(high), high - 1))
        return F.transform(F.array_compact(ends), lambda b: F.struct(level.alias("level"), b.alias("block")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(bits)), at))


def index_periods(changes: DataFrame) -> DataFrame:
    """``search_id, path, text, since, until``: which row the index held for a key from one version to before another.

    At every version the row of the smallest path, then text, among the key's live rows
    holds.  The current row's ``until`` lies beyond all versions.  Order and repeated
    delivery of changes do not matter.

    A key may lie at any number of paths, so its rows are never gathered: each row's
    life is cut into aligned blocks of versions, every block keeps its smallest path, and a
    version looks up the few blocks around it.
    """
    bits = int(changes.agg(F.max("_commit_version")).first()[0] or 0).bit_length()
    live = F.when(F.col("_change_type").isin(*LIVE_TYPES), F.col("text"))
    states = (
        changes.where("_change_type != 'update_preimage'")
        .groupBy("search_id", "path", F.col("_commit_version").alias("since")).agg(F.min(live).alias("text"))
        .withColumn("until", F.lead("since", 1, 1 << bits).over(Window.partitionBy("search_id", "path").orderBy("since")))
        .checkpoint()
    )
    rows = states.where("text is not null")
    smallest = (
        rows.select(
            "search_id", F.struct("path", F.col("since").alias("row_since")).alias("row"),
            F.explode(_blocks(F.col("since"), F.col("until"), bits)).alias("b"),
        )
        .groupBy("search_id", "b.level", "b.block").agg(F.min("row").alias("row"))
    )
    around = F.transform(
        F.sequence(F.lit(0), F.lit(bits)),
        lambda level: F.struct(level.alias("level"), F.floor(F.col("since") / F.pow(F.lit(2), level)).cast("long").alias("block")),
    )
    moments = states.select("search_id", "since").distinct()
    found = (
        moments.select("search_id", "since", F.inline(around)).join(smallest, ["search_id", "level", "block"])
        .groupBy("search_id", "since").agg(F.min("row").alias("row"))
    )
    # One row per key and commit that touched it.
    by_key = Window.partitionBy("search_id").orderBy("since")
    periods = (
        moments.join(found, ["search_id", "since"], "left")
        .withColumn("same", F.col("row").eqNullSafe(F.lag("row").over(by_key)) & (F.row_number().over(by_key) > 1))
        .where("not same")
        .withColumn("until", F.lead("since", 1, 1 << bits).over(by_key))
        .where("row is not null")
        .select("search_id", "row.path", "row.row_since", "since", "until")
    )
    texts = rows.select("search_id", "path", F.col("since").alias("row_since"), "text")
    return periods.join(texts, ["search_id", "path", "row_since"]).select("search_id", "path", "text", "since", "until")


def with_version(asked: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``version``, the greatest one committed up to ``asked_at``; null before the first.

    Moments and commits are lined up hour by hour, and each hour starts from what was
    committed before it.
    """
    hour = F.date_trunc("hour", "at").alias("hour")
    commits = changes.select(F.col("_commit_timestamp").alias("at"), F.col("_commit_version").alias("version")).distinct()
    line = (
        asked.select(F.col("asked_at").alias("at")).distinct().withColumns({"version": F.lit(None).cast("long"), "asked": F.lit(True)})
        .unionByName(commits.withColumn("asked", F.lit(False))).select("*", hour)
    )
    # One row per hour in which anything happened.
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = line.groupBy("hour").agg(F.max("version").alias("top")).select("hour", F.max("top").over(earlier).alias("before"))
    within = Window.partitionBy("hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    moments = (
        line.withColumn("upto", F.max("version").over(within)).where("asked").join(hours, "hour")
        .select(F.col("at").alias("asked_at"), F.greatest("upto", "before").alias("version"))
    )
    return asked.join(moments, "asked_at")


def _valid_scores(items: pd.DataFrame, asked: pd.DataFrame, k: int, decimals: int | None) -> pd.DataFrame:
    """The best ``k`` items per question above 0, among those whose period holds the question's version.

    An item's ``vec`` starts with its period, a question's with its version.
    """
    out = []
    if len(items) and len(asked):
        x, q, ids = np.vstack(items["vec"]), np.vstack(asked["vec"]), items["item_id"].to_numpy()
        units, order = unit_rows(x[:, 2:]), np.argsort(np.argsort(ids, kind="stable"), kind="stable")
        step = max(1, SCORE_CHUNK // len(x))
        for first in range(0, len(q), step):
            part = q[first : first + step]
            scores = (unit_rows(part[:, 1:]) @ units.T).round(decimals)
            scores[(part[:, :1] < x[:, 0]) | (part[:, :1] >= x[:, 1])] = 0
            for query, row in zip(asked["query_id"][first : first + step], scores, strict=True):
                some = np.flatnonzero(row > 0)
                if len(some) > k:
                    some = some[row[some] >= np.partition(row[some], -k)[-k]]
                out += [(query, ids[i], row[i]) for i in some[np.lexsort((order[some], -row[some]))][:k]]
    return pd.DataFrame(out, columns=["query_id", "item_id", "score"])


def context_as_asked(questions: DataFrame, assistants: DataFrame, changes: DataFrame, encoder: TextEncoder = TRIGRAMS,
                     k: int = 5) -> DataFrame:
    """Per question and moment of asking, the context that the index could give then.

    ``version`` is the newest commit of that moment, and the ``k`` best items of the
    question's collection at that version, by the cosine of the encoded texts, give
    ``search_ids``, ``paths`` and ``context`` in rank order.  Later commits change nothing.
    A question without a result has empty lists and an empty context.  Of rows with
    the same id and time the smallest collection, then text, counts.
    """
    best = F.min(F.struct("collection_id", F.col("text").isNull().alias("none"), "text")).alias("q")
    asked = with_version(questions.groupBy("question_id", "asked_at").agg(best), changes)
    asked = with_row_key(
        asked.select("question_id", "asked_at", "q.collection_id", "q.text", "version"), "query_id"
    )
    periods = index_periods(changes).withColumn("scope", item_scope()).where("scope is not null").checkpoint()
    scoped = asked.where("version is not null and text is not null").join(collection_scope(assistants).where("scope is not null"), "collection_id")

    def vec(*head: str) -> Column:
        return F.concat(F.array(*(F.col(c).cast("double") for c in head)), F.col("embedding").cast("array<double>")).alias("vec")

    found = blocked_top_k(
        embed_with(encoder, periods).select(F.col("search_id").alias("item_id"), "scope", vec("since", "until")),
        embed_with(encoder, scoped).select("query_id", "scope", vec("version")),
        k, ["scope"], items_per_shard=20_000, queries_per_block=4_096, decimals=9, score=_valid_scores,
    )
    hits = (
        found.withColumnRenamed("item_id", "search_id").join(asked.select("query_id", "version"), "query_id").join(periods, "search_id")
        .where("since <= version and version < until")
        .groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "search_id", "path", "text"))).alias("hits"))
    )
    listed = lambda name: F.coalesce(F.col(f"hits.{name}"), F.array().cast("array<string>"))
    return asked.join(hits, "query_id", "left").select(
        "question_id", "asked_at", "collection_id", "version", listed("search_id").alias("search_ids"),
        listed("path").alias("paths"), F.array_join(listed("text"), "\n\n").alias("context"),
    )
