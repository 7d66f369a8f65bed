"""Mix sources to target weights by repeating or thinning their documents.

Each source gets a share of the word budget by its weight, at most a fixed multiple
of its own size.  A source that needs 2.3 times its words takes every document twice
and those whose hash lies below a threshold once more.  The threshold comes from a
histogram of words by hash bucket; only the bucket that the budget ends in is split
further, so no documents are ever sorted and a source of any size costs the same few
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.plans.joins import bounded_broadcast

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Bits of the 60-bit document hash that one histogram resolves.
BUCKET_BITS = 12
HASH_BITS = 60
WORDS = r"[^\x20\x09-\x0D]+"
# Sources up to this number are joined by broadcast: their plan rows take about 100 bytes each.
BROADCAST_SOURCES = 50_000


def word_count(text: str | Column) -> Column:
    """Words of a text, split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def document_hash(*columns: str) -> Column:
    """A stable 60-bit hash that decides which documents a thinned source takes first."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to a table ``(source, source_size)`` of one row per source.

    Sources take the weights in code-point order, null last, repeating.  The targets
    share the total of all sizes by weight; a source whose share exceeds ``most``
    times its size gets that much, and the excess goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int"))).withColumn(
        "limit", F.col("source_size") * most
    )
    # Sources reach their limit in the order of limit / weight, so one pass finds those that do.
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    full = ranked.withColumn("full", F.col("limit") * open_weight <= left * F.col("weight"))
    share = (
        F.sum("source_size").over(everything) - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0)).over(everything)
    ) / F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    return full.select(
        "source", "source_size",
        F.when(F.col("full"), F.col("limit").cast("double")).otherwise(share * F.col("weight")).alias("target"),
    )


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, how often all documents are taken and below which hash they are taken once more."""
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    wanted = F.col("target") - F.col("_times") * F.col("source_size")
    keep = ["_source", "source_size", "target", "_times"]
    state = (
        targets.withColumns({"_source": F.col("source"), "_times": times})
        .select(*keep, wanted.alias("wanted"), F.lit(0).cast("long").alias("low"))
        .checkpoint()
    )
    few = state.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    for bits in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        # Of each source, the hashes that share the leading bits of ``low`` hold the end of its budget.
        known = state.select(F.col("_source").alias("name"), "low")
        histogram = (
            sized.join(F.broadcast(known) if few else known, F.col("source").eqNullSafe(F.col("name")))
            .where("size > 0")
            .where(F.shiftright("hash", bits + BUCKET_BITS) == F.shiftright("low", bits + BUCKET_BITS))
            .groupBy("name", F.shiftright("hash", bits).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.min("hash").alias("first"), F.max("hash").alias("last"))
            .withColumn("upto", F.sum("words").over(Window.partitionBy("name").orderBy("bucket")))
        )
        ends = (
            histogram.join(state.select("_source", "wanted"), F.col("name").eqNullSafe(F.col("_source")))
            .where("upto > wanted")
            .groupBy("name")
            .agg(F.min(F.struct("bucket", "upto", "words", "first", "last")).alias("end"))
        )
        ended = F.col("end").isNotNull()
        state = (
            state.select(*keep, "wanted", "low")
            .join(ends, F.col("_source").eqNullSafe(F.col("name")), "left")
            .select(
                *keep,
                F.when(ended, F.col("wanted") - F.col("end.upto") + F.col("end.words")).otherwise(F.col("wanted")).alias("wanted"),
                F.when(ended, F.shiftleft("end.bucket", bits)).otherwise(F.col("low")).alias("low"),
                "end",
            )
            .checkpoint()
        )
        if not state.where("end.first < end.last").limit(1).count():
            break
    # The bucket left holds one document (or equal ones): it is taken if that comes closer to the target.
    more = F.coalesce(F.col("wanted") * 2 >= F.col("end.words"), F.lit(False))
    return state.select(*keep, F.when(more, F.col("end.last") + 1).otherwise(F.col("low")).alias("_below"))


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_REPEATS, id_col: str = "doc_id",
    text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (words taken, repeats counted).

    Every document is taken ``copies`` times, 0 to ``most``.  A source's taken words
    differ from its target by at most half its boundary document, or half of all rows
    equal to it in id and text, which share their fate.  Null and blank texts have
    size 0 and are taken whenever their hash falls below the threshold; null is a
    source of its own.  An empty table gives an empty result.  Columns of ``docs`` that
    bear one of the added names are replaced.
    """
    hashed = document_hash(id_col, text_col)
    sized = docs.select(F.col(source_col).alias("source"), word_count(text_col).alias("size"), hashed.alias("hash")).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = _thresholds(sized, source_targets(sizes, weights, most))
    added = ("size", "source_size", "target", "copies", "taken")
    # Blank documents of a source at its limit may lie below the threshold, too.
    copies = F.least(F.col("_times") + (F.col("_hash") < F.col("_below")).cast("long"), F.lit(most)).cast("int")
    return (
        docs.drop(*added)
        .withColumns({"size": word_count(text_col), "_hash": hashed})
        .join(bounded_broadcast(plan, BROADCAST_SOURCES), F.col(source_col).eqNullSafe(F.col("_source")))
        .withColumn("copies", copies)
        .withColumn("taken", F.col("size") * F.col("copies"))
        .drop("_source", "_hash", "_times", "_below")
    )
