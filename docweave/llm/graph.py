"""Connected components of a link table, as repeated joins that no single task has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``: the smallest id it can reach.

    Alternates two steps until the links stop changing: every node hands its
    larger neighbours to its smallest neighbour, then its smaller ones.  Each
    step needs only a minimum per node, which is reduced before the shuffle, so
    a node with very many links costs no more than its rows.  The number of
    passes grows with the logarithm of the longest chain.  Links are written to
    the checkpoint folder after every pass.

    Links with a null end are ignored; an empty table gives an empty result.
    """
    edges = (
        links.where("a is not null and b is not null and a != b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u")
        edges = (
            small.select("v", "m").where("v != m").withColumnRenamed("v", "u").withColumnRenamed("m", "v")
            .unionByName(lowest.withColumnRenamed("m", "v"))
            .distinct()
            .checkpoint()
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()
        if state == before:
            break
        before = state
    roots = edges.select("v").distinct().select(F.col("v").alias("id"), F.col("v").alias("component"))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
