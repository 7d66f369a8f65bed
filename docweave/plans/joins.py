"""Join helpers: broadcast only what a count proves small, and leave wide rows where they are stored."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.session import new_run_dir


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged.

    ``df`` is checkpointed (written once below ``spark.checkpoint.dir``) before
    the check, so the counted rows are the ones the join then reads, without
    computing them twice or holding them in memory.  Above the bound the join
    falls back to a shuffle.
    """
    return broadcast_if_small(df, max_rows)[0]


def broadcast_if_small(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Like :func:`bounded_broadcast`, also saying whether the broadcast was chosen."""
    kept = df.checkpoint(eager=True)
    n = kept.limit(max_rows + 1).count()
    return (F.broadcast(kept), True) if n <= max_rows else (kept, False)


def with_row_identity(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row``, the stored position of each row.

    Parquet scans expose it.  Any other input is first written as Parquet
    below ``spark.checkpoint.dir``, task by task and without a shuffle.
    """
    place = {"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
    try:
        placed = df.withColumns(place)
        placed.schema
        return placed
    except AnalysisException:
        folder = new_run_dir(df.sparkSession, "rows")
        df.write.parquet(folder)
        return df.sparkSession.read.schema(df.schema).parquet(folder).withColumns(place)


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``, a whole number that no other row has, the same whenever the result is read.

    It is made of the number of the row's file and its place there.
    """
    stored = with_row_identity(df)
    # One short row per stored file: less than the file listing a scan holds on the driver.
    files = [row["_file"] for row in stored.select("_file").distinct().orderBy("_file").collect()]
    numbers = df.sparkSession.createDataFrame(list(enumerate(files)), "_number long, _file string")
    key = F.shiftleft("_number", 40) + F.col("_row")
    return stored.join(F.broadcast(numbers), "_file").select(*df.columns, key.alias(name))


def join_in_place(stored: DataFrame, marks: DataFrame, how: str = "inner", max_rows: int = 1_000_000) -> DataFrame:
    """Join ``stored`` (see :func:`with_row_identity`) to ``marks`` on ``_file, _row`` without moving stored rows.

    The marks are cut into runs of at most ``max_rows`` stored positions, in
    the order of storage.  Each run is broadcast to a scan of only the files
    it covers, so a broadcast never grows with the tables and every stored
    byte is read once.  ``how`` is ``inner`` or ``left``.
    """
    marks = marks.checkpoint(eager=True)
    block = F.floor(F.col("_row") / max_rows)
    # One row per stored file and million rows: less than the file listing a scan holds on the driver.
    sizes = marks.groupBy("_file", block.alias("_block")).count().orderBy("_file", "_block").collect()
    runs, held = [[]], 0
    for size in sizes:
        if runs[-1] and held + size["count"] > max_rows:
            runs.append([])
            held = 0
        runs[-1].append((size["_file"], size["_block"]))
        held += size["count"]

    def upto(place) -> Column:
        return (F.col("_file") < place[0]) | ((F.col("_file") == place[0]) & (block <= place[1]))

    parts = []
    for n, run in enumerate(runs):
        part, chosen = stored, marks
        if run and how == "inner":
            part = part.where(F.col("_file").between(run[0][0], run[-1][0]))
        if n > 0:
            before = runs[n - 1][-1]
            part = part.where((F.col("_file") >= before[0]) & ~upto(before))
            chosen = chosen.where(~upto(before))
        if n < len(runs) - 1:
            part = part.where((F.col("_file") <= run[-1][0]) & upto(run[-1]))
            chosen = chosen.where(upto(run[-1]))
        parts.append(part.join(F.broadcast(chosen), ["_file", "_row"], how))
    return reduce(DataFrame.unionByName, parts).drop("_file", "_row")
