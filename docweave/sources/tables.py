"""Reading the service's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The service's own tables, each stored as <root>/<name>.parquet.
TABLES = (
    "landing_files",
    "parsed_files",
    "gold_changes",
    "item_vectors",
    "assistants",
    "source_status",
    "questions",
    "documents",
    "benchmark",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the Parquet files of one table under ``root``.

    The schema is taken from the current files, as a file stream requires a
    fixed schema.  A table may be one file or a folder of part files; files
    that are added to the folder are picked up as they arrive.
    """
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern, because a stream accepts a single file only when one matches it.
    return reader.parquet(f"{table_path(root, name)[:-1]}[t]")
