"""Schemas of the layers: raw file listing, bronze, silver, gold and the index."""

from __future__ import annotations

from pyspark.sql import types as T

# One row per file as the binary-file source returns it.
FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

BRONZE_COLUMNS = ["path", "modificationTime", "length", "content_hash", "mime_type", "extension"]

SILVER_COLUMNS = ["content_hash", "path", "parsed", "converted_content", "error"]

# One element or page of a parsed document; both share this record.
ITEM_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("page_number", T.IntegerType()),
        T.StructField("content", T.StringType()),
    ]
)
ITEMS_SCHEMA = T.ArrayType(ITEM_SCHEMA)

ITEM_FIELDS = ["id", "type", "page_id", "page_number"]

GOLD_COLUMNS = [
    "content_hash",
    "path",
    "converted_content",
    "id",
    "type",
    "page_id",
    "page_number",
    "search_id",
    "text",
]

# Columns the search index keeps for every key.
INDEX_COLUMNS = ["search_id", "id", "text", "path", "content_hash"]

CHANGE_TYPES = ("insert", "update_preimage", "update_postimage", "delete")
