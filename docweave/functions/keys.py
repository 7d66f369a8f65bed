"""Content fingerprints and stable item keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docweave.schemas import ITEM_FIELDS


def content_hash(c="content") -> Column:
    """Lower-case hex SHA-256 of a binary column."""
    return F.sha2(F.col(c) if isinstance(c, str) else c, 256)


def search_id(
    hash_col="content_hash", fields=tuple(ITEM_FIELDS)
) -> Column:
    """Item key: SHA-256 of ``content_hash|id|type|page_id|page_number``.

    The item fields are written as decimal text with ``_`` for NULL.  A NULL
    content hash drops out together with its separator.
    """
    parts = [F.col(hash_col)]
    parts += [F.coalesce(F.col(f).cast("string"), F.lit("_")) for f in fields]
    return F.sha2(F.concat_ws("|", *parts), 256)
