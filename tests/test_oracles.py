"""Jobs over the sample tables compared with DuckDB statements of the same result."""

from __future__ import annotations

import pytest

from compare import diff
from docweave.operators import changes, items, passages, search


def test_index_sync_at_older_version(spark, duck, sf01):
    got = changes.index_as_of(spark.read.parquet(f"{sf01}/gold_changes.parquet"), 240).toPandas()
    want = duck.execute(changes.index_sync_sql(240)).df()
    assert diff(got, want) == ([], [])
