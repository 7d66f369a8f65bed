"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from compare import diff
from docweave.operators import changes, freshness, items, vectors


def _same_for_any_split(spark, df, op, splits=(1, 3, 16)):
    base = op(df).toPandas()
    for n in splits:
        other = op(df.repartition(n)).toPandas()
        assert diff(other, base) == ([], []), n


@pytest.mark.parametrize("op", [items.file_index, items.document_stats, lambda s: items.index_rows(items.file_index(s))])
def test_gold_ops(spark, sf001, op):
    _same_for_any_split(spark, spark.read.parquet(f"{sf001}/parsed_files.parquet"), op)


@pytest.mark.parametrize("op", [changes.index_as_of, changes.change_summary])
def test_change_ops(spark, sf001, op):
    _same_for_any_split(spark, spark.read.parquet(f"{sf001}/gold_changes.parquet"), op)


def test_vector_and_status_ops(spark, sf001):
    _same_for_any_split(spark, spark.read.parquet(f"{sf001}/item_vectors.parquet"), vectors.latest_vectors)
    _same_for_any_split(spark, spark.read.parquet(f"{sf001}/source_status.parquet"), freshness.source_freshness)
