"""Contexts whose passages are relevant to the question yet unlike each other."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.operators.search import unit_rows
from docweave.session import ship_package

#: What relevance counts, and what likeness to a passage already chosen takes away.
RELEVANCE, LIKENESS = 0.7, 0.3
#: Passages are chosen from each question's first so many search results.
CANDIDATES = 100
RESULT = "question_id long, rank int, search_id string, path string, text string, score double"


def _choose(n: int):
    def run(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("search_id").reset_index(drop=True)
        vectors = unit_rows(found["embedding"].to_numpy())
        alike, left, chosen = None, list(range(len(found))), []
        while left and len(chosen) < n:
            worth = RELEVANCE * found["score"].to_numpy() - (0 if alike is None else LIKENESS * alike)
            best = max(left, key=lambda i: (round(worth[i], 9), -i))
            cosine = vectors @ vectors[best]
            alike = cosine if alike is None else alike.clip(min=cosine)
            chosen.append(best)
            left = [i for i in left if found["text"][i] != found["text"][best]]
        out = found.loc[chosen, ["question_id", "search_id", "path", "text", "score"]]
        out.insert(1, "rank", range(1, len(out) + 1))
        return out

    return run


def diverse_context(results: DataFrame, vectors: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` of each question's search results, chosen one after another.

    ``results`` are rows of a scoped search, at most some hundred per question, and
    ``vectors`` has ``search_id, embedding``.  Each choice has the greatest relevance less
    its likeness to what is already chosen; ties go to the smaller ``search_id``.  A text is
    chosen once, so fewer rows may result.  ``rank`` is the order of choice.
    """
    ship_package(results.sparkSession)
    found = results.join(vectors.select("search_id", "embedding"), "search_id")
    columns = ["question_id", "search_id", "path", "text", "score", "embedding"]
    return found.select(*columns).groupBy("question_id").applyInPandas(_choose(n), RESULT)
