"""Word search over index items, and its merging with the search by embeddings.

Items are ranked by BM25.  As in vector search, items are dealt into shards and
questions into blocks; a task builds the word lists of its shard, adds up the scores
of one question after the other and keeps the best.  A word that most items and
questions share therefore costs time in proportion, but never becomes rows.
Words travel as 64-bit hashes and items under short numbers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.operators.search import LATEST_QUESTIONS_SQL, blocked_top_k, latest_questions, numbered

WORD = r"[\p{L}\p{M}\p{N}]+"
#: How soon repeats of a word stop counting, and how much an item's length matters.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: Both rankings are merged from their first so many items; the constant dampens the top ranks.
MERGED_DEPTH, RANK_OFFSET = 100, 60


def words(text: str | Column) -> Column:
    """The maximal runs of letters, marks and numbers of the lower-cased text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _hashed(text: str) -> Column:
    return F.transform(words(text), lambda word: F.xxhash64(word))


def _word_scores(mean_length: float):
    """Scores of one block's questions, as lists of words and weights, for one shard's items, as lists of words."""

    def run(items: pd.DataFrame, questions: pd.DataFrame, k: int, decimals: int | None) -> pd.DataFrame:
        out = []
        if len(items) and len(questions):
            items = items.sort_values("item_id")
            ids, lengths = items["item_id"].to_numpy(), items["vec"].map(len).to_numpy()
            damped = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths / mean_length)
            asked = [np.array([(pair["word"], pair["weight"]) for pair in pairs], "i8,f8") for pairs in questions["vec"]]
            wanted = np.unique(np.concatenate([pairs["f0"] for pairs in asked]))
            # How often each wanted word is in each item, by word and then item.
            found, holder = np.concatenate(items["vec"].to_list()), np.repeat(np.arange(len(items)), lengths)
            word = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
            hit = wanted[word] == found
            pairs, times = np.unique(word[hit] * len(items) + holder[hit], return_counts=True)
            word, at = np.divmod(pairs, len(items))
            share = (SATURATION + 1) * times / (times + damped[at])
            first = np.searchsorted(word, np.arange(len(wanted) + 1))
            for question, weights in zip(questions["query_id"], asked):
                lists = [(slice(first[w], first[w + 1]), weight) for w, weight in zip(np.searchsorted(wanted, weights["f0"]), weights["f1"])]
                places = np.concatenate([at[part] for part, _ in lists])
                parts = np.concatenate([share[part] * weight for part, weight in lists])
                if len(places) * 8 < len(items):
                    places, back = np.unique(places, return_inverse=True)
                    scores = np.bincount(back, parts, len(places))
                else:
                    places, scores = np.arange(len(items)), np.bincount(places, parts, len(items))
                scores = scores if decimals is None else scores.round(decimals)
                best = np.flatnonzero(scores > 0)
                if len(best) > k:
                    best = best[scores[best] >= np.partition(scores[best], -k)[-k]]
                best = best[np.argsort(-scores[best], kind="stable")[:k]]
                out.append((np.full(len(best), question), ids[places[best]], scores[best]))
        columns = [np.concatenate(part) for part in zip(*out)] or [[], [], []]
        return pd.DataFrame(dict(zip(("query_id", "item_id", "score"), columns)))

    return run


def rank_by_words(questions: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``question_id, rank, place, score`` of the ``k`` items with ``place, text`` that match each question's words best."""
    items = items.select(F.col("place").alias("item_id"), _hashed("text").alias("vec")).checkpoint()
    n, mean = items.agg(F.count("*"), F.avg(F.size("vec"))).first()
    asked = latest_questions(questions).select(F.col("question_id").alias("query_id"), F.explode(F.array_distinct(_hashed("text"))).alias("word"))
    holding = items.select(F.explode(F.array_distinct("vec")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    weight = F.log(1 + (n - F.col("n") + 0.5) / (F.col("n") + 0.5))
    # A question's words are few, so its list is small.
    weighed = asked.join(holding, "word").groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("word", weight.alias("weight")))).alias("vec"))
    found = blocked_top_k(items, weighed, k, decimals=9, stored_items=True, score=_word_scores(mean or 1.0))
    return found.withColumnsRenamed({"query_id": "question_id", "item_id": "place"})


def keyword_search(questions: DataFrame, index: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` index items that match the words of each question best, by BM25.

    ``index`` has ``search_id, path, text``.  Questions count by the latest row of each id;
    repeats of a word in a question count once.  Rare words weigh more, by the number of
    items that hold them.  Scores are rounded to nine decimals and above 0; ties go to the
    smaller ``search_id``.  A question without words, or none that an item has, has no rows.
    """
    items = numbered(index.select("search_id", "path", "text"))
    return (
        rank_by_words(questions, items, k).join(items.select("place", "search_id", "path"), "place")
        .select("question_id", F.col("rank").cast("int").alias("rank"), "search_id", "path", "score")
    )


def merge_rankings(by_words: DataFrame, by_vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items per question that rank highest in two lists together.

    Both have ``question_id, rank, search_id`` and, if wanted, ``path``.  An item scores ``1 / (60 + rank)``
    in each list that holds it, so a question with one empty list is answered from the other.
    """
    key = [c for c in ("question_id", "search_id", "path") if c in by_words.columns]
    both = by_words.select(*key, F.col("rank").alias("keyword_rank")).join(
        by_vectors.select(*key, F.col("rank").alias("vector_rank")), key, "full_outer")
    parts = [F.coalesce(1 / (RANK_OFFSET + F.col(c)), F.lit(0.0)) for c in ("keyword_rank", "vector_rank")]
    order = Window.partitionBy("question_id").orderBy(F.desc("score"), "search_id")
    return (
        both.withColumn("score", F.round(parts[0] + parts[1], 12))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("question_id", "rank", *key[1:], "score", "keyword_rank", "vector_rank")
    )


def keyword_search_sql(index_sql: str, k: int = 10) -> str:
    """The result of :func:`keyword_search` over the index that ``index_sql`` selects, in DuckDB SQL."""
    found = f"regexp_extract_all(lower(text), '{WORD}')"
    return f"""
WITH i AS (SELECT search_id, path, {found} AS words FROM ({index_sql})),
size AS (SELECT count(*) AS items, avg(len(words)) AS mean FROM i),
f AS (SELECT search_id, path, len(words) AS len, word, count(*) AS f
      FROM (SELECT search_id, path, words, unnest(words) AS word FROM i) GROUP BY ALL),
n AS (SELECT word, count(*) AS n FROM f GROUP BY word),
q AS (SELECT question_id, unnest(list_distinct({found})) AS word FROM ({LATEST_QUESTIONS_SQL})),
s AS (SELECT question_id, search_id, path,
             round(sum(ln(1 + (items - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len / mean)), 9) AS score
      FROM q JOIN f USING (word) JOIN n USING (word), size GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, search_id) AS rank FROM s WHERE score > 0)
SELECT question_id, CAST(rank AS INTEGER) AS rank, search_id, path, score FROM r WHERE rank <= {k}
"""
