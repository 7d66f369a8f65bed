"""Find benchmark items inside documents, even where some characters were changed.

An item that occurs with at most ``e`` edits leaves one of ``e + 1`` pieces of it
untouched.  All pieces are looked up in a text at once with an automaton; around each
hit the whole item is compared by bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.session import ship_package

#: Edits allowed per character of an item.
ERROR_RATE = 0.05
#: Characters of benchmark items searched for in one pass over the documents.
PASS_CHARS = 4_000_000

_SPACES = "\t\n\v\f\r\x85\xa0\u2009\u200a\u202f\u3000"


def folded(text: str | None) -> str:
    """The text in lower case with white space as spaces; every character keeps its place."""
    text = text or ""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
    for space in _SPACES:
        low = low.replace(space, " ")
    return low


def edits(item: str, text: str, most: int) -> tuple[int, int] | None:
    """The fewest edits that turn ``item`` into a part of ``text``, and where that part ends.

    ``None`` if it takes more than ``most``.  One step per character of ``text`` updates
    a whole column of the distance table, kept as bits (Myers' method).
    """
    at = {}
    for i, c in enumerate(item):
        at[c] = at.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance, best = full, 0, len(item), None
    for end, c in enumerate(text, 1):
        same = at.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        grows, shrinks = down | ~(diagonal | up) & full, diagonal & up
        distance += bool(grows & top) - bool(shrinks & top)
        grows, shrinks = grows << 1 & full, shrinks << 1 & full
        up, down = shrinks | ~(diagonal | grows) & full, grows & diagonal
        if distance <= most and (best is None or distance < best[0]):
            best = distance, end
    return best


def pieces(item: str, rate: float) -> tuple[int, list[tuple[int, str]]]:
    """The edits an item may have, and one piece more than that, each with its place in the item."""
    budget = int(len(item) * rate)
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return budget, [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def _spelt(c: str) -> bool:
    """Whether words of this character's script are set apart: letters with case, and digits."""
    return c.isdigit() or c.lower() != c.upper()


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether a part of ``text`` neither starts nor ends inside a word."""
    return not any(0 < at < len(text) and _spelt(text[at - 1]) and _spelt(text[at]) for at in (start, end))


def find_items(text: str, items: list[str], budgets: list[int], automaton: ahocorasick.Automaton) -> list[tuple[int, int, int, int]]:
    """``(item, start, end, edits)`` for every place of a folded text that holds an item, none overlapping for one item."""
    found, seen = [], {}
    for last, places in automaton.iter(text):
        for item, offset, length in places:
            start = last + 1 - length - offset
            size, budget = len(items[item]), budgets[item]
            # Pieces of one occurrence point to nearly the same start; the next one starts where it ends.
            if item in seen and start < seen[item] - budget:
                continue
            low = max(0, start - budget)
            if start >= 0 and text.startswith(items[item], start):
                match = (0, start + size)
            else:
                near = edits(items[item], text[low : start + size + budget], budget)
                match = near and (near[0], low + near[1])
            if match and (budget or whole_words(text, match[1] - size, match[1])):
                found.append((item, max(0, match[1] - size), match[1], match[0]))
                seen[item] = match[1]
    return found


@lru_cache(maxsize=2)
def _automaton(items: tuple[str, ...], rate: float) -> tuple[list[int], ahocorasick.Automaton]:
    places: dict[str, list] = {}
    budgets = []
    for i, item in enumerate(items):
        budget, parts = pieces(item, rate)
        budgets.append(budget)
        for offset, piece in parts:
            places.setdefault(piece, []).append((i, offset, len(piece)))
    automaton = ahocorasick.Automaton()
    for piece, where in places.items():
        automaton.add_word(piece, where)
    automaton.make_automaton()
    return budgets, automaton


def _passes(items: DataFrame, size: int) -> Iterator[list[tuple]]:
    """Distinct items, in portions of about ``size`` characters."""
    part, chars = [], 0
    for row in items.toLocalIterator():
        part.append((row.item_id, row.text))
        chars += len(row.text)
        if chars >= size:
            yield part
            part, chars = [], 0
    if part:
        yield part


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         rate: float = ERROR_RATE, pass_chars: int = PASS_CHARS) -> DataFrame:
    """``(id, item_id, start, end, edits)`` for every benchmark item found in a document.

    Case and the kind of white space do not matter.  ``start`` and ``end`` are
    code points; the start is exact when there are no edits.  An item may differ by
    ``rate`` edits per character, so a very short one must occur as it is, in whole words.  Documents
    free of items have no row.  Null and blank items are not looked for, null texts
    hold nothing, and repeated documents or items give repeated rows.  Benchmarks of any
    size are searched for in portions, each in one pass over the documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    result = spark.createDataFrame([], f"{schema}, start int, end int, edits int")
    item_type = pa.schema([("x", benchmark.limit(0).toArrow().schema.field("item_id").type)]).field("x").type
    for portion in _passes(benchmark.where(F.trim("text") != "").select("item_id", "text"), pass_chars):
        sent = spark.sparkContext.broadcast(([i for i, _ in portion], tuple(folded(t).strip() for _, t in portion)))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            names, items = sent.value
            budgets, automaton = _automaton(items, rate)
            for batch in batches:
                rows = [
                    (at, *match)
                    for at, text in enumerate(batch["text"])
                    for match in find_items(folded(text.as_py()), items, budgets, automaton)
                ]
                at, item, start, end, changed = ([r[i] for r in rows] for i in range(5))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(at, pa.int32())), pa.array([names[i] for i in item], item_type),
                     *(pa.array(x, pa.int32()) for x in (start, end, changed))],
                    names=["id", "item_id", "start", "end", "edits"],
                )

        result = result.unionByName(texts.mapInArrow(search, f"{schema}, start int, end int, edits int"))
    return result.withColumnRenamed("id", id_col)
