"""The main text of web pages, by a wrapper learnt from all pages of a host.

The trees of a host's pages are aligned by simple tree matching with the page that
holds most of what they share.  A node whose text stays the same on most pages belongs to
the template; what varies is content.  The region from the first to the last varying
block is the main text, with all that lies inside, such as headings that many articles
share.  Parts that HTML itself sets apart (menus, forms, adverts and so on) never count,
and where a page marks its article, only the article counts.  Pages with the same content
count once, so an article is no template for being published under many addresses.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.html_tree import (
    Node, aligned, block_text, marks_article, node_key, outline, read_blocks, read_outline, text_keys, write_outline,
)
from docweave.plans.joins import bounded_broadcast
from docweave.session import ship_package

#: A node is template when over half of a host's pages, and at least this many, have the same text there.
LEAST_PAGES = 2
# Hosts up to this number are joined by broadcast; each has one outline or one short list of keys.
BROADCAST_HOSTS = 5_000


def main_text(nodes: list[Node], template: set[int]) -> str:
    """The blocks from the first to the last varying one, of the article if one is marked, an empty line between them.

    A marked article that has most of its blocks in common with other pages is an edited
    copy of theirs, and is given whole.
    """
    marked = marks_article(nodes)
    blocks = [(node_key(n, text), text) for n in nodes if n.text and not n.apart and (n.article or not marked) and (text := block_text(n))]
    varying = [i for i, (key, _) in enumerate(blocks) if key not in template]
    texts = [text for _, text in blocks]
    region = texts[varying[0] : varying[-1] + 1] if varying else []
    if marked and 2 * len(region) < len(texts):
        region = texts
    return "\n\n".join(region)


def _outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = []
        for page in batch["html"]:
            nodes = read_blocks(page.as_py())[1]
            trees.append(outline(nodes, marks_article(nodes)))
        yield pa.RecordBatch.from_arrays(
            [batch["host"], pa.array(map(write_outline, trees), pa.string()), pa.array([sorted(text_keys(t)) for t in trees], pa.list_(pa.int64()))],
            names=["host", "tree", "keys"],
        )


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        host, place, key = [], [], []
        for name, tree, model, shared in zip(*(batch[c].to_pylist() for c in ("host", "tree", "model", "shared")), strict=True):
            shared = set(shared)
            for where, text in aligned(read_outline(model), read_outline(tree)):
                if text in shared:
                    host.append(name)
                    place.append(where)
                    key.append(text)
        yield pa.RecordBatch.from_arrays([pa.array(host, pa.string()), pa.array(place, pa.int64()), pa.array(key, pa.int64())],
                                         names=["host", "place", "key"])


def learn_templates(pages: DataFrame) -> DataFrame:
    """``(host, template)``: the keys of the nodes that stay the same on a host's pages, from ``(host, html)`` rows."""
    trees = (
        pages.where("host is not null and html is not null")
        .mapInArrow(_outlined, "host string, tree string, keys array<long>").distinct().checkpoint()
    )
    sizes = bounded_broadcast(trees.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= LEAST_PAGES), BROADCAST_HOSTS)
    on_most = (F.col("n") >= LEAST_PAGES) & (F.col("n") * 2 > F.col("pages"))
    # Only texts that most pages have can stay the same in one place; the model is the page with most of them.
    shared = (
        trees.select("host", F.explode("keys").alias("key")).groupBy("host", "key").agg(F.count("*").alias("n"))
        .join(sizes, "host").where(on_most)
        .groupBy("host").agg(F.first("pages").alias("pages"), F.collect_set("key").alias("shared"))
    )
    shared = bounded_broadcast(shared, BROADCAST_HOSTS)
    held = F.size(F.array_intersect("keys", "shared"))
    models = trees.join(shared, "host").groupBy("host").agg(F.max(F.struct(held.alias("held"), "tree"))["tree"].alias("model"))
    models = bounded_broadcast(models.join(shared, "host"), BROADCAST_HOSTS)
    places = trees.join(models, "host").select("host", "tree", "model", "shared").mapInArrow(_matched, "host string, place long, key long")
    counted = places.groupBy("host", "place", "key").agg(F.count("*").alias("n"))
    return counted.join(shared, "host").where(on_most).groupBy("host").agg(F.collect_set("key").alias("template"))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            main_text(read_blocks(page.as_py())[1], set(known.as_py() or ())) if page.is_valid else ""
            for page, known in zip(batch["html"], batch["template"], strict=True)
        ]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())], names=["id", "url", "text"])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: its id, url, ``text`` and ``n_chars``, the text's code points.

    Character references are decoded, white space inside a block is one space, and
    blocks are joined by an empty line.  A null or empty page, or one without main text,
    has an empty text.  Pages without a host are read without a wrapper.  Repeated rows
    each get a row; an empty table gives an empty result; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(url_col, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    read = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.nullif(host, F.lit("")).alias("host"), F.col(html_col).alias("html"))
    templates = bounded_broadcast(learn_templates(read.select("host", "html")), BROADCAST_HOSTS)
    kind = pages.schema[id_col].dataType.simpleString()
    texts = read.join(templates, "host", "left").select("id", "url", "html", "template").mapInArrow(_extracted, f"id {kind}, url string, text string")
    return texts.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.char_length("text").cast("long").alias("n_chars"))
