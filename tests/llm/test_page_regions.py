"""Main text of pages made up for the test: shared headings, edited copies, and markup that is nested or broken."""

from __future__ import annotations

import time

import pytest

from docweave.llm import html_tree, page_text


def texts(spark, pages: list[str]) -> list[str]:
    rows = [(i, f"https://made-up.example/{i}", page, 1) for i, page in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    return [r.text for r in page_text.extract_text(table).orderBy("page_id").collect()]


@pytest.mark.parametrize("pages", [2, 3, 5])
def test_headings_that_articles_share_stay(spark, pages):
    def recipe(i: int) -> str:
        return (f"<nav>Home</nav><article><p>All recipes</p><h1>Dish {i}</h1><h2>Ingredients</h2><ul><li>{i} eggs</li></ul>"
                f"<h2>Method</h2><p>Boil for {i} minutes, then serve them at once.</p><p>Rate this</p></article>")

    got = texts(spark, [recipe(i) for i in range(pages)])
    want = ["Dish {0}", "Ingredients", "{0} eggs", "Method", "Boil for {0} minutes, then serve them at once."]
    assert got == ["\n\n".join(want).format(i) for i in range(pages)]


def test_edited_copies_keep_all_their_text(spark):
    parts = [f"Paragraph {n} of an article that three pages hold." for n in range(5)]
    copies = [[p + (" Edited." if n == i else "") for n, p in enumerate(parts)] for i in range(3)]
    pages = ["<main>" + "".join(f"<p>{p}</p>" for p in copy) + "</main>" for copy in copies]
    assert texts(spark, pages) == ["\n\n".join(copy) for copy in copies]


def test_deep_and_broken_markup(spark):
    deep = "<div>" * 1200 + "inside"
    assert texts(spark, [deep + " one", deep + " two", None, ""]) == ["inside one", "inside two", "", ""]
    begun = time.monotonic()
    for page in ("<div>" * 200_000 + "x", '<a href="' * 100_000, "<div><article>x</article>" * 40_000, "<div>" * 90_000 + "</p></ul>" * 60_000):
        nodes = html_tree.read_blocks(page)[1]
        tree = html_tree.outline(nodes, html_tree.marks_article(nodes))
        assert html_tree.read_outline(html_tree.write_outline(tree))[3] == tree[3]
    assert time.monotonic() - begun < 60
