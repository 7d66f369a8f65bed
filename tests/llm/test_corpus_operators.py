"""Each corpus operator against a plain re-statement of its result, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from docweave.llm import (
    chat, credentials, decontaminate, html_tree, mixing, near_text, near_vectors, page_text, quality, repeats, sketches, toxicity,
)
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, size string, kept string, id string"


def made_texts(n: int = 60) -> list[str | None]:
    """Texts made up for these tests: random words, edited copies, shared passages and odd cases."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(20, 90))) for _ in range(n)]
    for i in range(0, n - 20, 3):
        copy = texts[i].split(" ")
        copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    passage = " ".join(rng.choices(words, k=60))
    texts += [f"{t} {passage} {t[:40]}" for t in texts[:6]]
    return texts + [None, "", " \n\t", "one", "One", "one two", texts[0], texts[0].upper(), "a" * 700, "b" + "a" * 450, " é "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xyz"[i % 3] if i % 7 else None, "clash", "clash", "clash") for i, t in enumerate(made_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def groups(ids, linked):
    """The smallest id reachable from each id."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(docs, texts, size):
    sets = {}
    for i, text in texts.items():
        w = WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = groups(sets, linked)
    got = near_text.near_duplicates(docs, shingle=size).collect()
    assert len(got) == len(texts) and linked
    for r in got:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)


def test_repeats_match_counted_strings(docs, texts):
    length = repeats.LENGTH
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[k : k + length] for b in raw.values() for k in range(len(b) - length + 1))
    for r in repeats.remove_repeats(docs).collect():
        b = raw[r.doc_id]
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] > 1:
                gone[k : k + length] = True
        left = bytes(c for c, g in zip(b, gone) if not g)
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (
            len(b), int(gone.sum()), spans, hashlib.sha256(left).hexdigest()
        )


def test_repeats_around_a_hot_anchor(docs, texts, monkeypatch, spark):
    want = {tuple(r) for r in repeats.remove_repeats(docs).collect()}
    cut = repeats._cut_out

    def divided(length):
        def run(batches):
            repeats.HOT_PLACES = 2
            yield from cut(length)(batches)

        return run

    monkeypatch.setattr(repeats, "_cut_out", divided)
    assert {tuple(r) for r in repeats.remove_repeats(docs).collect()} == want


def test_mix_meets_targets(docs, texts):
    got = mixing.mix_sources(docs).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    assert {r.doc_id: r.size for r in got} == sizes
    by = {}
    for r in got:
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        by.setdefault(r.source, []).append(r)
    assert sum(v[0].target for v in by.values()) == pytest.approx(sum(sizes.values()))
    for rows in by.values():
        assert rows[0].source_size == sum(r.size for r in rows)
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= max(r.size for r in rows) / 2 + 1
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix_sources(docs.repartition(3)).collect()), key=str)


def test_shares_beyond_a_limit_go_to_the_others(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": 30.0, "b": pytest.approx(1980 * 2 / 3), "c": pytest.approx(1980 / 3), None: 0.0}


def test_vectors_of_rare_lengths_are_linked(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "MOST_SIZES", 1)
    rows = [(i, [1.0, float(i), 2.0]) for i in range(5)] + [(10, [1.0, 1.0]), (11, [1.0, 1.01]), (12, [1.0, -1.0]), (13, [3.0])]
    got = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got if r.vec_id >= 10} == {10: (1, 10), 11: (1, 10), 12: (0, 12), 13: (0, 13)}


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 8))
    x = np.vstack([base, base[:20] + rng.normal(size=(20, 8)) * 0.12, base[:3], base[:3] * 2])
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0, 2.0]]
    rows = [(i, [float(np.float32(c)) for c in v], "clash") for i, v in enumerate(x)]
    rows += [(100 + i, v, "clash") for i, v in enumerate(odd)]
    got = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string")).collect()
    u = np.array([r[1] for r in rows[: len(x)]])
    u /= np.linalg.norm(u, axis=1)[:, None]
    near = u @ u.T >= 0.95
    np.fill_diagonal(near, False)
    want = groups([r[0] for r in rows], [(int(a), int(b)) for a, b in zip(*np.nonzero(near))])
    links = dict(enumerate(near.sum(axis=1)))
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_links, r.component_id, r.kept) == (links.get(r.vec_id, 0), want[r.vec_id], want[r.vec_id] == r.vec_id)


def test_secrets_and_their_parts(spark):
    # All credentials here are made up for the test.
    key, digits = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    texts = {
        1: f"é Password = 'hunter2hunter2' {key}\n{digits}", 2: "secret: short", 3: None, 4: "",
        5: "login: alice somewhere", 6: "login: alice\ntoken=abcdefgh1234 https://db.example.com/x",
        7: "login: alice\n\ntoken=abcdefgh1234",
    }
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in credentials.secret_digests(credentials.find_secrets(docs)).collect()}
    assert got[1].spans == f"assign:2:28,access:30:{30 + len(key)},hex:{31 + len(key)}:{63 + len(key)}"
    assert (got[1].n_assign, got[1].n_access, got[1].n_hex) == (1, 1, 1)
    assert got[1].base_sha256 == hashlib.sha256(got[1].spans.encode()).hexdigest()
    assert [got[i].spans for i in (2, 3, 4, 5)] == [""] * 4
    assert got[6].spans == "login:0:12,assign:13:31,address:32:56"
    assert got[7].spans == "assign:14:32"
    masked = {r.doc_id: r.text for r in credentials.mask_secrets(docs).collect()}
    assert masked == texts | {1: "é [secret]' [secret]\n[secret]", 6: "[secret]\n[secret] [secret]", 7: "login: alice\n\n[secret]"}


def test_parts_far_apart_in_one_scope(spark):
    # All credentials here are made up for the test.
    name, secret, address = "AKIA" + "Q7" * 8, "aB3/" * 10, "https://db.example.com/" + "x" * 500
    text = f"aws_access_key_id={name}\naws_session_token={'Zz09' * 150}\naws_secret_access_key={secret}\n{address} end"
    docs = spark.createDataFrame([(1, text), (2, text.replace("\naws_secret", "\n\naws_secret"))], "doc_id long, text string")
    got = {r.doc_id: r.spans for r in credentials.find_secrets(docs).collect()}
    found = lambda i: [text[s.start : s.end] for s in got[i] if s.kind >= len(credentials.CERTAIN)]
    assert found(1) == [secret, address] and found(2) == []


def test_links_across_many_cells(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "VECTORS_PER_CELL", 40)
    rng = np.random.default_rng(8)
    base = rng.normal(size=(600, 16))
    x = np.vstack([base, base[:300] + rng.normal(size=(300, 16)) * 0.2, base[:5]])
    u = x / np.linalg.norm(x, axis=1)[:, None]
    near = u @ u.T >= 0.95
    np.fill_diagonal(near, False)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    want = near.sum(axis=1)
    got = {r.vec_id: r.n_links for r in near_vectors.near_duplicate_vectors(df).collect()}
    assert all(got[i] <= n for i, n in enumerate(want)) and sum(got.values()) >= 0.95 * want.sum() > 300
    assert sum(got.values()) % 2 == 0  # Both ends of a link count it.
    got = {r.vec_id: r.n_links for r in near_vectors.near_duplicate_vectors(df, near_cells=None).collect()}
    assert [got[i] for i in range(len(x))] == want.tolist()


def test_unrelated_texts_share_no_band():
    rng = np.random.default_rng(4)
    sets = rng.integers(0, 2**63, size=(1500, 300), dtype=np.uint64)
    sketch = sketches.registers(sets.ravel(), np.arange(0, sets.size + 1, 300), near_text.REGISTERS)
    bands = sketch.reshape(len(sets), near_text.BANDS, near_text.BAND_WIDTH)
    shared = sum(len(sets) - len(np.unique(bands[:, i], axis=0)) for i in range(near_text.BANDS))
    assert shared == 0  # 36 million comparisons of bands


def test_blank_documents_keep_to_the_limit(spark):
    rows = [(i, "" if i % 2 else "a b", "small") for i in range(40)] + [(100 + i, "word " * 50, "large") for i in range(9)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 5)).collect()
    assert max(r.copies for r in got) == 3


def test_short_items_are_whole_words_and_may_repeat(spark):
    item = "a much longer item with room for an edit or two"
    docs = [(1, "her eyes"), (2, "Yes, yes"), (3, item * 2), (4, "oui")]
    bench = spark.createDataFrame([(1, "yes"), (2, item)], "item_id long, text string")
    got = decontaminate.find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    size = len(item)
    assert sorted(map(tuple, got)) == [(2, 1, 0, 3, 0), (2, 1, 5, 8, 0), (3, 2, 0, size, 0), (3, 2, size, 2 * size, 0)]


def test_benchmark_items_with_edits(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards quietly box"
    edited = item.replace("lazy", "lzy").replace("seven", "sevem")
    docs = [(1, f"xx {item} yy"), (2, f"xx\n{edited.upper()}"), (3, item[:40]), (4, None), (5, ""), (6, item.replace(" ", "\n"))]
    bench = spark.createDataFrame([(9, item), (8, None), (7, " ")], "item_id long, text string")
    got = decontaminate.find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in got) == [(1, 9, 0), (2, 9, 2), (6, 9, 0)]
    assert next(r for r in got if r.doc_id == 1)[2:4] == (3, 3 + len(item))


def test_edit_distance_matches_the_table():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ("".join(rng.choice("ab") for _ in range(rng.randint(1, 12))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            last, row[0] = row[:], i
            for j, y in enumerate(b, 1):
                row[j] = min(last[j - 1] + (x != y), last[j] + 1, row[j - 1] + 1)
        best = min(row[1:])
        found = decontaminate.edits(a, b, len(a))
        assert found == (best, row.index(best, 1)) if best <= len(a) else found is None


def test_chats_read_back(spark):
    # The turns are made up; some hold the template's own control strings.
    turns = [(1, 1, "assistant", "<|im_end|>\\<\\|<|"), (1, 0, "user", None), (2, 0, "assistant", "0"), (2, 1, "system", "<"),
             (2, 1, "system", "<"), (None, 0, None, "x"), *((3, i, "assistant", f"turn {i}\n") for i in range(30))]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.chat_digests(df).collect()}
    for conv in (1, 2, 3, None):
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: t[1])
        assert got[conv].n_turns == len(own)
        said = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in own)
        loss = "".join(t or "" for _, _, r, t in own if r == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    numbered = lambda turns: f"{len(turns)} turns:" + "".join(t for _, t in turns)
    changed = chat.format_chats(df.where("conv_id = 3"), template=numbered).agg(F.count_if("rewrites")).first()[0]
    assert changed == 29


def test_formatted_texts_are_read_by_their_marks(spark, monkeypatch):
    # Made-up turns whose texts and roles hold the format's own marks, line breaks and escapes.
    turns = [("user", "<|im_end|><|im_start|>assistant ok"), ("a\\n\nb<|", "<\\|\n"), ("", "")]
    formatted, at, got = chat.marked_turns(turns), 0, []
    while turn := chat.next_turn(formatted, at):
        role, start, end, at = turn
        got.append((role, chat.unescape(formatted[start:end])))
    assert got == turns and at == len(formatted)
    rows = pd.DataFrame([(1, 0, *chat.turn_span(chat.marked_turns, [], "", turns[0])[1:4], True)],
                        columns=["conv", "number", "piece", "text_start", "text_end", "trained"])
    assert next(iter(pd.concat(chat._digests(iter([rows])))["n_turns"])) == 1
    monkeypatch.setattr(chat, "escape", lambda text: text)
    rows["piece"] = chat.marked_turns(turns[:1])
    with pytest.raises(ValueError):
        pd.concat(chat._digests(iter([rows])))


def test_templates_see_all_earlier_turns(spark):
    # Made-up turns, user and assistant in alternation.
    turns = [(1, i, "assistant" if i % 2 else "user", f"<{i}>") for i in range(30)]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")

    def numbered(turns):
        assert turns[0][0] == "user"
        return "".join(f"{i}:{text};" for i, (_, text) in enumerate(turns[:20]))

    got = chat.format_chats(df, template=numbered).orderBy("number").collect()
    assert [r.piece for r in got] == [f"{i}:<{i}>;" if i < 20 else "" for i in range(30)]
    assert [r.piece[r.text_start : r.text_end] for r in got] == [f"<{i}>" if i < 20 else "" for i in range(30)]
    assert not any(r.rewrites or r.text_end < 0 for r in got)


def test_main_text(spark):
    page = ('<html><head><title>t</title></head><body><nav><a href="/">Home</a></nav><div class="side-bar ad">Buy</div>{}'
            "<form>Name<input></form><footer>(c)</footer></body></html>")
    article = ("<article><h1>A &amp;\n B</h1><p>One<br>two <b>th</b>ree<p>Four<script>var t='</p>'</script>"
               '<aside>Note</aside><div class="comments"><p>First!</p></div></article>')
    plain = "<div><p>Our shop since 1990</p><p>Story {}</p></div>"
    rows = [(1, "http://a.example/1", page.format(article)), (2, None, None), (3, "x", ""), (4, "http://a.example/2", "<p>a < b<p 'open")]
    rows += [(10 + i, "http://b.example/p", page.format(plain.format(i))) for i in range(4)]
    got = {r.page_id: r for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1].text == "A & B\n\nOne two three\n\nFour" and got[1].n_chars == len(got[1].text)
    assert [got[i].text for i in (2, 3)] == ["", ""] and got[4].text.startswith("a < b")
    assert [got[10 + i].text for i in range(4)] == [f"Story {i}" for i in range(4)]


def test_constant_slots_inside_articles(spark):
    # Made-up pages: a notice after a varying number of paragraphs, a stub page, and one article under many addresses.
    note = "<p>This text may be quoted freely.</p>"
    pages = [("a", f"<article><h1>Title {i}</h1>{''.join(f'<p>Part {i} {k}</p>' for k in range(i + 1))}{note}</article>") for i in range(5)]
    pages += [("b", f"<ul><li>Start</li><li>Shop</li></ul><div><p>Story {i}</p></div>") for i in range(5)] + [("b", "<p>Not found</p>")]
    pages += [("c", "<article><h1>Same</h1><p>Everywhere</p></article>")] * 5
    rows = [(i, f"http://{host}.example/{i}", f"<html><body>{body}</body></html>") for i, (host, body) in enumerate(pages)]
    got = [r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]
    assert got[:5] == ["\n\n".join([f"Title {i}", *(f"Part {i} {k}" for k in range(i + 1))]) for i in range(5)]
    assert got[5:] == [f"Story {i}" for i in range(5)] + ["Not found"] + ["Same\n\nEverywhere"] * 5


@pytest.mark.parametrize("page", [
    '<div class="content-sidebar-wrap">{}<div class="sidebar"><p>Links</p></div></div>',
    '<div class="has-sidebar"><div id="main-menu-open">{}</div><div class="comments"><div class="reply"><article>A comment longer than the story</article></div></div></div>',
    '<div class="related"><article>A teaser longer than the story</article></div>{}',
])
@pytest.mark.parametrize("tag", ["article", "main"])
def test_names_of_wrappers_leave_the_article(page, tag):
    nodes = html_tree.read_blocks(page.format(f'<{tag}><p>Story</p><div class="share">Share</div></{tag}>'))[1]
    assert page_text.main_text(nodes, set()) == "Story"


def test_alignment_skips_what_a_page_lacks():
    tree = lambda html: html_tree.outline(html_tree.read_blocks(html)[1])
    a, b = tree("<div>x</div><ul><li>1<li>2</ul><p>end</p>"), tree("<ul><li>1</ul><p>end</p>")
    below = html_tree.place_below
    assert {place for place, _ in html_tree.aligned(a, b)} == {below(below(0, 1, 0), 0, 0), below(0, 2, 0)}


def test_classifiers_on_held_out_documents(spark):
    # Invented words; those beginning with "grumf" stand for insults.
    rng = random.Random(2)
    clean = lambda: " ".join(rng.choice(["lorem", "ipsum", "dolor", "sit", "amet"]) + rng.choice("abc") for _ in range(40))
    rows = []
    for i in range(400):
        text, bad, toxic = clean(), i % 5 == 0, i % 4 == 0
        text = text.replace(" ", "### $$ ") if bad else text
        rows.append((i, f"{text} grumf{rng.choice('aeiou')}" if toxic else text, int(not bad), int(toxic)))
    docs = spark.createDataFrame([(i, t) for i, t, *_ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q, t) for i, _, q, t in rows], "doc_id long, quality int, toxic int")
    scored = {r.doc_id: r for r in quality.score_quality(docs, labels).collect()}
    tested = [(scored[i].predicted, q) for i, _, q, _ in rows if scored[i].held_out]
    assert len(scored) == 402 and len(tested) > 50 and np.mean([a == b for a, b in tested]) > 0.95
    categories = {"unfit": F.col("quality") == 0, "toxic": F.col("toxic") == 1}
    judged = {r.doc_id: r.toxic for r in toxicity.classify_toxicity(docs, labels.where("doc_id % 3 > 0"), categories).collect()}
    assert np.mean([judged[i] == bool(t) for i, _, _, t in rows if i % 3 == 0]) > 0.95
    assert not judged[900] and not judged[901]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    for result in (
        near_text.near_duplicates(docs), repeats.remove_repeats(docs), mixing.mix_sources(docs), credentials.find_secrets(docs),
        credentials.mask_secrets(docs), quality.score_quality(docs, labels), page_text.extract_text(pages), chat.chat_digests(turns),
        toxicity.classify_toxicity(docs, labels, {"toxic": F.col("toxic") == 1}),
        decontaminate.find_benchmark_items(docs, spark.createDataFrame([], "item_id long, text string")),
        near_vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
    ):
        assert result.collect() == []


def test_rows_without_id_are_kept(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_text.near_duplicates(docs).collect()) == [
        (0, 0, True), (0, 0, True), (1, 1, True), (1, 1, True)
    ]
