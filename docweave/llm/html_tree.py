"""A small HTML reader: blocks of text in page order, and an outline of what may be main text."""

from __future__ import annotations

import html
import json
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from zlib import crc32

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*(?:>|\Z)|([^<]+|<)""", re.S
)
_NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup; it is skipped.
RAW = frozenset("script style noscript template textarea title iframe object svg math".split())
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that never belong to an article.
APART = frozenset("head nav footer aside form button select dialog menu".split())
#: Words in a class, id or role that mark such parts whatever their element, unless they wrap the page's article.
APART_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr "
    "notice notices alert sidebar side menu nav navbar navigation breadcrumb breadcrumbs footer comment comments disqus "
    "respond replies reply share sharing social related recommended newsletter subscribe subscription popup modal overlay "
    "login search pagination pager toolbar widget complementary contentinfo".split()
)
ARTICLE = frozenset(("article", "main"))
#: What a pair of equal children counts in an alignment, more than any number of unequal ones.
EQUAL = 1 << 32


@dataclass
class Node:
    tag: str
    apart: bool
    article: bool
    named: bool = False
    above: Node | None = field(default=None, repr=False, compare=False)
    #: How many blocks around this one have a telling name.
    around: int = 0
    path: int = 0
    children: list[Node] = field(default_factory=list)
    text: list[str] = field(default_factory=list)


def _apart_by_element(tag: str, in_article: bool) -> bool:
    return tag in APART or tag == "header" and not in_article


def _apart_by_name(tag: str, attributes: str) -> bool:
    if not attributes or tag in ("body", "html", *ARTICLE):
        return False
    names = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)).lower()
    return not APART_NAMES.isdisjoint(re.split(r"[^a-z]+", names))


def _below(above: Node, tag: str, attributes: str = "") -> Node:
    """A new last child of ``above``."""
    apart = above.apart or _apart_by_element(tag, above.article)
    path = crc32(f"/{tag}".encode("utf-8", "surrogatepass"), above.path)
    around = above.around + above.named
    node = Node(tag, apart, above.article or tag in ARTICLE, _apart_by_name(tag, attributes), above, around, path)
    above.children.append(node)
    return node


def _named_around(node: Node) -> list[Node]:
    found = []
    while node := node.above:
        if node.named:
            found.append(node)
    return found


def _set_apart_by_name(nodes: list[Node]) -> None:
    """Set apart the blocks whose names say so, but not those around the page's article.

    Comments and teasers may be articles too.  The page's own is ``main`` or else lies
    in the fewest named blocks; of several such, it is the longest.
    """
    articles: list[tuple[Node, list[str]]] = []
    for node in nodes:
        if node.article and not node.apart:
            if not node.above.article:
                articles.append((node, []))
            articles[-1][1].extend(node.text)
    ranks = []
    for node, text in articles:
        length = len("".join(text).strip())
        ranks.append((length > 0, node.tag == "main", -node.around, length, node))
    wrappers = {id(n) for n in _named_around(max(ranks, key=lambda r: r[:4])[4])} if ranks else set()
    for node in nodes[1:]:
        node.apart = node.apart or node.above.apart or node.named and id(node) not in wrappers


def read_blocks(source: str) -> tuple[Node, list[Node]]:
    """The tree of block elements and all its nodes in page order; inline markup leaves only its text.

    Text that follows a nested block becomes an unnamed node of its own, so blocks keep their order.
    """
    root = Node("html", False, False)
    stack, nodes, at = [root], [root], 0
    open_text, opened, last_end = root, Counter(), source.rfind(">")
    while at < len(source):
        if at > last_end:  # no tag ends after this
            open_text.text.append(source[at:])
            break
        m = _TOKEN.match(source, at)
        if m is None:  # a tag with an open quote: take its first character as text
            open_text.text.append("<")
            at += 1
            continue
        at = m.end()
        closing, tag, attributes, text = m.groups()
        if text is not None:
            open_text.text.append(text)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if not closing and tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        known = tag in BLOCKS or tag in APART
        if not known:
            if tag in ("br", "td", "th") or tag in VOID:
                open_text.text.append(" ")
            elif closing or not _apart_by_name(tag, attributes):
                continue
            if tag in VOID or closing or tag in ("td", "th"):
                continue
        if closing:
            if not opened[tag]:
                continue
            while (ended := stack.pop().tag) != tag:
                opened[ended] -= 1
            opened[tag] -= 1
        else:
            # A new block ends an open paragraph, a new item the one before it.
            if stack[-1].tag == "p" or stack[-1].tag == tag and tag in ("li", "dt", "dd", "tr"):
                opened[stack.pop().tag] -= 1
            node = _below(stack[-1], tag, attributes)
            nodes.append(node)
            open_text = node
            if tag not in VOID:
                stack.append(node)
                opened[tag] += 1
                continue
        open_text = _below(stack[-1], "")
        nodes.append(open_text)
    _set_apart_by_name(nodes)
    return root, nodes


def block_text(node: Node) -> str:
    """The block's own text: references decoded, white space as single spaces."""
    return " ".join(html.unescape("".join(node.text)).split())


def node_key(node: Node, text: str) -> int:
    """A key of the text and of the elements around it."""
    return crc32(f"\n{text}".encode("utf-8", "surrogatepass"), node.path)


def marks_article(nodes: list[Node]) -> bool:
    return any(n.article and not n.apart for n in nodes)


Outline = list  # [tag, key of the own text, children, key of all text inside]


def outline(nodes: list[Node], marked: bool = False) -> Outline:
    """The tree of what may be main text, as tags and text keys; in ``marked`` pages only articles may."""
    found: dict[int, Outline] = {}
    for node in reversed(nodes):  # Children come after their parents.
        if node.apart:
            continue
        text = "" if marked and not node.article else block_text(node)
        inner = [x for c in node.children if (x := found.pop(id(c), None)) and (x[1] or x[2])]
        key = node_key(node, text) if text else 0
        found[id(node)] = [node.tag, key, inner, crc32(repr([x[3] for x in inner]).encode(), key) if inner else key]
    return found[id(nodes[0])]


def write_outline(tree: Outline) -> str:
    """The outline as one flat list in page order, so that it may be nested to any depth."""
    flat, left = [], [tree]
    while left:
        tag, key, inner, whole = left.pop()
        flat.append((tag, key, len(inner), whole))
        left += reversed(inner)
    return json.dumps(flat)


def read_outline(written: str) -> Outline:
    done: list[Outline] = []
    for tag, key, n, whole in reversed(json.loads(written)):
        done.append([tag, key, [done.pop() for _ in range(n)], whole])
    return done[0]


def text_keys(tree: Outline) -> set[int]:
    found, left = set(), [tree]
    while left:
        node = left.pop()
        found.add(node[1])
        left += node[2]
    return found - {0}


def _partners(left: list[Outline], right: list[Outline]) -> Iterator[tuple[int, int]]:
    """Pairs of two runs in order: members with the same text, if it occurs once in each, and between those by position."""
    once = [{k for k, n in Counter(x[3] for x in run).items() if n == 1} for run in (left, right)]
    at = {x[3]: i for i, x in enumerate(left) if x[3] in once[0] & once[1]}
    # The longest rising chain of places in ``left``.
    ends, chains = [], []
    for j, x in enumerate(right):
        if (i := at.get(x[3])) is not None:
            n = bisect_left(ends, i)
            ends[n:n + 1], chains[n:n + 1] = [i], [(i, j, chains[n - 1] if n else None)]
    equal, link = [(len(left), len(right))], chains[-1] if chains else None
    while link:
        equal.append(link[:2])
        link = link[2]
    i = j = 0
    for a, b in reversed(equal):
        yield from zip(range(i, a), range(j, b), strict=False)
        if a < len(left):
            yield a, b
        i, j = a + 1, b + 1


def aligned(model: Outline, page: Outline) -> Iterator[tuple[int, int]]:
    """Simple tree matching: the place in ``model`` of each node of ``page`` that has a counterpart, with its text key.

    Roots match if their tags do.  Children match in order so that most of those with
    equal text, and then most of all, find a partner; neighbours with the same tag, such
    as the items of a list, are one run.  A place is a key of the way to it.
    """
    waiting = [(model, page, 0)]
    while waiting:
        above, below, place = waiting.pop()
        if above[0] == below[0]:
            if below[1]:
                yield place, below[1]
            waiting += [(x, y, place_below(place, *at)) for x, y, at in _matched_children(above, below)]


def place_below(place: int, run: int, member: int) -> int:
    """The key of the ``member``-th child in the ``run``-th run of the node at ``place``."""
    return crc32(f"/{run}.{member}".encode(), place)


def _matched_children(model: Outline, page: Outline) -> Iterator[tuple[Outline, Outline, tuple[int, int]]]:
    """Children of two nodes that match, and where the first's are: their run and place in it."""
    left, right = ([list(g) for _, g in groupby(x[2], key=lambda c: c[0])] for x in (model, page))
    left_keys, right_keys = ([{c[3] for c in run} for run in side] for side in (left, right))

    def worth(i: int, j: int) -> int:
        return min(len(left[i]), len(right[j])) + EQUAL * len(left_keys[i] & right_keys[j])

    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in range(len(left) - 1, -1, -1):
        for j in range(len(right) - 1, -1, -1):
            both = worth(i, j) + best[i + 1][j + 1] if left[i][0][0] == right[j][0][0] else 0
            best[i][j] = max(both, best[i + 1][j], best[i][j + 1])
    i = j = 0
    while i < len(left) and j < len(right):
        if left[i][0][0] == right[j][0][0] and best[i][j] == worth(i, j) + best[i + 1][j + 1]:
            for a, b in _partners(left[i], right[j]):
                yield left[i][a], right[j][b], (i, a)
            i, j = i + 1, j + 1
        elif best[i + 1][j] >= best[i][j + 1]:
            i += 1
        else:
            j += 1
