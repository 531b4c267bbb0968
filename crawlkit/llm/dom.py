"""A small tree of a web page's block elements, and the alignment of two such trees."""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator
from itertools import groupby

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<button\b(?:(?!<button\b).)*?</button\s*>"
    r"|<(/?)([a-z][a-z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?/a-z][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split())
#: Elements that end when one of the same kind begins beside them.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPES = {"ul", "ol", "menu", "dl", "table"}
#: Elements that arrange a page; text, lists and tables stand in them.
_FRAMES = frozenset("#page html body div section main article aside nav header footer form".split())
#: Elements that hold one piece of a longer text.
_PIECES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th tr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that never hold main text.
_NEVER = frozenset("head nav footer menu dialog".split())
#: Elements that hold no main text unless they are wrapped around all of it.
CHROME = frozenset("head nav footer aside form fieldset dialog menu".split())
#: Words in class, id or role names of parts that are not main text.
_CHROME_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|comments?|replies|disqus|"
    r"sidebar|menu|nav\w*|breadcrumbs?|footer|social|share|sharing|related|search|login|signup|complementary|contentinfo)(?=$|[\s_-])", re.I)
#: Names of parts that hold reader comments.
_READERS = re.compile(r"(?:^|\s)(?:(?:post|user|reader)s?[_-])?(?:comments?|replies|disqus)(?:[_-](?:list|area|section|thread|wrapper))?(?=$|\s)", re.I)
#: Elements nested deeper than this become part of the one at this depth, which keeps their texts in order.
DEEPEST = 200


class Node:
    """A block element: its tag, the names it bears, and its texts and child elements in order.

    ``anchor`` is the element's id, which may be made from a title's words. Elements with
    equal ``label`` can be aligned; digits in an id often number the page.
    """

    __slots__ = ("tag", "names", "anchor", "label", "parts", "number")

    def __init__(self, tag: str, names: str = "", anchor: str = ""):
        self.tag, self.names, self.anchor, self.parts, self.number = tag, names, anchor, [], -1
        self.label = " ".join(filter(None, (tag, names, re.sub(r"\d+", "", anchor))))

    @property
    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]

    def chrome(self, inside_article: bool) -> bool:
        """True if the element's tag or names hint that it is not main text."""
        return self.tag not in ("html", "body") and self._hinted(inside_article)

    def _hinted(self, inside_article: bool) -> bool:
        if self.tag in CHROME or (self.tag == "header" and not inside_article):
            return True
        if self.tag in _HEADINGS:
            return False
        title = self.anchor and (self.titled() or (inside_article and self.tag == "section"))
        return bool(_CHROME_NAME.search(self.names) or (_CHROME_NAME.fullmatch if title else _CHROME_NAME.search)(self.anchor))

    def titled(self) -> bool:
        """True if the element begins with a heading that holds the words of its id."""
        first = next((p for p in self.parts if isinstance(p, Node) or p.strip()), None)
        return isinstance(first, Node) and first.tag in _HEADINGS and _slug(self.anchor) in _slug(first.own_text())

    def readers(self) -> bool:
        """True if the element's names say that it holds reader comments."""
        return bool(_READERS.search(self.names) or _READERS.search(self.anchor))

    def shape(self) -> str:
        """The structure of the element; like elements in a row count once."""
        return f"{self.label}({','.join(s for s, _ in groupby(c.shape() for c in self.children))})"

    def layout(self) -> str:
        """The elements that arrange the page, down to the article; like elements in a row count once."""
        frames = [] if self.tag in ("article", "main") else [c.layout() for c in self.children if c.tag in _FRAMES]
        return f"{self.label}({','.join(s for s, _ in groupby(frames))})"

    def own_text(self) -> str:
        return "\n".join(filter(None, (clean(p) for p in self.parts if isinstance(p, str))))


def clean(text: str) -> str:
    """Decoded text with each stretch of white space as one space."""
    return " ".join(html.unescape(text).split())


def _slug(text: str) -> str:
    return re.sub(r"[\W_]+", "-", text.lower()).strip("-")


def parse(page: str) -> Node:
    """The tree of a page; badly nested and cut-off markup is read as browsers do, roughly."""
    root = Node("#page")
    stack, text, at = [root], [], 0

    def flush() -> None:
        if text:
            stack[-1].parts.append("".join(text))
            text.clear()

    for token in _TOKEN.finditer(page):
        text.append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag not in BLOCKS:
            if tag == "br":
                text.append(" ")
            continue
        flush()
        if token[2]:
            if depth := next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0):
                del stack[depth:]
            continue
        if stack[-1].tag == "p":
            stack.pop()
        if tag == "body":
            del stack[next((i for i, n in enumerate(stack) if n.tag == "head"), len(stack)):]
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in _SCOPES or tag not in _SIBLINGS:
                break
            if stack[depth].tag in _SIBLINGS[tag]:
                del stack[depth:]
                break
        names = [(kind.lower(), "".join(value)) for kind, *value in _NAMES.findall(token[4])]
        node = Node(tag, " ".join(v for kind, v in names if kind != "id"), " ".join(v for kind, v in names if kind == "id"))
        if len(stack) > DEEPEST:
            node.parts = stack[-1].parts
        else:
            stack[-1].parts.append(node)
        if tag != "hr":
            stack.append(node)
    text.append(page[at:])
    flush()
    return root


def outline(node: Node) -> list:
    """The tree as nested lists (label, children), with like children in a row as one."""
    return [node.label, [outline(next(same)) for _, same in groupby(node.children, key=Node.shape)]]


def align(node: Node, wrapper: list) -> None:
    """Numbers the nodes that simple tree matching pairs with nodes of ``wrapper``, an outline.

    The matching pairs equal labels, keeps the order of children and pairs as many nodes as
    possible. Like siblings in a row match as one. Numbers follow the outline from the top.
    """
    known: dict[tuple[int, int], tuple[int, list]] = {}

    def match(a: Node, b: list) -> tuple[int, list]:
        """How many nodes pair below ``a`` and ``b``, and which children do."""
        if a.label != b[0]:
            return 0, []
        if (id(a), id(b)) not in known:
            left, right = [list(same) for _, same in groupby(a.children, key=Node.shape)], b[1]
            best = [[(0, None)] * (len(right) + 1) for _ in range(len(left) + 1)]
            for i, group in enumerate(left):
                for j, other in enumerate(right):
                    both = match(group[0], other)[0]
                    best[i + 1][j + 1] = max((best[i][j][0] + both, "both") if both else (0, "up"), (best[i][j + 1][0], "up"), (best[i + 1][j][0], "left"))
            pairs, i, j = [], len(left), len(right)
            while i and j:
                step = best[i][j][1]
                if step == "both":
                    pairs.append((left[i - 1], right[j - 1]))
                i, j = i - (step != "left"), j - (step != "up")
            known[id(a), id(b)] = best[-1][-1][0] + 1, pairs
        return known[id(a), id(b)]

    numbers: dict[int, int] = {}

    def count(b: list) -> None:
        numbers[id(b)] = len(numbers)
        for child in b[1]:
            count(child)

    def number(a: Node, b: list) -> None:
        a.number = numbers[id(b)]
        for group, other in match(a, b)[1]:
            for like in group:
                number(like, other)

    count(wrapper)
    if match(node, wrapper)[0]:
        number(node, wrapper)


def blocks(node: Node, inside_article: bool = False) -> Iterator[tuple[int, str, bool]]:
    """All blocks of text in page order: their nodes' numbers, texts, and if they lie in an article."""
    inside_article = inside_article or node.tag in ("article", "main")
    for part in node.parts:
        if isinstance(part, Node):
            yield from blocks(part, inside_article)
        elif block := clean(part):
            yield node.number, block, inside_article


def texts(tree: Node, template: Callable[[int, str], bool] = lambda number, block: False) -> list[str]:
    """The blocks of the main text in page order.

    Blocks that ``template`` knows go first, but for headings beside text that they
    introduce: many articles may have a part of the same title. Tags and names then hint at other parts
    that are not main text; parts around the article stay, whatever they are called. The
    article is the element with most of the text left, where each hint around it divides by
    ten; if there are ``article`` or ``main`` elements with text, it lies in one of them.
    Reader comments are the article only if the page has no other text of 40 characters.
    """
    found: list[tuple[str, tuple[int, ...], bool]] = []
    titles: dict[int, int] = {}
    ends: dict[int, int] = {}
    sizes: dict[int, float] = {}
    lengths: dict[int, int] = {}
    around: dict[int, tuple[bool, tuple[int, ...]]] = {}
    comments: set[int] = set()

    def walk(node: Node, unit: Node, hints: tuple[int, ...], inside_article: bool) -> None:
        inside_article = inside_article or node.tag in ("article", "main")
        unit = unit if node.tag in _PIECES else node
        for part in node.parts:
            if isinstance(part, Node):
                if part.tag in _NEVER:
                    continue
                hinted = part.chrome(inside_article)
                if hinted and part.readers():
                    comments.add(id(part))
                start = len(found)
                walk(part, unit, (*hints, id(part)) if hinted else hints, inside_article)
                if part.tag in _HEADINGS and node.tag not in ("#page", "html", "body"):
                    titles.update(dict.fromkeys(range(start, len(found)), id(node)))
            elif block := clean(part):
                known = template(node.number, block)
                found.append((block, hints, known))
                if not known:
                    sizes[id(unit)] = sizes.get(id(unit), 0) + len(block) / 10 ** len(hints)
                    lengths[id(unit)] = lengths.get(id(unit), 0) + len(block)
                    around.setdefault(id(unit), (inside_article, hints))
        ends[id(node)] = len(found)

    walk(tree, tree, (), False)
    written = [unit for unit in sizes if comments.isdisjoint(around[unit][1])]
    if all(lengths[unit] < 40 and not around[unit][0] for unit in written):
        written = list(sizes)
    article = max(written, key=lambda unit: (around[unit][0], sizes[unit]), default=None)
    wrappers = set(around[article][1]) if article else set()
    kept, below = [], len(found)
    for i in range(len(found) - 1, -1, -1):
        block, hints, known = found[i]
        if i not in titles:
            below = len(found) if known or not wrappers.issuperset(hints) else i
        if wrappers.issuperset(hints) and (not known or (i in titles and below < ends[titles[i]])):
            kept.append(block)
    return kept[::-1]
