"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, scaled down by
the share of them that lies in links.  The element whose children's densities
add up highest holds the article.  The least density on the way from it up to
the body is the threshold that other parts have to reach to count as text too.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, another declaration, or a tag (closing mark, name, attributes).  A quote that never ends doesn't hide the tag's end.
_MARKUP = re.compile(
    r"""<(?:(?P<comment>!--)|(?P<other>[!?])|(?P<close>/?)(?P<name>[A-Za-z][^\s/>]*)"""
    r"""(?:(?P<attrs>(?:[^>"']++|"[^"]*"|'[^']*')*+)>|(?P<plain>[^>]*)>))"""
)
_LABELS = re.compile(r"""(?i)(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup: it ends at their own closing tag only.
RAW = {name: re.compile(rf"(?i)</{name}(?=[\s/>])") for name in ("script", "style", "title", "textarea", "iframe", "noframes")}
#: Elements that begin and end a block of text; all others run on within one.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td "
    "tfoot th thead tr ul".split()
)
#: Elements of plain text, kept without regard to their density beside the main text.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote ul ol dl table".split())
#: Elements that a page's article never consists of.
ASIDE = frozenset("nav aside footer head noscript template svg math canvas object audio video select button dialog menu".split())
#: Words that, as the first or last part of a class, an id or a role, mark such parts of a page.
ASIDE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertisements advertising sponsor sponsored promo promotion banner nav navbar "
    "navigation menu breadcrumb breadcrumbs sidebar complementary footer footnav contentinfo header masthead topbar toolbar cookie "
    "cookies consent gdpr notice notices notification alert popup modal overlay newsletter subscribe subscription signup login "
    "search comment comments commentlist discussion disqus replies respond share sharing social related recommended recommendations "
    "widget widgets pagination pager skip".split()
)
_WRAPPERS = frozenset("html body main article".split())
_NEGATIONS = frozenset("has with no without is not hide show".split())


def _marks_aside(attrs: str) -> bool:
    for found in _LABELS.finditer(attrs):
        for label in (found[1] or found[2] or found[3] or "").split():
            parts = [x for x in re.split(r"[-_:]+|(?<=[a-z])(?=[A-Z])", label) if x]
            if parts and parts[0].lower() not in _NEGATIONS and not ASIDE_WORDS.isdisjoint((parts[0].lower(), parts[-1].lower())):
                return True
    return False


class _Page:
    """The elements of a page in page order, each with its parent, and the pieces of text with their elements."""

    def __init__(self, source: str):
        self.names, self.parents, self.aside, self.in_link = ["html"], [-1], [False], [False]
        self.pieces: list[tuple[int, str]] = []
        self._stack, self._open = [0], {"html": [0]}
        # For each open element: the places in the stack of the innermost block and of the paragraph that a block would end.
        self._scopes = [(0, -1)]
        self._read(source)

    def _read(self, source: str) -> None:
        at, last = 0, source.rfind(">") + 1
        while found := _MARKUP.search(source, at, last):
            self._text(source[at : found.start()])
            at = found.end()
            if found["comment"]:
                end = source.find("-->", at)
                at = len(source) if end < 0 else end + 3
            elif found["other"]:
                end = source.find(">", at)
                at = len(source) if end < 0 else end + 1
            elif found["close"]:
                self._end(found["name"].lower())
            else:
                name, attrs = found["name"].lower(), found["attrs"] or found["plain"] or ""
                if name in RAW:
                    end = RAW[name].search(source, at)
                    at = len(source) if end is None else end.start()
                elif name in VOID:
                    if name in ("br", "hr"):
                        self.pieces.append((self._stack[-1], " "))
                else:
                    self._start(name, attrs)
        # A tag or comment that the page's end cuts off is no text.
        rest = source[at:]
        cut = re.search(r"<[A-Za-z/!?]", rest)
        self._text(rest[: cut.start()] if cut else rest)

    def _text(self, text: str) -> None:
        if text:
            self.pieces.append((self._stack[-1], html.unescape(text)))

    def _start(self, name: str, attrs: str) -> None:
        block, paragraph = self._scopes[-1]
        if name in BLOCKS and paragraph >= 0:
            self._pop_to(paragraph)
            block, paragraph = self._scopes[-1]
        node, parent = len(self.names), self._stack[-1]
        self.names.append(name)
        self.parents.append(parent)
        self.in_link.append(name == "a" or self.in_link[parent])
        self.aside.append(name in ASIDE or name == "form" or name not in _WRAPPERS and (name == "header" or _marks_aside(attrs)))
        self._stack.append(node)
        place = len(self._stack) - 1
        if name in BLOCKS:
            self.pieces.append((node, " "))
            block, paragraph = place, place if name == "p" else -1
        self._scopes.append((block, paragraph))
        self._open.setdefault(name, []).append(place)

    def _end(self, name: str) -> None:
        places = self._open.get(name)
        # The end of an inline element doesn't end the blocks inside it.
        if places and places[-1] > 0 and (name in BLOCKS or places[-1] > self._scopes[-1][0]):
            self._pop_to(places[-1])

    def _pop_to(self, place: int) -> None:
        while len(self._stack) > place:
            node = self._stack.pop()
            self._scopes.pop()
            self._open[self.names[node]].pop()
            if self.names[node] in BLOCKS:
                self.pieces.append((node, " "))


def _density(chars: int, tags: int, link_chars: int, link_tags: int, link_share: float) -> float:
    """Characters per tag times log(chars / link chars * tags / link tags), to a base that grows with the text in links.

    The base is 2 at least, so that a few characters without a link don't count for much.
    """
    if not chars:
        return 0.0
    tags = max(tags, 1)
    free = chars / max(link_chars, 1) * tags / max(link_tags, 1)
    base = math.log(chars / max(chars - link_chars, 1) * link_chars + link_share * chars + math.e**2)
    return chars / tags * max(math.log(free, base), 0.0)


def _drop_asides(page: _Page, own: list[int]) -> list[bool]:
    """Whether each element lies in a part that is no article: wrappers of one, and a form around most of the page, are kept."""
    n = len(page.names)
    wraps, within = [False] * n, list(own)
    for i in range(n - 1, 0, -1):
        parent = page.parents[i]
        wraps[parent] = wraps[parent] or wraps[i] or page.names[i] in ("article", "main")
        if not page.aside[i] or page.names[i] == "form":
            within[parent] += within[i]
    dropped, in_article = [False] * n, [False] * n
    for i in range(1, n):
        parent, name = page.parents[i], page.names[i]
        in_article[i] = in_article[parent] or name in ("article", "main")
        aside = page.aside[i] and not wraps[i]
        if name == "form":
            aside = aside and 2 * within[i] <= within[0]
        elif name == "header":
            aside = aside and not in_article[i]
        dropped[i] = dropped[parent] or aside
    return dropped


def _kept_elements(page: _Page) -> list[bool]:
    """Whether the text right inside each element belongs to the main text."""
    n, names, parents = len(page.names), page.names, page.parents
    own = [0] * n
    for node, text in page.pieces:
        own[node] += len(text) - text.count(" ")
    dropped = _drop_asides(page, own)
    chars = [0 if dropped[i] else own[i] for i in range(n)]
    links = [chars[i] if page.in_link[i] else 0 for i in range(n)]
    texts = list(chars)
    tags = [0 if dropped[i] else 1 for i in range(n)]
    link_tags = [int(names[i] == "a" and not dropped[i]) for i in range(n)]
    for i in range(n - 1, 0, -1):
        for count in (chars, links, tags, link_tags):
            count[parents[i]] += count[i]
    share = links[0] / max(chars[0], 1)
    density = [_density(chars[i], tags[i], links[i], link_tags[i], share) for i in range(n)]
    # Text right inside an element counts as a child with one tag.
    total = [_density(texts[i], 1, texts[i] if page.in_link[i] else 0, int(page.in_link[i]), share) for i in range(n)]
    for i in range(n - 1, 0, -1):
        total[parents[i]] += density[i]
    best = max(range(n), key=lambda i: (total[i], -i))
    path = [best]
    while parents[path[-1]] >= 0:
        path.append(parents[path[-1]])
    threshold = min(density[i] for i in path)
    whole = next((i for kind in ("article", "main") for i in reversed(path) if names[i] == kind), best)
    on_path = set(path[path.index(whole) + 1 :]) if whole == best else set()
    kept = [False] * n
    for i in range(n):
        parent = parents[i]
        if dropped[i]:
            continue
        if i == whole or i in on_path:
            kept[i] = True
        elif parent >= 0 and kept[parent]:
            kept[i] = parent not in on_path or density[i] >= threshold or names[i] in PROSE and not links[i]
    return kept


def main_text(source: str | None) -> str:
    """The article of an HTML page in one line; empty for a null or a page without text."""
    page = _Page(source or "")
    kept = _kept_elements(page)
    return " ".join("".join(text for node, text in page.pieces if kept[node] or text == " ").split())


def extract_main_text(pages: DataFrame, markup: str = "html", text: str = "text") -> DataFrame:
    """Every page with its main text in place of the markup; all other columns stay, and each row is judged alone.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts
    and readers' comments are left out, and nothing else.  Character
    references are decoded; white space, inside a block as between blocks,
    becomes one space.  A null, an empty page and one without any text give an
    empty text.  Memory grows with the longest page, not with the table.  A
    column already named ``text`` is replaced.
    """
    others = [c for c in pages.columns if c not in (markup, text)]
    schema = pages.select(*[F.col(f"`{c}`") for c in others]).schema.add(text, "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(x.as_py()) for x in batch.column(len(others))), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*others, text])

    return pages.select(*[F.col(f"`{c}`") for c in others], F.col(f"`{markup}`").cast("string")).mapInArrow(run, schema)
