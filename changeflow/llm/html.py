"""Main text of web pages by the best-scoring stretch of words.

A page is read as a sequence of words and tags.  Words score positive and tags
negative, and the article is the contiguous stretch with the highest sum, which
one linear scan finds.  How much a word or tag counts depends on the element it
belongs to; the weights come from pages whose own markup labels the article.
Elements that never hold article text (menus, adverts, ...) are left out.  Forms
and elements with a telling name (``sidebar-right``) are left out too, unless
the page keeps its article or most of its words in them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.rows import annotate, expand

# Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# Elements that part words without starting a block.
SPACES = frozenset(("br", "td", "th", "img"))
INLINE = frozenset("a abbr b cite code em i label mark q s small span strong sub sup td th time u".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NO_TEXT = frozenset("aside button canvas datalist dialog footer form head iframe menu nav noscript object select svg template".split())
LABELS = frozenset(("label", "legend"))  # left out in forms
ARTICLE = frozenset(("article", "main"))
# Words in class, id and role that name page furniture.
FURNITURE = re.compile(
    r"(?!(?:has|no|with|without)[-_])(?:[a-z0-9]+[-_]+)*(?:ads?|advert\w*|alert|banner|breadcrumbs?|byline-share|comments?|complementary|consent|"
    r"contentinfo|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pager|pagination|popup|"
    r"promo\w*|recommended|related|replies|respond|search|share|sharing|sidebar|signup|site-header|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:[-_]+[a-z0-9]+)*"
)
# Words that name texts of other authors or pages, and words that such names are made of beside them.  Other
# names with these words tell what a text is about: ``category-advertising``, ``recipe-cookies``.
FOREIGN = re.compile(r"ads?|advert\w*|comments?|consent|cookies?|disqus|gdpr|promo\w*|recommended|related|replies|respond|sponsor\w*")
COMPANIONS = frozenset(
    "area article articles banner bar block body bottom box container content feed footer form group header inner item left link links list "
    "main message modal module notice page pages panel placeholder popup post posts reader right section sidebar site slot stories story "
    "text thread title top unit user widget wrap wrapper".split()
)
# Classes that blog software gives an entry itself.
ENTRY = frozenset(("h-entry", "hentry", "type-page", "type-post"))
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""\s(?:hidden(?=[\s/>=]|$)|aria-hidden\s*=\s*["']?true)""", re.IGNORECASE)
PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|xmp)\b[^>]*(?:>.*?(?:</\1\b[^>]*(?:>|\Z)|\Z)|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>=]++|=)*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|([^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)


def _foreign(name: str) -> bool:
    parts = [p for p in re.split("[-_]+", name) if not p.isdigit()]
    telling = [p for p in parts if FOREIGN.fullmatch(p)]
    return bool(telling) and all(p in COMPANIONS or p in telling for p in parts)


def _furniture(name: str, attributes: str) -> str:
    """``always`` for an element that never holds article text, ``named`` for one
    that only looks so, ``foreign`` if it seems to hold texts of others, else empty."""
    if name in NO_TEXT and name != "form":
        return "always"
    if not attributes or name in ("html", "body", "article", "main"):
        return "named" if name == "form" else ""
    if HIDDEN.search(attributes):
        return "always"
    names = " ".join("".join(x) for x in NAMES.findall(attributes)).lower().split()
    if ENTRY.intersection(names):
        return "named" if name == "form" else ""
    names = [n for n in names if FURNITURE.fullmatch(n)]
    if name != "form" and any(map(_foreign, names)):
        return "foreign"
    return "named" if names or name == "form" else ""


class _Part:
    """An article or a piece of furniture: its place among the pieces of a page
    and its words outside links, first without those in foreign elements, then all."""

    def __init__(self, name: str, kind: str, depth: int, start: int, words: list[int]):
        self.name, self.kind, self.depth, self.start, self.end = name, kind, depth, start, start
        self.words = tuple(words)

    def close(self, end: int, words: list[int]) -> None:
        self.end = end
        self.words = (words[0] - self.words[0], words[1] - self.words[1])


def _left_out(parts: list[_Part], words: list[int]) -> Iterator[_Part]:
    """The furniture that holds neither the page's article nor most of its words."""
    count = 0 if words[0] else 1  # foreign elements count if there is nothing else
    bodies = []
    for name in ARTICLE:
        body = max((p for p in parts if p.name == name), key=lambda p: p.words, default=None)
        if body and (body.words[0] or 2 * body.words[1] > words[1]):
            bodies.append(body)
    for p in parts:
        if p.kind and not any(p.start <= b.start and b.end <= p.end for b in bodies):
            if 2 * p.words[count] <= words[count] or (p.kind == "foreign" and not count):
                yield p


def read_page(page: str | None) -> Iterator[tuple[str, str, str, bool]]:
    """(kind, element, text, in article) of each tag and text, in page order.

    ``kind`` is ``text`` for text that may belong to an article, ``block`` for a
    start tag that begins a block, ``tag`` for any other start tag and ``end``
    where a block ends.  What is inside page furniture is left out.
    """
    stack: list[str] = []
    open_tags: Counter = Counter()
    hidden = None  # depth of the element whose content is left out
    pieces: list[tuple[str, str, str, bool]] = []
    parts: list[_Part] = []
    open_parts: list[_Part] = []
    words = [0, 0]
    foreign = 0  # open foreign elements

    def close(depth: int) -> None:
        nonlocal hidden, foreign
        for name in stack[depth:]:
            open_tags[name] -= 1
        del stack[depth:]
        if hidden is not None and depth <= hidden:
            hidden = None
        while open_parts and depth <= open_parts[-1].depth:
            part = open_parts.pop()
            part.close(len(pieces), words)
            foreign -= part.kind == "foreign"

    for m in PIECE.finditer(page or ""):
        _, slash, name, attributes, text = m.groups()
        if text:
            if hidden is None:
                pieces.append(("text", stack[-1] if stack else "body", text, bool(open_tags["article"])))
                if not open_tags["a"]:
                    n = len(text.split())
                    words[1] += n
                    words[0] += 0 if foreign else n
            continue
        if not name:
            continue
        name = name.lower()
        if slash:
            if open_tags[name]:
                close(len(stack) - 1 - stack[::-1].index(name))
            if name in BLOCKS and hidden is None:
                pieces.append(("end", name, "", False))
            continue
        if name in BLOCKS and open_tags["p"]:  # a block ends an open paragraph
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth] in BLOCKS:
                    if stack[depth] == "p":
                        close(depth)
                    break
        if hidden is None:
            outside = not (open_tags["article"] or open_tags["main"])
            kind, space = "block" if name in BLOCKS else "tag", " " if name in SPACES else ""
            pieces.append((kind, name, space, bool(open_tags["article"]) or name == "article"))
            if name not in VOID:
                role = _furniture(name, attributes)
                if role == "always" or (name in LABELS and open_tags["form"]):
                    hidden = len(stack)
                elif role or name in ARTICLE or (name == "header" and outside):
                    parts.append(_Part(name, role or ("named" if name == "header" else ""), len(stack), len(pieces), words))
                    open_parts.append(parts[-1])
                    foreign += role == "foreign"
        if name not in VOID:
            stack.append(name)
            open_tags[name] += 1
    close(0)
    done = 0
    for part in _left_out(parts, words):
        if part.start >= done:
            yield from pieces[done : part.start]
            done = part.end
    yield from pieces[done:]


def _known(name: str) -> str:
    return name if name in BLOCKS or name in INLINE or name in NO_TEXT or name in VOID else "other"


def _evidence(page: str | None) -> Iterator[tuple[str, str, int, int]]:
    """(kind, element, inside, outside): words and tags by place, of a page that labels its article."""
    inside, outside = Counter(), Counter()
    for kind, name, text, labelled in read_page(page):
        if kind != "end":
            key = ("word" if kind == "text" else "tag", _known(name))
            (inside if labelled else outside)[key] += len(text.split()) if kind == "text" else 1
    if inside:
        for key in inside | outside:
            yield *key, inside[key], outside[key]


def learn_weights(pages: DataFrame, text: str = "html") -> dict[tuple[str, str], float]:
    """Score of a word or tag by element, from the pages that have an ``article`` element.

    A word counts as the share of such words that lie in articles, a tag as
    minus the share of such tags that lie outside, times the words per tag of
    an article.  Only sums by element name reach the driver (under 200 rows).
    """
    found = expand(pages, [text], "kind string, element string, inside bigint, outside bigint", lambda: _evidence)
    rows = found.groupBy("kind", "element").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()
    total = Counter()
    for r in rows:
        total[r["kind"]] += r["inside"]
    per_tag = max(total["word"], 1) / max(total["tag"], 1)
    weights = {}
    for r in rows:
        share = (r["inside"] + 0.5) / (r["inside"] + r["outside"] + 1)
        weights[r["kind"], r["element"]] = share if r["kind"] == "word" else (share - 1) * per_tag
    weights["word", ""], weights["tag", ""] = 0.5, -0.5 * per_tag  # elements that no labelled page has
    return weights


def best_stretch(scores: Sequence[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the highest sum, (0, 0) if none is positive."""
    best = total = 0.0
    start = first = last = 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, first, last = total, start, i + 1
    return first, last


def main_text(page: str | None, weights: dict[tuple[str, str], float]) -> str:
    """The blocks of the best-scoring stretch, one per line; empty if the page has no words."""
    pieces, scores = [], []
    for kind, name, text, _ in read_page(page):
        pieces.append((kind, text))
        key = ("word" if kind == "text" else "tag", _known(name))
        score = 0.0 if kind == "end" else weights.get(key, weights[key[0], ""])
        scores.append(score * len(text.split()) if kind == "text" else score)
    first, last = best_stretch(scores)
    blocks, parts = [], []
    for kind, text in [*pieces[first:last], ("end", "")]:
        if kind in ("text", "tag"):
            parts.append(text)
        else:
            if block := " ".join(html.unescape("".join(parts)).split()):
                blocks.append(block)
            parts = []
    return "\n".join(blocks)


def with_main_text(pages: DataFrame, weights: dict[tuple[str, str], float], text: str = "html", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``main_text``; a null or empty page has an empty one."""
    return annotate(pages, [text], pages.columns if keep is None else keep, "main_text string", lambda: lambda t: (main_text(t, weights),))
