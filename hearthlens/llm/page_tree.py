"""A small, forgiving reader of HTML pages: text blocks with the style node that each belongs to.

Reading a page takes time in proportion to its length, however deeply its elements are nested.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Elements whose text is part of the line around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)

# Elements that an opening block element ends, if they are still open.
CLOSED_BY_BLOCKS = frozenset({"p", "h1", "h2", "h3", "h4", "h5", "h6"})
CLOSED_BY_SAME = frozenset({"li", "dt", "dd", "tr", "td", "th", "option"})

# Elements that are never text, or never the main text, whatever they hold.
NOISE_TAGS = frozenset(
    "head title script style noscript template svg canvas iframe object nav footer aside form button select textarea "
    "input dialog menu".split()
)
MAIN_TAGS = frozenset({"article", "main"})

HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Elements that introduce what follows them.
LABELS = HEADINGS | {"caption", "dt", "th"}

# Elements of running text, which often have names such as "social-policy" for what they are about.
TEXT_TAGS = frozenset({"p", "blockquote", "pre", "dt", "dd", "li", "td", "th", "figcaption"})

# Words in class, id and role attributes that name a part outside of the main text.
NOISE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices popup promo related replies "
    "reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)

_WHITE_SPACE = re.compile(r"\s+")
_NAME_PARTS = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """A line of text; ``node`` stands for the tags, classes and ids from the root to it."""

    node: int
    noise: bool
    inside_main: bool
    label: bool
    text: str


def _names_noise(tag: str, names: str) -> bool:
    """Whether an element's names say that it is no main text.

    One word is enough for a part of the page.  A line of text needs a name
    that says nothing else, and headings are what they are.
    """
    if not names or tag in HEADINGS or tag in MAIN_TAGS or tag in ("html", "body"):
        return False
    if tag in TEXT_TAGS:
        return any(words and NOISE_WORDS.issuperset(words) for words in map(_NAME_PARTS.findall, names.split()))
    return not NOISE_WORDS.isdisjoint(_NAME_PARTS.findall(names))


class _Node:
    """An element; ``noise``: its tag or one above rules its text out; ``named``: only names or a form speak against it."""

    __slots__ = ("above", "inside_main", "mark", "named", "noise", "size", "style", "tag")

    def __init__(self, tag: str, style: int, noise: bool, named: bool, above: _Node | None):
        self.tag, self.style, self.noise, self.named, self.above = tag, style, noise, named, above
        self.inside_main = above is not None and (above.inside_main or tag in MAIN_TAGS)
        # The nearest element from here up that names or a form speak against.
        self.mark = self if named else above and above.mark
        self.size = 0


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Node("", 0, False, False, None)]
        self.nodes = self.open[:]
        self._tags: Counter[str] = Counter()
        self.mains: list[_Node] = []
        self.blocks: list[tuple[_Node, str]] = []
        self._line: list[str] = []
        self._at = self.open[0]

    def end_line(self) -> None:
        if self._line:
            text = _WHITE_SPACE.sub(" ", "".join(self._line)).strip()
            if text:
                self.blocks.append((self._at, text))
            self._line = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        if tag not in INLINE:
            ends = CLOSED_BY_BLOCKS | ({tag} & CLOSED_BY_SAME)
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k].tag in ends:
                    self._close(k)
                    break
                if self.open[k].tag not in INLINE:
                    break
        above = self.open[-1]
        names = " ".join(value or "" for key, value in attrs if key in ("class", "id", "role")).lower()
        ruled_out = tag in NOISE_TAGS and tag != "form"
        named = tag == "form" or _names_noise(tag, names)
        # A header inside the article holds its title; any other belongs to the page.
        noise = above.noise or ruled_out or (tag == "header" and not above.inside_main)
        style = above.style
        if tag not in INLINE or ruled_out or named:
            style = xxhash.xxh64_intdigest(" ".join([tag, *sorted(set(names.split()))]), above.style)
        self.open.append(_Node(tag, style, noise, named, above))
        self.nodes.append(self.open[-1])
        self._tags[tag] += 1
        if tag in MAIN_TAGS:
            self.mains.append(self.open[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        if self._tags[tag]:
            self._close(next(k for k in range(len(self.open) - 1, 0, -1) if self.open[k].tag == tag))

    def _close(self, k: int) -> None:
        self._tags.subtract(node.tag for node in self.open[k:])
        del self.open[k:]

    def handle_data(self, data: str) -> None:
        here = self.open[-1]
        if self._line and (here.noise != self._at.noise or here.mark is not self._at.mark):
            self.end_line()
        if not self._line:
            self._at = here
        self._line.append(data)


def _clear_wrappers(reader: _Reader) -> None:
    """Take the mark from elements that hold most of the page's main text, whatever their names say.

    The main text is that of the main element, if it is more than twice as long
    as the longest article; else of that article and any at least half as long;
    or of the whole page if it has neither.
    """
    if not any(node.mark for node, _ in reader.blocks):
        return
    for node, text in reader.blocks:
        node.size += 0 if node.noise else len(text)
    # Elements are listed after those that hold them, so one pass back adds up what each holds.
    for node in reversed(reader.nodes[1:]):
        node.above.size += node.size
    longest = max((node.size for node in reader.mains if node.tag == "article"), default=0)
    parts = [node for node in reader.mains if node.tag != "article" and node.size > 2 * longest]
    parts = parts or [node for node in reader.mains if node.tag == "article" and node.size and 2 * node.size >= longest]
    parts = set(parts or reader.nodes[:1])
    around = set()
    for node in reversed(reader.nodes):
        if node.above and (node in parts or node in around):
            around.add(node.above)
    nearest: dict[_Node | None, _Node | None] = {None: None}
    for node in reader.nodes:
        part = nearest[node] = node if node in parts else nearest[node.above]
        node.named = node.named and node not in around and not (part and 2 * node.size > part.size)
        node.mark = node if node.named else node.above and node.above.mark


def page_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page, in order; ``noise`` tells those that markup names as no main text.

    Character references are decoded, and white space within a block is one blank.
    """
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_line()
    _clear_wrappers(reader)
    return [
        Block(node.style, node.noise or node.mark is not None, node.inside_main, node.tag in LABELS, text)
        for node, text in reader.blocks
    ]
