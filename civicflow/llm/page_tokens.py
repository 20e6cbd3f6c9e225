"""Web pages as nested tokens: structural elements, and slots of text between them."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

from xxhash import xxh64_intdigest

TEXT = "#"
# Elements that start and end a block of text. All others run within a line of text.
BLOCKS = set(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table caption tbody td "
    "tfoot th thead tr ul head".split()
)
# Blocks that only shape running text: without a class or id they are no tokens of their own.
PLAIN = set("p h1 h2 h3 h4 h5 h6 li dd dt pre blockquote hr tbody thead tfoot tr td th caption figcaption summary html".split())
# Elements whose text is never part of a page's own text.
SILENT = set("head title script style noscript template iframe object svg math canvas select textarea button audio video datalist".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# A new element of the first kind ends an open one of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
DEEPEST = 100  # elements below this depth belong to the last one above it
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Token:
    """An element with its content, a slot of text, or a group of tokens that repeats.

    ``chars``, ``link_chars`` and ``text`` (a hash, 0 when it differs between pages) describe the
    text inside; ``contexts`` holds hashes of up to three different pages that have the token.
    """

    label: str
    words: frozenset[str] = frozenset()
    children: list[Token] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    text: int = 0
    contexts: tuple[int, ...] = ()
    repeated: bool = False
    optional: bool = False
    level: int = 0

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Token("page")
        self.open = [self.root]
        self.deeper: list[str] = []  # open elements below the greatest depth
        self.texts: list[str] = []
        self.pieces: list[str] = []
        self.silent: list[str] = []  # open elements since the text fell silent
        self.in_link = False
        self.link_chars = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        self.pieces.clear()
        if text:
            slot = Token(TEXT, blocks=[len(self.texts)], chars=len(text), link_chars=min(self.link_chars, len(text)), text=xxh64_intdigest(text))
            self.open[-1].children.append(slot)
            self.texts.append(text)
        self.link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent and self.silent[0] in ("head", "p") and tag in BLOCKS:
            self.silent.clear()  # another block ends these two
        if self.silent:
            if tag == self.silent[0]:
                self.silent.append(tag)
            return
        named = dict(attrs) if attrs else {}
        if tag == "br":
            self.pieces.append(" ")
        if tag in SILENT or (tag not in VOID and ("hidden" in named or "display:none" in (named.get("style") or "").replace(" ", ""))):
            if tag in BLOCKS:
                self.end_block()
            self.silent.append(tag)
            return
        if tag == "a":
            self.in_link = True
        if tag not in BLOCKS:
            return
        self.end_block()
        if self.open[-1].tag == "p":
            self.open.pop()
        if tag in ENDS:
            while self.open[-1].tag in ENDS[tag]:
                self.open.pop()
        name = (named.get("class") or "").split()[:1] or [named.get("id") or ""]
        role = named.get("role") or ""
        if tag in VOID or (tag in PLAIN and not name[0] and not role):
            return
        if len(self.open) > DEEPEST:
            self.deeper.append(tag)
            return
        about = f"{named.get('class') or ''} {named.get('id') or ''} {role}"
        words = frozenset(w.lower() for w in WORD.findall(about))
        element = Token(f"{tag}.{re.sub(r'[0-9]{3,}', '', name[0])}", words)
        self.open[-1].children.append(element)
        self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.pop()
            return
        if tag == "a":
            self.in_link = False
        if tag not in BLOCKS:
            return
        self.end_block()
        if tag in self.deeper:
            del self.deeper[len(self.deeper) - 1 - self.deeper[::-1].index(tag) :]
            return
        if tag in PLAIN and self.open[-1].tag != tag:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                self.deeper.clear()
                return

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.pieces.append(data)
            if self.in_link:
                self.link_chars += len(data)


def read_page(html: str) -> tuple[Token, list[str]]:
    """The page's tokens, and its blocks of text in order, to which the slots refer.

    Character references are decoded and white space within a block becomes one space.
    """
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.root, reader.texts
