"""Wrappers: what the pages of one site have in common, as an expression without alternatives.

A wrapper starts as the tokens of one page. Each further page is aligned with it. Equal tokens are
matched; tokens that only one side has become optional; neighbours that repeat become one repeated
token or group; and text that differs becomes a slot. Wrappers are aligned with each other in the
same way, so the pages of a site can be worked through in any number of tasks.

A finished wrapper tells for each of its tokens whether it holds the text of an article, judged over
all pages of the site at once.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from difflib import SequenceMatcher

from xxhash import xxh64_intdigest

from civicflow.llm.page_tokens import TEXT, Token

LONGEST_GROUP = 8  # neighbours that may repeat as one group
CONTEXTS = 3  # different pages on which a fixed text must stand to count as part of the site

# Elements and class or id words for what surrounds an article.
AROUND_TAGS = set("nav header footer aside form menu dialog fieldset".split())
AROUND_ROLES = set("navigation banner contentinfo complementary search alert dialog".split())
AROUND_WORDS = AROUND_ROLES | set(
    "ad ads adsense advert adverts advertisement advertising advertorial sponsor sponsored sponsors promo promotion menu nav navbar "
    "topbar toolbar breadcrumb breadcrumbs pagination pager sidebar footer masthead cookie cookies consent gdpr notice popup modal "
    "overlay newsletter subscribe subscription signup login share sharing social related widget copyright disclaimer".split()
)
COMMENT_WORDS = set("comment comments respond disqus reply replies discussion".split())

ARTICLE, MAIN, OPEN, FIXED, AROUND = 3, 2, 1, 0, -1  # levels of text, from the best to the worst


def _labels(tokens: list[Token]) -> list[str]:
    return [t.label for t in tokens]


def _grouped(tokens: list[Token], size: int) -> Token:
    """Equal neighbours, or equal groups of ``size`` neighbours, as one repeated token."""
    merged = [replace(merge(tokens[i::size]), text=_together(tokens[i::size])) for i in range(size)]
    if size == 1:
        return replace(merged[0], repeated=True)
    return _summed(Token(f"({' '.join(_labels(merged))})", children=merged, repeated=True))


def _together(tokens: list[Token]) -> int:
    """One hash for the texts of neighbours, 0 if any of them differs between pages."""
    texts = [t.text for t in tokens if t.chars]
    return 0 if 0 in texts else xxh64_intdigest(repr(texts))


def _repeats(tokens: list[Token], size: int, known: set[str] = frozenset()) -> list[Token]:
    """Groups of ``size`` neighbours that repeat, or that are in ``known``, as one token each."""
    labels, found, at = _labels(tokens), [], 0
    while at < len(tokens):
        group, end = labels[at : at + size], at + size
        while len(group) == size and labels[end : end + size] == group:
            end += size
        if end > at + size or (len(group) == size and f"({' '.join(group)})" in known):
            found.append(_grouped(tokens[at:end], size))
            at = end
        else:
            found.append(tokens[at])
            at += 1
    return found


def fold(token: Token) -> Token:
    """The token with every repetition among its contents folded, and all its text counted."""
    children = [fold(child) if child.children else child for child in token.children]
    for size in range(1, LONGEST_GROUP + 1):
        if 2 * size > len(children):
            break
        children = _repeats(children, size)
    return _summed(replace(token, children=children))


def _summed(token: Token) -> Token:
    """Takes the counts of a token from its contents."""
    if token.children:
        token.chars = sum(c.chars for c in token.children)
        token.link_chars = sum(c.link_chars for c in token.children)
        token.text = _together(token.children)
    return token


def _pairs(ours: list[Token], theirs: list[Token]) -> list[tuple[Token | None, Token | None]]:
    """Both lists in order, equal labels side by side."""
    a, b = _labels(ours), _labels(theirs)
    if a == b:
        return list(zip(ours, theirs))
    pairs: list[tuple[Token | None, Token | None]] = []
    for step, i, i_end, j, j_end in SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        if step == "equal":
            pairs += zip(ours[i:i_end], theirs[j:j_end])
        else:
            pairs += [(t, None) for t in ours[i:i_end]] + [(None, t) for t in theirs[j:j_end]]
    return pairs


def align(ours: list[Token], theirs: list[Token]) -> list[tuple[Token | None, Token | None]]:
    """Pairs of matching tokens, after groups that repeat on one side are also found on the other."""
    groups = {t.label: len(t.children) for t in ours + theirs if t.label.startswith("(")}
    for size in sorted(set(groups.values())):
        known = {label for label, n in groups.items() if n == size}
        ours, theirs = _repeats(ours, size, known), _repeats(theirs, size, known)
    return _pairs(ours, theirs)


def _merged(a: Token, b: Token) -> Token:
    children = [
        replace(one or other, optional=True) if one is None or other is None else _merged(one, other)
        for one, other in align(a.children, b.children)
    ]
    return Token(
        a.label, a.words | b.words, children, a.blocks + b.blocks, a.chars + b.chars, a.link_chars + b.link_chars,
        a.text if a.text == b.text else 0, tuple(sorted({*a.contexts, *b.contexts})[:CONTEXTS]),
        a.repeated or b.repeated, a.optional or b.optional,
    )


def merge(tokens: Iterable[Token]) -> Token:
    """One wrapper for tokens with equal labels."""
    first, *others = tokens
    for other in others:
        first = _merged(first, other)
    return first


def page_wrapper(page: Token) -> Token:
    """The wrapper of a single page."""
    folded = fold(page)

    def seen(token: Token) -> None:
        token.contexts = (folded.text,)
        for child in token.children:
            seen(child)

    seen(folded)
    return folded


def _holds(token: Token, tags: tuple[str, ...]) -> bool:
    return any(c.tag in tags or _holds(c, tags) for c in token.children)


def judge(token: Token, total: int, level: int = OPEN, fixed_counts: bool = True) -> Token:
    """Set the level of each token: what surrounds articles is left out at any depth.

    Class and id words do not count for an element around the whole page. Outside of ``article`` and
    ``main`` also text that is mostly links, or that stays the same on different pages, is set back.
    """
    words = token.words
    whole = token.tag in ("page", "body", "main") or _holds(token, ("article", "main")) or 10 * token.chars > 9 * total
    if words & COMMENT_WORDS and token.tag != "body" and not _holds(token, ("main",)):
        level = AROUND
    elif token.tag in AROUND_TAGS and not (token.tag == "header" and level == ARTICLE):
        level = AROUND
    elif words & AROUND_WORDS and token.tag != "article" and not whole:
        level = AROUND
    elif level != AROUND and token.tag == "article":
        level = ARTICLE
    elif level in (OPEN, FIXED) and (token.tag == "main" or ("main" in words and token.tag in ("div", "section"))):
        level = MAIN
    elif level == OPEN and fixed_counts and not whole and token.chars:
        fixed = token.text != 0 and len(token.contexts) == CONTEXTS
        if fixed or 2 * token.link_chars > token.chars:
            level = FIXED
    token.level = level
    for child in token.children:
        judge(child, total, level, fixed_counts)
    return token


def levels(page: Token, wrapper: Token | None) -> dict[int, int]:
    """The level of each block of the page's text, from the matching tokens of a judged wrapper.

    Tokens that the wrapper lacks are judged by themselves.
    """
    found: dict[int, int] = {}

    def match(ours: Token, known: Token) -> None:
        if not ours.children:
            found.update(dict.fromkeys(ours.blocks, known.level))
        for child, same in align(ours.children, known.children):
            if child is not None:
                match(child, same or judge(child, page.chars, known.level))

    match(page, wrapper or judge(page, page.chars))
    return found


def expression(token: Token) -> str:
    """The wrapper as text, with ``?`` after optional and ``+`` after repeated parts."""
    inner = "".join(expression(c) for c in token.children)
    if token.label == TEXT or token.label.startswith("("):
        text = f"({inner})" if inner else TEXT
    else:
        text = f"<{token.label.rstrip('.')}>{inner}</{token.tag}>"
    return text + "+" * token.repeated + "?" * token.optional
