"""Order strings with long common prefixes by deep-shallow sorting.

Multikey quicksort splits the strings byte by byte down to a shallow depth. Groups that still
agree there are ordered by a blind trie, which branches on single bytes and compares whole
strings only once for each insertion.
"""

from __future__ import annotations

from collections.abc import Iterator

SHALLOW_BYTES = 32


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the common prefix of two strings."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    different = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (different.bit_length() + 7) // 8


def _byte(text: bytes, at: int) -> int:
    """The byte at a position, or -1 behind the end, so that a prefix sorts before longer strings."""
    return text[at] if at < len(text) else -1


class BlindTrie:
    """A trie of strings whose nodes keep only a depth and the branching bytes."""

    def __init__(self, texts: list[bytes], members: list[int]):
        self.texts = texts
        self.root: list | int = members[0]  # a node is [depth, {byte: child}]; a leaf is a string's number
        self.equal: dict[int, list[int]] = {}
        for member in members[1:]:
            self._insert(member)

    def _insert(self, member: int) -> None:
        text, node = self.texts[member], self.root
        while isinstance(node, list):  # blind: any leaf below shows how far the path really agrees
            byte = _byte(text, node[0])
            node = node[1][byte if byte in node[1] else next(iter(node[1]))]
        depth = common_prefix(text, self.texts[node])
        if depth == len(text) == len(self.texts[node]):
            self.equal.setdefault(node, []).append(member)
            return
        met, above, node = node, None, self.root
        while isinstance(node, list) and node[0] < depth:
            above, node = node, node[1][_byte(text, node[0])]
        if isinstance(node, list) and node[0] == depth:
            node[1][_byte(text, depth)] = member
            return
        split = [depth, {_byte(self.texts[met], depth): node, _byte(text, depth): member}]
        if above is None:
            self.root = split
        else:
            above[1][_byte(text, above[0])] = split

    def ordered(self) -> Iterator[tuple[int, int]]:
        """(common prefix with the string before, number) in order; the first has prefix 0."""
        stack: list[tuple[int, list | int]] = [(0, self.root)]
        while stack:
            shared, node = stack.pop()
            if isinstance(node, list):
                below = [node[1][byte] for byte in sorted(node[1])]
                stack += [(node[0], child) for child in reversed(below[1:])]
                stack.append((shared, below[0]))
            else:
                yield shared, node
                for other in self.equal.get(node, ()):
                    yield len(self.texts[node]), other


def deep_shallow_sort(texts: list[bytes], shallow: int = SHALLOW_BYTES) -> tuple[list[int], list[int]]:
    """The order of the strings, and each one's common prefix with the string before it."""
    order: list[int] = []
    prefixes: list[int] = []
    todo = [(0, 0, list(range(len(texts))))] if texts else []  # (prefix with the string before, depth, members)
    while todo:
        shared, depth, members = todo.pop()
        if len(members) == 1:
            order.append(members[0])
            prefixes.append(shared)
        elif depth >= shallow:
            for n, (common, member) in enumerate(BlindTrie(texts, members).ordered()):
                order.append(member)
                prefixes.append(common if n else shared)
        else:
            pivot = _byte(texts[members[len(members) // 2]], depth)
            less = [m for m in members if _byte(texts[m], depth) < pivot]
            same = [m for m in members if _byte(texts[m], depth) == pivot]
            more = [m for m in members if _byte(texts[m], depth) > pivot]
            if pivot < 0:  # these strings end here, so they are equal
                parts = [(same, None), (more, depth)]
            else:
                parts = [(less, depth), (same, depth + 1), (more, depth)]
            parts = [p for p in parts if p[0]]
            for n in reversed(range(len(parts))):
                part, at = parts[n]
                before = depth if n else shared
                if at is None:
                    todo += [(len(texts[m]), depth, [m]) for m in part[1:]] + [(before, depth, part[:1])]
                else:
                    todo.append((before, at, part))
    return order, prefixes
