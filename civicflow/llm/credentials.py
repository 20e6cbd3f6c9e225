"""Find credentials in texts by their usual forms and by the entropy of their characters.

Three forms are always reported: assignments to a name such as ``password``, access key ids, and
long hexadecimal strings. Other strings count when a sliding window over them has high Shannon
entropy for its character class; counts are updated by one character in and one out. Strings
shorter than the window are judged whole. A short word has high entropy too, so they must also
change often between small letters, capitals and digits.
"""

from __future__ import annotations

import re
from math import log2

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")

WINDOW = 24
SHORTEST = 12
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % SHORTEST)
# Strings below the window: a change of kind for every four characters, which names and dates
# stay below, and this share of the most bits that their length allows.
CHANGE = re.compile(r"(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[0-9]|(?<=[0-9])[A-Za-z]")
CHARS_PER_CHANGE = 4
SHORT_SHARE = 0.7
# Character classes from narrow to wide, each with the least bits a character of a secret.
# Random windows reach about 3.5, 4.2 and 4.3 bits; joined words stay below 3.9.
CLASSES = (
    (frozenset("0123456789abcdefABCDEF"), 3.2),
    (frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"), 4.0),
    (frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"), 4.05),
)
# Harmless strings: UUIDs, words joined by signs, plain numbers, and alphabets in order.
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
    re.compile(r"[+/_=-]*([A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4})([+/_=-]+([A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4}))*[+/_=-]*"),
    re.compile(r"[0-9+/_=-]+"),
    re.compile(r".*(abcdefghijkl|ABCDEFGHIJKL).*"),
)
TERMS = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def is_short_secret(text: str) -> bool:
    """Whether a candidate string below the window looks random."""
    if len(CHANGE.findall(text)) * CHARS_PER_CHANGE < len(text):
        return False
    most = log2(len(text))
    return most - sum(TERMS[text.count(c)] for c in set(text)) / len(text) >= SHORT_SHARE * most


def high_entropy_span(text: str) -> tuple[int, int] | None:
    """The part of a candidate string covered by windows of high entropy, from first to last."""
    if len(text) < WINDOW:
        return (0, len(text)) if is_short_secret(text) else None
    first = last = None
    counts: dict[str, int] = {}
    total = 0.0  # the sum of n * log2(n) over the window's characters
    outside = [0] * len(CLASSES)  # characters of the window that a class lacks
    for at, char in enumerate(text):
        for sign, c in ((1, char), (-1, text[at - WINDOW] if at >= WINDOW else None)):
            if c is not None:
                n = counts.get(c, 0)
                counts[c] = n + sign
                total += (TERMS[n + 1] if n < WINDOW else (n + 1) * log2(n + 1)) - TERMS[n] if sign > 0 else TERMS[n - 1] - (TERMS[n] if n <= WINDOW else n * log2(n))
                for k, (members, _) in enumerate(CLASSES):
                    outside[k] += sign * (c not in members)
        if at >= WINDOW - 1:
            least = next(bits for missing, (_, bits) in zip(outside, CLASSES) if not missing)
            if log2(WINDOW) - total / WINDOW >= least:
                first = at - WINDOW + 1 if first is None else first
                last = at + 1
    return None if first is None else (first, last)


def find_credentials(text: str, allowed: tuple[re.Pattern, ...] = ALLOWED) -> list[tuple[str, int, int]]:
    """(kind, start, end) in characters, by start and then kind: assign, access, hex, entropy."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]
    known = list(spans)
    for m in CANDIDATE.finditer(text):
        if any(rule.fullmatch(m[0]) for rule in allowed) or not (found := high_entropy_span(m[0])):
            continue
        start, end = m.start() + found[0], m.start() + found[1]
        if not any(a < end and start < b for a, _, b in known):
            spans.append((start, 3, end))
    return [(("assign", "access", "hex", "entropy")[kind], start, end) for start, kind, end in sorted(spans)]


def scan_credentials(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` (array of kind, start, end) of every row; null text has none.

    Entropy spans that overlap one of the fixed forms are left out.
    """
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([",".join(f"{k}:{a}:{b}" for k, a, b in find_credentials(t)) if t else "" for t in texts], dtype=object)

    parts = F.split("found", ",")
    spans = F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.struct(
        F.split_part(x, F.lit(":"), F.lit(1)).alias("kind"),
        F.split_part(x, F.lit(":"), F.lit(2)).cast("bigint").alias("start"),
        F.split_part(x, F.lit(":"), F.lit(3)).cast("bigint").alias("end"),
    ))
    return docs.select("doc_id", F.pandas_udf(scan, "string")("text").alias("found")).select("doc_id", spans.alias("spans"))
