"""Remove long byte passages that occur more than once, found with sorted suffixes.

Sorting every suffix of a corpus is wasteful when only passages of ``LENGTH`` bytes matter.
Each such window names one anchor: the short gram with the smallest hash in it. Equal windows
name equal anchors at the same distance, so only suffixes that start at an anchor are compared,
and only with those of the same anchor.

Neighbouring windows with one anchor form a stretch. Stretches found twice in full are repeated
throughout. For the others, the suffixes after a shared anchor are put in order by deep-shallow
sorting. Joining neighbours by falling common prefix, while the texts before the anchor are kept
sorted too, gives the farthest reach of each repeated window on both sides.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.staging import stage
from civicflow.llm.suffixes import common_prefix, deep_shallow_sort

LENGTH = 400
GRAM = 32
# Windows of a text handled at once, which bounds a task's memory for very long texts.
BLOCK = 1 << 20
# Above this many different stretches an anchor is not one task's work; see _crowded_spans.
GROUP_SIZE = 20_000

BASE = 0x9E3779B97F4A7C15  # an odd factor, so that it has an inverse modulo 2**64
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class RollingHash:
    """64-bit hashes of any substrings of one text from running sums."""

    forward = _powers(BASE, BLOCK + LENGTH)
    backward = _powers(pow(BASE, -1, 2**64), BLOCK + LENGTH)

    def __init__(self, text: bytes | memoryview):
        values = BYTE_VALUES[np.frombuffer(text, np.uint8)]
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.forward[: len(values)], out=self.sums[1:])

    def at(self, starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
        found = (self.sums[stops] - self.sums[starts]) * self.backward[: len(self.sums)][starts]
        found ^= found >> np.uint64(29)
        found *= np.uint64(0xBF58476D1CE4E5B9)
        return found ^ (found >> np.uint64(32))


def _first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest value in each window of ``width`` values.

    Every value ends a block's prefix and starts a block's suffix; a window is one of each.
    """
    n, padded = len(values), -(-len(values) // width) * width
    blocks = np.full(padded, np.uint64(2**64 - 1))
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    place = np.arange(padded).reshape(-1, width)
    low = np.minimum.accumulate(blocks, 1)
    new = np.concatenate([np.ones((len(blocks), 1), bool), blocks[:, 1:] < low[:, :-1]], 1)
    left = np.maximum.accumulate(np.where(new, place, 0), 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)
    new = np.concatenate([np.ones((len(blocks), 1), bool), blocks[:, -2::-1] <= back[:, :-1]], 1)
    right = np.minimum.accumulate(np.where(new, place[:, ::-1], padded), 1)[:, ::-1].ravel()
    count = n - width + 1
    suffix, prefix = right[:count], left[width - 1 : n]
    flat = blocks.ravel()
    return np.where(flat[prefix] < flat[suffix], prefix, suffix)


def stretches(text: bytes, length: int = LENGTH, gram: int = GRAM) -> Iterator[tuple[np.ndarray, ...]]:
    """start, stop, anchor position, anchor hash and whole hash of each stretch, block by block.

    ``stop`` is behind the last byte of the stretch's last window.
    """
    for base in range(0, len(text) - length + 1, BLOCK):
        part = memoryview(text)[base : base + BLOCK + length - 1]
        rolling = RollingHash(part)
        grams = rolling.at(slice(0, len(part) - gram + 1), slice(gram, None))
        anchors = _first_smallest(grams, length - gram + 1)
        starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        stops = np.r_[starts[1:], len(anchors)] - 1 + length
        at = anchors[starts]
        whole = rolling.at(starts, stops) + (at - starts).astype(np.uint64) * np.uint64(BASE) + stops.astype(np.uint64) - starts.astype(np.uint64)
        yield base + starts, base + stops, base + at, grams[at], whole


def _merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans joined where they touch or overlap."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    first = np.flatnonzero(np.r_[True, starts[1:] > reach[:-1]])
    return starts[first], reach[np.r_[first[1:], len(starts)] - 1]


STRETCH = "row bigint, start bigint, stop bigint, at bigint, anchor bigint, whole bigint, n bigint"


def _find_stretches(length: int):
    """One row for each stretch; equal stretches in one text share a row with their number ``n``.

    Where a text repeats itself, rows with a null anchor hold the spans already known.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for row, text in zip(batch["row"].to_pylist(), batch["text"]):
                for start, stop, at, anchor, whole in stretches(text.as_buffer().to_pybytes(), length):
                    _, first, group, n = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
                    twice = n[group] > 1
                    if twice.any():
                        a, b = _merged(start[twice], stop[twice])
                        parts.append((row, a, b, a, None, a, b))
                    parts.append((row, start[first], stop[first], at[first], anchor[first], whole[first], n))
            if not parts:
                continue
            columns = [np.concatenate([np.full(len(p[1]), p[0]) for p in parts])]
            columns += [np.concatenate([p[k] for p in parts]) for k in (1, 2, 3)]
            known = np.concatenate([np.full(len(p[1]), p[4] is None) for p in parts])
            anchor = np.concatenate([np.zeros(len(p[1]), np.uint64) if p[4] is None else p[4] for p in parts]).view(np.int64)
            whole = np.concatenate([p[5].astype(np.uint64) for p in parts]).view(np.int64)
            columns += [pa.array(anchor, mask=known), whole, np.concatenate([p[6] for p in parts])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "start", "stop", "at", "anchor", "whole", "n"])

    return run


def repeated_reach(before: list[bytes], after: list[bytes], length: int) -> list[tuple[int, int] | None]:
    """How far repeated windows reach to both sides of an anchor that all the texts share.

    ``before`` has the text in front of the anchor, reversed; ``after`` starts at it. A window is
    repeated if another text agrees with it on both sides over ``length`` bytes in all. Returns
    (bytes before, bytes after), or None without a repeated window.

    Texts join in order of falling common prefix after the anchor. In a joined group the longest
    agreement before the anchor is with a neighbour in sorted order, so only neighbours are
    compared; the smaller part moves into the larger one.
    """
    order, prefixes = deep_shallow_sort(after)
    rank = [0] * len(before)
    for place, member in enumerate(deep_shallow_sort(before)[0]):
        rank[member] = place
    by_rank = {r: m for m, r in enumerate(rank)}
    reach: list[list[int]] = [[-1, -1] for _ in before]
    group = {m: [rank[m]] for m in order}
    for k in sorted(range(1, len(order)), key=lambda k: -prefixes[k]):
        right = prefixes[k]
        large, small = group[order[k - 1]], group[order[k]]
        if len(large) < len(small):
            large, small = small, large
        for place in small:
            at = bisect_left(large, place)
            member = by_rank[place]
            for near in large[max(0, at - 1) : at + 1]:
                other = by_rank[near]
                left = common_prefix(before[member], before[other])
                if left + right >= length:
                    for m in (member, other):
                        reach[m] = [max(reach[m][0], left), max(reach[m][1], right)]
            large.insert(at, place)
            group[member] = large
    return [tuple(r) if r[0] >= 0 else None for r in reach]


def _reaches(length: int):
    """Spans of repeated windows around each anchor; rows arrive sorted by anchor."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for b in batches for r in zip(b["anchor"], b["row"], b["at"], b["before"], b["after"]))
        spans = []
        for _, group in groupby(rows, key=itemgetter(0)):
            _, keys, at, before, after = zip(*group)
            found = repeated_reach([b[::-1] for b in before], list(after), length)
            spans += [(k, p - r[0], p + r[1]) for k, p, r in zip(keys, at, found) if r]
            if len(spans) > 10_000:
                yield pd.DataFrame(spans, columns=["row", "start", "stop"])
                spans = []
        yield pd.DataFrame(spans, columns=["row", "start", "stop"]).astype("int64")

    return run


def _window_hashes(length: int):
    """The hash of every window in each stretch, for groups that are too large to sort in one task."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for anchor, row, at, before, after in zip(*(batch[c] for c in ("anchor", "row", "at", "before", "after"))):
                text = before + after
                starts = np.arange(len(text) - length + 1)
                hashes = RollingHash(text).at(starts, starts + length).view(np.int64)
                yield pd.DataFrame({"anchor": anchor, "row": row, "at": at, "start": at - len(before) + starts, "window": hashes})

    return run


def _crowded_spans(contexts: DataFrame, length: int) -> DataFrame:
    """Spans of repeated windows by their hashes alone; equal windows meet in partial sums."""
    windows = contexts.mapInPandas(_window_hashes(length), "anchor bigint, row bigint, at bigint, start bigint, window bigint")
    twice = windows.groupBy("anchor", "window").agg(F.count("*").alias("n")).where("n > 1")
    return windows.join(twice, ["anchor", "window"], "left_semi").groupBy("row", "at").agg(
        F.min("start").alias("start"), (F.max("start") + length).alias("stop")
    ).select("row", "start", "stop")


def repeated_spans(texts: DataFrame, length: int = LENGTH, group_size: int = GROUP_SIZE) -> DataFrame:
    """row, start and stop of byte spans that together cover every repeated window.

    ``texts`` has ``row`` (BIGINT) and ``text``. Spans may overlap.
    """
    found = stage(texts.where(F.octet_length("text") >= length).mapInArrow(_find_stretches(length), STRETCH), "stretches")
    known = found.where("anchor IS NULL").select("row", "start", "stop")
    kinds = found.where("anchor IS NOT NULL").groupBy("anchor", "whole").agg(
        F.sum("n").alias("n"), F.min(F.struct("row", "start", "stop", "at")).alias("first")
    )
    shared = kinds.groupBy("anchor").agg(
        F.count("*").alias("kinds"), F.sum("n").alias("total"), F.min("n").alias("least")
    ).where("total > 1")
    repeated = stage(kinds.join(shared, "anchor").select("anchor", "whole", "n", "kinds", "least", "first.*"), "repeated-stretches")
    entire = found.join(repeated.where("n > 1").select("anchor", "whole"), ["anchor", "whole"], "left_semi")

    # Only one text of each kind of stretch is compared, however many copies there are.
    contexts = repeated.where("kinds > 1 AND least = 1").join(texts.select("row", F.col("text").cast("binary").alias("text")), "row").select(
        "anchor", "kinds", "row", "at",
        F.expr("substring(text, int(start + 1), int(at - start))").alias("before"),
        F.expr("substring(text, int(at + 1), int(stop - at))").alias("after"),
    )
    contexts = stage(contexts, "contexts")
    sorted_groups = contexts.where(F.col("kinds") <= group_size).repartition("anchor").sortWithinPartitions("anchor")
    partly = sorted_groups.mapInPandas(_reaches(length), "row bigint, start bigint, stop bigint")
    crowded = _crowded_spans(contexts.where(F.col("kinds") > group_size), length)
    return known.union(entire.select("row", "start", "stop")).union(partly).union(crowded)


def _without(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
    """Each text without its spans, and the spans merged."""
    out = []
    for text, low, high in zip(texts, starts, stops):
        if low is None or not len(low):
            out.append((text, [], []))
            continue
        low, high = _merged(np.asarray(low), np.asarray(high))
        edges = zip([0, *high.tolist()], [*low.tolist(), len(text)])
        out.append((b"".join(text[a:b] for a, b in edges), low, high))
    return pd.DataFrame(out, columns=["kept", "starts", "stops"])


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, group_size: int = GROUP_SIZE) -> DataFrame:
    """doc_id, n_bytes, kept (BINARY) and the removed spans (``starts``, ``stops``) of every row.

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere else, in the
    same text or another. Null text counts as empty, and shorter texts lose nothing. Rows equal
    in ``doc_id`` and text are copies of each other like any others. A cut may fall inside a
    character, hence the binary result.
    """
    without = F.pandas_udf(_without, "kept binary, starts array<bigint>, stops array<bigint>")
    texts = docs.select(
        F.xxhash64("doc_id", "text").alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    spans = repeated_spans(texts.select("row", "text"), length, group_size).groupBy("row").agg(
        F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")
    )
    return texts.join(spans, "row", "left").select(
        "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"),
        without(F.col("text").cast("binary"), "starts", "stops").alias("cut"),
    ).select("doc_id", "n_bytes", "cut.*")
