"""Pack tokenised documents into fixed windows by best-fit decreasing.

A document longer than a window is first cut into full windows; what is left is one shorter
piece. Pieces go longest first into the open window with the least room that still takes them.
A segment tree over the possible amounts of room finds that window in a few steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.staging import stage
from civicflow.llm.tokens import token_ids

WINDOW = 1024
SEPARATOR = 0
SHARD_PIECES = 50_000


def window_pieces(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW, separator: int = SEPARATOR) -> DataFrame:
    """doc_id, start, length, doc_tokens and ids (BINARY, little-endian 32-bit) of each piece.

    A document is its text's ids and the separator; null text is empty, so every row has a piece.
    """
    tokens = F.octet_length("ids") / 4
    cut = F.transform(
        F.sequence(F.lit(0), F.octet_length("ids") - 1, F.lit(4 * window)),
        lambda at: F.struct((at / 4).cast("bigint").alias("start"), F.substring(F.col("ids"), at + 1, F.lit(4 * window)).alias("ids")),
    )
    return (
        docs.select("doc_id", token_ids(F.col("text"), tokenizer, separator).alias("ids"))
        .select("doc_id", tokens.cast("bigint").alias("doc_tokens"), F.explode(cut).alias("piece"))
        .select("doc_id", "piece.start", (F.octet_length("piece.ids") / 4).cast("bigint").alias("length"), "doc_tokens", "piece.ids")
    )


class OpenWindows:
    """Windows with room left, found by the least room that suffices."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.filled = bytearray(2 * self.leaves)  # whether a node's range has a window
        self.by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def put(self, number: int, room: int) -> None:
        self.by_room[room].append(number)
        node = self.leaves + room
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (window, room) with the least room of ``length`` or more."""
        node, filled = self.leaves + length, self.filled
        while not filled[node]:
            while node & 1:  # a right child or the last leaf: go up until there is a right neighbour
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        number = self.by_room[room].pop()
        if not self.by_room[room]:
            while node:
                filled[node] = 0
                if filled[node ^ 1]:
                    break
                node >>= 1
        return number, room


def best_fit_decreasing(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The window number and the offset in it of each length (1 to ``window``)."""
    numbers, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, count = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if (found := opened.take(length)) is None:
            found, count = (count, window), count + 1
        number, room = found
        numbers[i], offsets[i] = number, window - room
        if room > length:
            opened.put(number, room - length)
    return numbers, offsets


def pack(pieces: DataFrame, window: int = WINDOW, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Add sequence_id and offset to each piece (``doc_id``, ``start``, ``length`` and any others).

    Pieces are dealt by hash to shards of about ``shard_pieces``, each packed by one task; a
    shard leaves at most a few windows partly filled. Sequence ids are unique, not gapless.
    """
    pieces = stage(pieces, "pieces")
    shards = pieces.count() // shard_pieces + 1
    schema = pieces.drop("sequence_id", "offset").schema.add("sequence_id", "long").add("offset", "long")

    def run(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.drop_columns("_shard").sort_by([("doc_id", "ascending"), ("start", "ascending")])
        numbers, offsets = best_fit_decreasing(shard["length"].to_numpy(), window)
        sequence = (key[0].as_py() << 32) + numbers
        return shard.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offsets))

    shard = F.pmod(F.xxhash64("doc_id", "start"), F.lit(shards))
    return pieces.drop("sequence_id", "offset").withColumn("_shard", shard).groupBy("_shard").applyInArrow(run, schema)


def packed_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset of every piece."""
    pieces = window_pieces(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack(pieces)
