"""Rotated one-bit codes of vectors, and intervals that surely hold their inner products.

A vector is turned by a fixed random rotation, and the signs of its components become its first
code: a direction of length one. The vector's alignment, its inner product with that direction, is
stored beside the code. What the direction leaves over gets a code and an alignment of its own, and
so on. A query is written as a few bit planes, so that its inner product with a code comes from
counting common bits. By the Cauchy-Schwarz inequality the part that no code covers adds at most
the product of two lengths, which gives each estimate its interval.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEVELS = 4  # codes for each vector
PLANES = 6  # bits for each component of a query
SLACK = 1e-9  # rounding of the estimates, as a share of the product of both lengths


def padded(width: int) -> int:
    """Components after filling up to whole 64-bit words."""
    return max(1, -(-width // 64)) * 64


def rotate(vectors: np.ndarray) -> np.ndarray:
    """The vectors, filled with zeros to whole words, after a rotation that is the same everywhere."""
    width = padded(vectors.shape[1])
    turn, _ = np.linalg.qr(np.random.RandomState(7).standard_normal((width, width)))
    return vectors.astype(np.float64) @ turn[: vectors.shape[1]]


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


@dataclass
class Codes:
    bits: np.ndarray  # vector, level, word
    alignments: np.ndarray  # vector, level
    rest: np.ndarray  # length of what no code covers
    length: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Codes:
        return Codes(self.bits[rows], self.alignments[rows], self.rest[rows], self.length[rows])


def encode(vectors: np.ndarray) -> Codes:
    rest = rotate(vectors)
    length = np.linalg.norm(rest, axis=1)
    unit = 1 / np.sqrt(rest.shape[1])
    bits, alignments = [], []
    for _ in range(LEVELS):
        positive = rest >= 0
        alignments.append(np.abs(rest).sum(axis=1) * unit)
        bits.append(_packed(positive))
        rest = rest - np.where(positive, unit, -unit) * alignments[-1][:, None]
    return Codes(np.stack(bits, 1), np.stack(alignments, 1), np.linalg.norm(rest, axis=1), length)


class Queries:
    """Vectors prepared for estimates of their inner products with coded vectors."""

    def __init__(self, vectors: np.ndarray):
        turned = rotate(vectors)
        self.width = turned.shape[1]
        self.low = turned.min(axis=1)
        self.step = np.maximum((turned.max(axis=1) - self.low) / (2**PLANES - 1), 1e-12)
        steps = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.uint8)
        rounded = self.low[:, None] + self.step[:, None] * steps
        self.planes = np.stack([_packed(steps >> p & 1) for p in range(PLANES)], 1)
        self.total = rounded.sum(axis=1)
        self.length = np.linalg.norm(rounded, axis=1)
        self.error = np.linalg.norm(turned - rounded, axis=1)

    def intervals(self, which: np.ndarray, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible inner product of each query in ``which`` with each coded vector."""
        planes, estimate = self.planes[which], np.zeros((len(which), len(codes.length)))
        for level in range(codes.bits.shape[1]):
            bits = codes.bits[:, level]
            common = np.zeros(estimate.shape, np.int32)
            for p in range(PLANES):
                for word in range(bits.shape[1]):
                    common += np.bitwise_count(planes[:, p, word, None] & bits[None, :, word]).astype(np.int32) << p
            ones = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
            above = self.step[which, None] * common + self.low[which, None] * ones
            estimate += codes.alignments[:, level] * (2 * above - self.total[which, None])
        estimate /= np.sqrt(self.width)
        reach = self.length[which, None] * codes.rest + (self.error + SLACK * self.length + SLACK)[which, None] * codes.length
        return estimate - reach, estimate + reach
