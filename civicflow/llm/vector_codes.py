"""Compression of vectors to a few small codes, one for each part of the vector.

Each part position has a codebook of whole-number entries. It starts from the vectors with the
smallest ids and is improved for a few rounds: every part goes to its nearest entry, and each entry
moves to the mean of its parts. A round is one pass over all vectors in which each task sends only
sums and counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.nearest_entries import nearest_entries
from civicflow.llm.staging import stage
from civicflow.llm.vectors import as_matrix, longest, whole_vectors

PARTS, ENTRIES, ROUNDS = 8, 16, 6
Codebooks = np.ndarray  # part, entry, position within the part


def _parts(column: pa.Array, codebooks: Codebooks) -> np.ndarray:
    """The vectors of a column, cut into as many equal parts as there are codebooks."""
    parts, _, size = codebooks.shape
    return as_matrix(column, parts * size).reshape(-1, parts, size)


def first_codebooks(vectors: DataFrame, id: str, vector: str, parts: int, entries: int) -> Codebooks:
    """Codebooks from the vectors with the smallest ids. Vectors of a length that does not divide
    into equal parts, or shorter than the longest, count as filled with zeros."""
    size = max(1, -(-longest(vectors, vector) // parts))
    first = vectors.select(id, vector).orderBy(id, vector).limit(entries).select(vector).toArrow()[vector].combine_chunks()
    return as_matrix(first, parts * size).reshape(-1, parts, size).transpose(1, 0, 2)


def improved(vectors: DataFrame, vector: str, codebooks: Codebooks) -> Codebooks:
    """The codebooks after one round over all vectors; an entry without parts stays as it is."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for p, values in enumerate(_parts(batch[vector], codebooks).transpose(1, 0, 2)):
                nearest, _ = nearest_entries(values, codebooks[p])
                np.add.at(total[p], nearest, values)
                np.add.at(count[p], nearest, 1)
        places = np.arange(total.size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(places), pa.array(total.ravel()), pa.array(np.repeat(count.ravel(), total.shape[2]))], names=["place", "total", "n"]
        )

    summed = vectors.select(vector).mapInArrow(sums, "place BIGINT, total BIGINT, n BIGINT")
    # One row for each whole number in the codebooks, whatever the number of vectors.
    rows = summed.groupBy("place").agg(F.sum("total"), F.sum("n")).collect()
    better = codebooks.copy().ravel()
    for place, total, n in rows:
        if n:
            better[place] = total // n
    return better.reshape(codebooks.shape)


def learn_codebooks(
    vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> Codebooks:
    """Codebooks learned from all of ``vectors`` (whole numbers, at least one row)."""
    codebooks = first_codebooks(vectors, id, vector, parts, entries)
    for _ in range(rounds):
        codebooks = improved(vectors, vector, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks, vector: str = "embedding") -> DataFrame:
    """Adds ``codes`` (one byte for each part) and ``error`` (squared distance to what they stand for)."""

    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [nearest_entries(v, codebooks[p]) for p, v in enumerate(_parts(column, codebooks).transpose(1, 0, 2))]
            codes = np.stack([nearest for nearest, _ in found], 1).astype(np.uint8)
            errors = np.sum([error for _, error in found], axis=0)
            yield pa.StructArray.from_arrays([pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)], ["codes", "error"])

    coded = F.arrow_udf(encode, "codes BINARY, error BIGINT")
    return vectors.withColumn("_coded", coded(vector)).select(*vectors.columns, "_coded.codes", "_coded.error")


def decode_vectors(codes: np.ndarray, codebooks: Codebooks) -> np.ndarray:
    """The whole-number vectors that rows of codes stand for."""
    return np.concatenate([codebooks[p][codes[:, p]] for p in range(len(codebooks))], axis=1)


def codebooks_text(codebooks: Codebooks) -> str:
    """All components in order of part, entry and position, as decimal numbers joined by commas."""
    return ",".join(map(str, codebooks.ravel().tolist()))


def compress_vectors(
    rows: DataFrame, id: str = "vec_id", label: str = "label", vector: str = "embedding", scale: int = 4096
) -> DataFrame:
    """id, code (hex), error, label_error (summed over rows of the same label), codebooks_sha256.

    Components become ``floor(scale * x)``. Rows with a null vector, or with a null or non-finite
    component, are left out; rows that share an id each get their code. With fewer rows than entries
    the codebooks are smaller. An empty table gives no rows.
    """
    named = rows.select(F.col(id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    vectors = stage(whole_vectors(named, "vector", scale), "whole-vectors")
    if vectors.isEmpty():
        return vectors.select(
            F.col("id").alias(id), F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error"),
            F.lit(0).cast("bigint").alias("label_error"), F.lit("").alias("codebooks_sha256"),
        )
    codebooks = learn_codebooks(vectors, "id", "vector")
    digest = hashlib.sha256(codebooks_text(codebooks).encode()).hexdigest()
    coded = stage(encode_vectors(vectors, codebooks, "vector").select("id", "label", "codes", "error"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id), F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
