"""Remove repeated passages of lines with overlapping three-line windows.

Every three consecutive lines of a document make a window. A window found more than once in the
corpus stays where it occurs first (lowest ``doc_id``, then position); the lines under its later
occurrences go. Overlapping windows join into longer passages by themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.expressions import let
from civicflow.llm.staging import stage

WINDOW_LINES = 3


def line_windows(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, line, a, b: each window's place and its 128-bit hash, without blank windows."""
    def hashed(lines):
        def window(line, i):
            parts = [line, *(F.get(lines, i + k) for k in range(1, WINDOW_LINES))]
            kept = F.concat(*parts).rlike(r"\S") & (i <= F.size(lines) - WINDOW_LINES)
            return F.when(kept, F.struct(i.alias("line"), F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b")))

        return F.array_compact(F.transform(lines, window))

    return docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.explode(let(F.split("text", "\n", -1), hashed)).alias("w")
    ).select("doc_id", "text_key", "w.*")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and the numbers (from 0) of the lines to remove, for documents that lose any."""
    windows = stage(line_windows(docs), "line-windows")
    place = F.struct("doc_id", "text_key", "line")
    # One small row for each task and window meets in the shuffle, so a window that fills the
    # corpus is no hot key here. The staged result keeps the join below free for skew handling.
    firsts = stage(
        windows.groupBy("a", "b").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").drop("n"),
        "repeated-windows",
    )
    later = windows.join(firsts, ["a", "b"]).where(~place.eqNullSafe(F.col("first")))
    covered = F.flatten(F.transform(F.collect_set("line"), lambda i: F.array(*(i + k for k in range(WINDOW_LINES)))))
    return later.groupBy("doc_id", "text_key").agg(covered.alias("gone"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without their repeated lines, plus ``n_lines`` and ``n_removed``.

    Every row stays, also one that loses all its text; null text stays null. Rows equal in
    ``doc_id`` and text count as one document and keep the same lines. ``n_chars``, where there
    is one, is counted anew. Input columns named like the added ones are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    gone = repeated_lines(docs).withColumnsRenamed({"doc_id": "_id", "text_key": "_key", "gone": "_gone"})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    kept = let(F.split("text", "\n", -1), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone")), lambda i: F.get(lines, i)
    ))
    out = docs.join(gone, same, "left").select(
        *docs.columns,
        F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(0)).alias("n_lines"),
        F.when(F.col("_gone").isNotNull(), kept).alias("_kept"),
    )
    changed = F.col("_kept").isNotNull()
    text = F.when(changed, F.array_join("_kept", "\n")).otherwise(F.col("text"))
    columns = {"text": text, "n_removed": F.when(changed, F.col("n_lines") - F.size("_kept")).otherwise(0)}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(changed, F.length(text).cast("bigint")).otherwise(F.col("n_chars"))
    return out.withColumns(columns).select(*docs.columns, "n_lines", "n_removed")
