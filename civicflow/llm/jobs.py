"""Corpus jobs over the ``documents`` table of a folder, one result row for each document.

Each job calls its operator with production settings and adds digests (hashes, checksums,
counts) that make results easy to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import (
    credentials,
    languages,
    line_dedup,
    main_text,
    mixing,
    packing,
    passages,
    quality_rules,
    simhash,
    syncmers,
    token_files,
    vector_codes,
)
from civicflow.session import table


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.words_taken(table(spark, folder, "documents"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Positional fingerprints of all texts, and how well they survive an edit."""
    return syncmers.compare_edited(table(spark, folder, "documents"))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages of lines that stand in an earlier document or place."""
    return line_dedup.drop_repeated_lines(table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each text without byte passages that the corpus holds more than once."""
    cut = passages.remove_repeated_passages(table(spark, folder, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("starts").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and its group of near-duplicates."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    return packing.packed_documents(table(spark, folder, "documents"))


def find_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Where each text holds passwords, keys or other secrets."""
    found = credentials.scan_credentials(table(spark, folder, "documents"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", counted("assign"), counted("access"), counted("hex"),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each text's quality counts, and whether fixed limits and learned rules keep it."""
    judged = quality_rules.judge_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each text's language, learned from two thirds of the labelled rows; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = table(spark, folder, "documents").withColumn("held_out", held_out)
    model = languages.learn_languages(docs.where("NOT held_out"))
    return languages.predict_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all texts as token ids and read every document back from the files."""
    return token_files.round_trip(table(spark, folder, "documents")).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding as eight small codes, with the error that they leave."""
    return vector_codes.compress_vectors(table(spark, folder, "embeddings"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    found = main_text.extract_main_text(table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
