"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, written as Parquet between them,
and calls one operator of ``civicflow.llm``. All stages but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.llm import line_dedup, mixing, packing, quality_rules, simhash
from civicflow.llm.staging import stage
from civicflow.session import table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject poor texts by fixed limits and by rules learned from the folder's labels."""
    return quality_rules.good_documents(docs, table(spark, folder, "labels"))


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of lines that stand in an earlier document; documents left empty stay as rows."""
    return line_dedup.drop_repeated_lines(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of each source to its target weight, some twice, in the order of the mix."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and place their pieces in training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; return the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
