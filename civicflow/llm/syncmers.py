"""Document fingerprints from closed syncmers.

The text is read as runs of five words. Each run holds four pairs of neighbouring words; it is
chosen when the pair with the smallest hash is its first or its last. The choice depends on the
run alone, never on what stands around it, so two texts that share a passage choose the same
runs inside it. These anchors serve to match positions; the smallest hashes of them make a
fingerprint whose overlap estimates how much two texts share.

Seven words or more always hold a chosen run. A short text shares fewer words than that with an
edited form of itself, so short texts are compared by their single words and pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.expressions import let, range_index, words

RUN_WORDS = 5
SURE_WORDS = 7  # the least words that always hold a chosen run
SHORT_TEXT = 32  # texts of fewer words are compared by single words and pairs
FINGERPRINT_SIZE = 128
RANGES_PER_PARTITION = 4


def syncmers(text: Column) -> Column:
    """``struct<runs: array<struct<hash: bigint, word: int>>, parts: array<bigint>>``.

    ``runs`` are the chosen runs with their word positions. Texts of five or six words choose all
    their runs, and one to four words make one run. ``parts`` holds the hashes of a short text's
    words, pairs and whole; it is null for longer texts. Without words both are empty.
    """
    def from_pairs(hashes: Column, pairs: Column) -> Column:
        size = F.size(hashes)

        def chosen(first: Column, i: Column) -> Column:
            second, third, last = (F.get(pairs, i + k) for k in (1, 2, 3))
            edge = (size < SURE_WORDS) | (F.least(first, last) <= F.least(second, third))
            run = F.struct(F.xxhash64(first, third, F.get(hashes, i + 4)).alias("hash"), i.alias("word"))
            return F.when((i <= size - RUN_WORDS) & edge, run)

        whole = F.xxhash64(hashes)
        few = F.array(F.struct(whole.alias("hash"), F.lit(0).alias("word")))
        runs = F.when(size.between(1, RUN_WORDS - 1), few).otherwise(F.array_compact(F.transform(pairs, chosen)))
        parts = F.when(size == 0, hashes).when(size < SHORT_TEXT, F.concat(hashes, F.slice(pairs, 1, size - 1), F.array(whole)))
        return F.struct(runs.alias("runs"), parts.alias("parts"))

    def from_hashes(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda x, i: F.xxhash64(x, F.get(hashes, i + 1)))
        return let(pairs, lambda p: from_pairs(hashes, p))

    return let(F.transform(words(text), lambda w: F.xxhash64(w)), from_hashes)


def sketch(text: Column) -> Column:
    """The smallest distinct hashes of a text's runs and of its parts, as sorted 32-bit numbers.

    Each list has ``FINGERPRINT_SIZE`` numbers at most, which is more than a short text has parts.
    """
    def smallest(hashes: Column) -> Column:
        values = F.transform(hashes, lambda h: F.shiftright(h, 32).cast("int"))
        return F.slice(F.sort_array(F.array_distinct(values)), 1, FINGERPRINT_SIZE)

    return let(syncmers(text), lambda a: F.struct(smallest(a["runs"]["hash"]).alias("runs"), smallest(a["parts"]).alias("parts")))


def as_text(found: Column) -> Column:
    """A sketch as hexadecimal text, eight digits a number; a short text's parts follow a dot."""
    def digits(values: Column) -> Column:
        padded = F.transform(values, lambda v: F.lpad(F.lower(F.hex(v.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0"))
        return F.nullif(F.array_join(padded, ""), F.lit(""))

    return F.concat_ws(".", digits(found["runs"]), digits(found["parts"]))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common anchors (0 to 1) of two sketches; two empty ones are alike.

    Two short texts are compared by their parts, all others by their runs.
    """
    def share(x: Column, y: Column) -> Column:
        def shared(both: Column) -> Column:
            return F.size(F.array_intersect(F.array_intersect(both, x), y)) / F.size(both)

        smallest = F.slice(F.sort_array(F.array_union(x, y)), 1, FINGERPRINT_SIZE)
        return F.when((F.size(x) == 0) & (F.size(y) == 0), F.lit(1.0)).otherwise(let(smallest, shared))

    short = a["parts"].isNotNull() & b["parts"].isNotNull()
    return F.when(short, share(a["parts"], b["parts"])).otherwise(share(a["runs"], b["runs"]))


def with_next(docs: DataFrame, columns: dict[str, str], key: str = "doc_id") -> DataFrame:
    """Add the named columns of the next row by ascending ``key``; the first row follows the last.

    Rows are grouped into ranges of keys, so the text is shuffled once and no task sorts the
    whole table. The first row of a range is also sent to the range before it. Null keys come
    first.
    """
    spark = docs.sparkSession
    order = F.coalesce(F.col(key), F.lit(-(2**63)))
    ranges = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(
        F.min(order), F.percentile_approx(order, [i / ranges for i in range(1, ranges)], 20 * ranges)
    ).first()
    firsts = sorted({found[0], *found[1]}) if found[1] else [0]
    place = range_index(F.col("_order"), firsts)
    last = F.pmod(F.col("_range") - 1, F.lit(len(firsts)))
    own, copy = (F.struct(r.alias("at"), F.lit(x).alias("copy")) for r, x in ((F.col("_range"), False), (last, True)))
    is_first = F.get(F.lit(firsts), F.col("_range")) == F.col("_order")
    dealt = (
        docs.withColumn("_order", order)
        .withColumn("_range", place)
        .withColumn("_to", F.explode(F.when(is_first, F.array(own, copy)).otherwise(F.array(own))))
        .withColumns({"_at": F.col("_to.at"), "_copy": F.col("_to.copy")})
    )
    following = Window.partitionBy("_at").orderBy("_copy", "_order", *columns)
    found = dealt.select(*docs.columns, "_copy", *(F.lead(name).over(following).alias(alias) for name, alias in columns.items()))
    return found.where("NOT _copy").drop("_copy")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited form of it.

    The edited text has its second half (rounded down) replaced by the beginning of the next
    document. Returns both fingerprints with their likeness, and the likeness to the next
    document. Null text counts as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("sketch", sketch(F.col("text")))
    paired = with_next(texts, {"sketch": "next_sketch", "text": "next_text"})
    n_chars = F.length("text")
    edited = F.concat(F.expr("left(text, length(text) - length(text) div 2)"), F.expr("left(next_text, length(text) div 2)"))
    return (
        paired.select("doc_id", n_chars.cast("bigint").alias("n_chars"), "sketch", "next_sketch", edited.alias("edited"))
        .withColumn("edited_sketch", sketch(F.col("edited")))
        .select(
            "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
            as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
            likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
            likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        )
    )
