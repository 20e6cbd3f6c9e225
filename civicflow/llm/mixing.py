"""Mix sources to target weights with a low-discrepancy schedule.

Every source's documents are laid end to end in a shuffled order and cut into blocks of equal
word counts. A schedule of slots is drawn from the golden-ratio sequence: slot ``i`` has the
point ``frac(i * phi)``, and the source whose share of the unit interval holds the point fills
the slot with its next block. Any stretch of the schedule then holds the sources close to their
target shares. A source whose target exceeds its size starts its order again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.expressions import count_words
from civicflow.llm.staging import stage

WEIGHT_CYCLE = (5, 2, 1)
SHARE = 1.5
MAX_PASSES = 2
BLOCK_WORDS = 1024

GOLDEN = 2654435769  # the golden ratio's fraction times 2**32
PERIOD = 2**31  # slots after which the points repeat, so that products fit a BIGINT
CELLS = 1024  # equal cells of the unit interval that turn the source lookup into an equi-join
SLOT_RUN = 4096  # consecutive slots ranked in one window
ORDER_BUCKETS = 1024  # ranges of the shuffled order of a source, each summed in one window


def sized_documents(docs: DataFrame) -> DataFrame:
    """row, doc_id, source and word count (``size``) of each document row, staged.

    ``row`` tells repeated rows apart. ``source`` is a key that is never null: the source's
    name after ``=``, or the empty string for a null source.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    return stage(
        docs.select(
            F.monotonically_increasing_id().alias("row"), "doc_id",
            name.alias("source"), count_words(F.col("text")).alias("size"),
        ),
        "sizes",
    )


def source_targets(
    sized: DataFrame,
    cycle: tuple[int, ...] = WEIGHT_CYCLE,
    share: float = SHARE,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """source, source_size and target words of each source.

    Sources in code-point order, null last, weigh ``cycle`` repeated. Together they take
    ``share`` of all words. No target exceeds ``max_passes`` times its source; what a full
    source cannot take goes to the others by weight. That level is found by sorting the sources
    by limit over weight: those that fill up come first. The windows hold one row per source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source") == "", "source")
    weight = F.get(F.array(*map(F.lit, cycle)), (F.row_number().over(in_order) - 1) % len(cycle))
    limited = totals.withColumn("weight", weight).withColumn(
        "limit", F.col("source_size") * F.lit(max_passes)
    ).withColumn("full_at", F.col("limit") / F.col("weight"))
    filling = Window.orderBy("full_at", "source")
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * F.lit(share) - before) / weight_left
    open_level = F.when(F.col("full_at") > F.col("level"), F.col("level"))
    return (
        limited.withColumn("level", level)
        .withColumn("final", F.first(open_level, ignorenulls=True).over(everything))
        .select(
            "source", "source_size",
            F.when(F.col("full_at") > F.col("level"), F.col("final") * F.col("weight"))
            .otherwise(F.col("limit")).cast("double").alias("target"),
        )
    )


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """slot, source and block: which source's which block fills each slot.

    ``block`` ranks a source's slots from 0. A source with a target too small to be drawn gets
    one slot after the others.
    """
    spark = targets.sparkSession
    running = Window.orderBy("source").rowsBetween(Window.unboundedPreceding, 0)
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    slots = int(-(-total // block_words))
    shares = targets.where("target > 0").select(
        "source", F.row_number().over(Window.orderBy("source")).alias("n"),
        F.sum("target").over(running).alias("high"), F.col("target"),
    ).select(
        "source", "n", ((F.col("high") - F.col("target")) / total).alias("low"), (F.col("high") / total).alias("high"),
    ) if slots else targets.limit(0).select("source", F.lit(0).alias("n"), F.lit(0.0).alias("low"), F.lit(0.0).alias("high"))
    cells = shares.withColumn(
        "cell", F.explode(F.sequence((F.col("low") * CELLS).cast("int"), (F.col("high") * CELLS).cast("int")))
    )
    point = (F.col("id") % PERIOD * GOLDEN % 2**32) / F.lit(float(2**32))
    drawn = (
        spark.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
        .withColumn("cell", (F.col("point") * CELLS).cast("int"))
        .join(cells, "cell")
        .where("low <= point AND point < high")
        .select("slot", "source", F.expr(f"slot div {SLOT_RUN}").alias("run"))
    )
    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = drawn.groupBy("source", "run").agg(F.count("*").alias("n")).select(
        "source", "run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    place = F.row_number().over(Window.partitionBy("source", "run").orderBy("slot")) - 1
    ranked = drawn.withColumn("place", place).join(runs, ["source", "run"]).select(
        "slot", "source", (F.col("before") + F.col("place")).alias("block")
    )
    undrawn = shares.join(drawn.select("source").distinct(), "source", "left_anti").select(
        (F.lit(slots) + F.col("n")).alias("slot"), "source", F.lit(0).cast("bigint").alias("block")
    )
    return ranked.unionByName(undrawn)


def mix_blocks(sized: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix: slot, row, doc_id, source, pass, first_word and n_words of each piece.

    Within a source documents follow the order of a hash of their id, so reruns agree. The
    source's target is cut into as many equal blocks as it has slots; a piece is the part of one
    document inside one block. Empty documents have no piece.
    """
    slots = stage(schedule(targets, block_words), "slots")
    widths = targets.join(slots.groupBy("source").agg(F.count("*").alias("n_slots")), "source").select(
        "source", "source_size", F.round("target").cast("bigint").alias("goal"),
        F.ceil(F.round("target") / F.col("n_slots")).alias("width"),
    )
    shuffled = sized.where("size > 0").withColumn("key", F.xxhash64("doc_id", F.lit("order"))).withColumn(
        "bucket", F.pmod(F.col("key"), F.lit(ORDER_BUCKETS))
    )
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = shuffled.groupBy("source", "bucket").agg(F.sum("size").alias("n")).select(
        "source", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    inside = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "row").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        shuffled.withColumn("upto", F.sum("size").over(inside))
        .join(buckets, ["source", "bucket"])
        .join(widths, "source")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.floor((F.col("goal") - 1) / F.col("source_size")).cast("int"))))
        .withColumn("start", F.col("before") + F.col("upto") - F.col("size") + F.col("pass") * F.col("source_size"))
        .withColumn("stop", F.least(F.col("start") + F.col("size"), F.col("goal")))
        .where("start < stop")
        .withColumn("block", F.explode(F.expr("sequence(start div width, (stop - 1) div width)")))
    )
    low = F.greatest("start", F.col("block") * F.col("width"))
    high = F.least("stop", (F.col("block") + 1) * F.col("width"))
    return placed.join(slots, ["source", "block"]).select(
        "slot", "row", "doc_id", "source", "pass", (low - F.col("start")).alias("first_word"), (high - low).alias("n_words")
    )


def words_taken(docs: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target (of its source) and the words the mix takes, per row."""
    sized = sized_documents(docs)
    targets = stage(source_targets(sized), "targets")
    taken = mix_blocks(sized, targets).groupBy("row").agg(F.sum("n_words").alias("taken"))
    return sized.join(targets, "source").join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents the mix takes, as often as it takes them, in the order of the schedule.

    Whole documents are returned: one that the mix starts in a pass is in that pass's rows.
    Documents without words are left out. ``doc_id`` should be unique.
    """
    sized = sized_documents(docs)
    targets = stage(source_targets(sized), "targets")
    copies = mix_blocks(sized, targets).groupBy("doc_id", "pass").agg(F.min("slot").alias("slot"))
    picked = copies.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("slot").alias("_slots"))
    return (
        docs.join(picked, F.col("doc_id").eqNullSafe(F.col("_id")))
        .withColumn("_slot", F.explode("_slots"))
        .orderBy("_slot", "doc_id")
        .select(docs.columns)
    )

