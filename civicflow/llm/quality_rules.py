"""Quality rules: fixed limits, then a decision list learned from labelled documents.

Every text gets a few counts. Sequential covering learns from labelled ones: it grows a rule of
threshold conditions that picks out poor texts, prunes it on held-back rows, removes what the
rule covers and starts again. The rules become one ordered Spark condition.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.expressions import let, words
from civicflow.llm.staging import stage

RUN_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Labelled documents used for learning, picked by a hash of their id.
SAMPLE_ROWS = 8000
MAX_RULES = 8
MAX_CONDITIONS = 3
MIN_PRECISION = 0.95  # of a rule on held-back rows, so that good texts stay
MIN_COVERED = 5
THRESHOLDS = 40  # candidate thresholds for each measure, at equal shares of the rows

MEASURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
}


def repeated_words(found: Column) -> Column:
    """Words inside five-word runs that an array of words holds twice or more, first ones included."""
    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.lit(RUN_WORDS), F.coalesce(F.get(places, i + 1) - p, F.lit(RUN_WORDS))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(ordered: Column) -> Column:
        def place(run: Column, i: Column) -> Column:
            twin = (run["run"] == F.get(ordered, i - 1)["run"]) | (run["run"] == F.get(ordered, i + 1)["run"])
            return F.when(twin, run["at"])

        return let(F.sort_array(F.array_compact(F.transform(ordered, place))), covered)

    def in_runs(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), let(ordered, repeats)).otherwise(0)

    def in_hashes(hashes: Column) -> Column:
        runs = F.transform(hashes, lambda x, i: F.xxhash64(x, *(F.get(hashes, i + k) for k in range(1, RUN_WORDS))))
        return let(F.slice(runs, 1, F.greatest(F.size(runs) - RUN_WORDS + 1, F.lit(0))), in_runs)

    return let(F.transform(found, lambda w: F.xxhash64(w)), in_hashes)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; null text counts as empty.

    Input columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    letters = text
    for space in " \t\n\x0b\x0c\r":
        letters = F.replace(letters, F.lit(space))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = let(words(text), lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    return docs.withColumn("_counted", counted).withColumns({
        "n_words": F.col("_counted.n_words").cast("bigint"),
        "word_chars": F.length(letters).cast("bigint"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        "n_repeat_words": F.col("_counted.n_repeat_words").cast("bigint"),
    }).drop("_counted")


def fails_limits() -> Column:
    """Too few words, or too many of them in repeated runs."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """A threshold on one measure."""

    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def learn_rules(rows: list[dict[str, float]], poor: list[bool]) -> list[Rule]:
    """Ordered rules, each a conjunction that rejects; none if the labels support none.

    Sets of rows are integers with one bit for each row, so that a conjunction is one ``&``.
    Every third row is held back for pruning.
    """
    everything = (1 << len(rows)) - 1
    bad = sum(1 << i for i, p in enumerate(poor) if p)
    held = sum(1 << i for i in range(0, len(rows), 3))
    sets: dict[Condition, int] = {}
    for measure in MEASURES:
        values = sorted({r[measure] for r in rows})
        for t in {values[len(values) * k // THRESHOLDS] for k in range(THRESHOLDS)} if values else ():
            over = sum(1 << i for i, r in enumerate(rows) if r[measure] > t)
            sets[Condition(measure, True, t)] = over
            sets[Condition(measure, False, t)] = everything & ~over

    def covered(rule: Rule, among: int) -> int:
        for condition in rule:
            among &= sets[condition]
        return among

    def precision(rule: Rule, among: int) -> float:
        found = covered(rule, among)
        return (found & bad).bit_count() / max(found.bit_count(), 1)

    def gain(inside: int, condition: Condition) -> float:
        more = inside & sets[condition]
        hits = (more & bad).bit_count()
        if not hits:
            return 0.0
        return hits * (log2(hits / more.bit_count()) - log2((inside & bad).bit_count() / inside.bit_count()))

    rules, left = [], everything
    while len(rules) < MAX_RULES:
        rule, inside = (), left & ~held
        while len(rule) < MAX_CONDITIONS and inside & ~bad and inside & bad:
            best = max(sets, key=lambda c: (gain(inside, c), c.measure, c.above, -c.threshold))
            if gain(inside, best) <= 0:
                break
            rule, inside = (*rule, best), inside & sets[best]
        while len(rule) > 1 and precision(rule[:-1], left & held) >= precision(rule, left & held):
            rule = rule[:-1]
        found = covered(rule, left)
        if not rule or precision(rule, left & held) < MIN_PRECISION or (found & bad).bit_count() < MIN_COVERED:
            break
        rules.append(rule)
        left &= ~found
    return rules


def rules_from_labels(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn rules from the documents labelled ``quality`` 0 (poor) or 1, those within the limits."""
    sample = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id"
    ).limit(sample_rows)
    # Staged, so that the counts are taken of the sample alone and not of all texts before the join.
    labelled = stage(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "labelled")
    values = [F.expr(e).cast("double").alias(name) for name, e in MEASURES.items()]
    rows = with_statistics(labelled).where(~fails_limits()).select("doc_id", "quality", *values).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], r["words"]))
    return learn_rules([r.asDict() for r in rows], [r["quality"] == 0 for r in rows])


def verdict(rules: list[Rule]) -> Column:
    """True for a row that no rule rejects; the first rule that holds decides."""
    decided = F.when(fails_limits(), F.lit(False))
    for first, *others in rules:
        condition = first.column()
        for other in others:
            condition = condition & other.column()
        decided = decided.when(condition, F.lit(False))
    return decided.otherwise(F.lit(True))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with their counts, ``base_failed`` (fixed limits) and ``kept``."""
    rules = rules_from_labels(docs, labels)
    return with_statistics(docs).withColumns({"base_failed": fails_limits(), "kept": verdict(rules)})


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the limits and the learned rules keep, with their own columns."""
    rules = rules_from_labels(docs, labels)
    measured = with_statistics(docs.withColumn("_row", F.struct(*docs.columns)))
    return measured.where(verdict(rules)).select("_row.*")
