"""Quality rules learned from labelled documents, as an ordered decision list."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from refenrich.llm.scratch import Scratch
from refenrich.llm.words import text_words, utf8, window_hashes

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct_words", "n_capitals"]
_SPACES = b"\t\n\x0b\x0c\r "
_CONTINUED = bytes(range(0x80, 0xC0))  # UTF-8 bytes that do not begin a character
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

# What rules may test: each a ratio of two counts.
MEASURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
}


def _repeated_words(hashes: np.ndarray) -> int:
    """Words inside three-word windows that the text holds more than once."""
    if len(hashes) < 4:
        return 0
    windows = window_hashes(hashes, 3)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    begins = np.isin(windows, twice)
    inside = np.zeros(len(hashes), bool)
    for k in range(3):
        inside[k:k + len(begins)] |= begins
    return int(inside.sum())


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """Counts of whole texts; all zero for null."""
    rows = []
    encoded = (utf8(texts.slice(at, 512)) for at in range(0, len(texts), 512))
    for text, words in (pair for part in encoded for pair in zip(part, text_words(part, fold=False))):
        lines = [line for line in text.split(b"\n") if line.strip()]
        rows.append((len(words.hashes), len(text.translate(None, _SPACES + _CONTINUED)),
                     len(text) - len(text.translate(None, _SYMBOLS)), len(lines) - len(set(lines)),
                     _repeated_words(words.hashes), len(lines), len(np.unique(words.hashes)),
                     len(text) - len(text.translate(None, _CAPITALS))))
    columns = zip(*rows) if rows else [[]] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=COUNTS)


class Test(NamedTuple):
    measure: str
    above: bool
    threshold: float


Rule = list[Test]


def _holds(test: Test, data: dict[str, np.ndarray]) -> np.ndarray:
    values = data[test.measure]
    return values >= test.threshold if test.above else values <= test.threshold


def _covers(rule: Rule, data: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([_holds(t, data) for t in rule])


def _grow(data: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the test with the greatest information gain until no good row is left."""
    rule, inside = [], np.ones(len(bad), bool)
    while (~bad & inside).any():
        best, most = None, 1e-9
        before = np.log2((bad & inside).sum() / inside.sum())
        for measure, values in data.items():
            cuts = np.unique(np.quantile(values[inside], np.linspace(0, 1, 65)))
            for threshold in (cuts[1:] + cuts[:-1]) / 2:
                for above in (True, False):
                    test = Test(measure, above, round(float(threshold), 6))
                    chosen = inside & _holds(test, data)
                    hits = (bad & chosen).sum()
                    if hits and (gain := hits * (np.log2(hits / chosen.sum()) - before)) > most:
                        best, most = test, gain
        if best is None:
            break
        rule.append(best)
        inside &= _holds(best, data)
    return rule


def learn_rules(data: dict[str, np.ndarray], bad: np.ndarray, least_precision: float = 0.95,
                most_rules: int = 12, seed: int = 7) -> list[Rule]:
    """Rules for rejecting rows, by sequential covering.

    Each rule is grown on two thirds of the rows that no earlier rule covers
    and pruned on the rest: its last tests go while that does not make it
    worse there.  A rule less precise than ``least_precision`` on the held
    rows ends the list.  Without bad rows there are no rules.
    """
    rules: list[Rule] = []
    part = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left = np.ones(len(bad), bool)
    while len(rules) < most_rules:
        grow, held = left & part, left & ~part
        if not (bad & grow).any() or not (bad & held).any():
            break
        rule = _grow({m: v[grow] for m, v in data.items()}, bad[grow])
        prune, truth = {m: v[held] for m, v in data.items()}, bad[held]

        def worth(tests: Rule) -> tuple[float, int]:
            chosen = _covers(tests, prune)
            hits = int((chosen & truth).sum())
            return ((2 * hits - chosen.sum()) / max(1, chosen.sum()), -len(tests))

        if not rule:
            break
        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth)
        chosen = _covers(rule, prune)
        if not chosen.any() or truth[chosen].mean() < least_precision:
            break
        rules.append(rule)
        left &= ~_covers(rule, data)
    return rules


def measure(name: str, counts: Column) -> Column:
    part, whole = MEASURES[name]
    return counts[part] / F.greatest(counts[whole], F.lit(1))


def base_failed(counts: Column) -> Column:
    """Too short, or most of its words in repeated windows."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def verdict(rules: list[Rule], counts: Column) -> Column:
    """Whether to keep a document: the first rule that fits rejects it."""
    decision = F.when(base_failed(counts), False)
    for rule in rules:
        fits = F.lit(True)
        for test in rule:
            value = measure(test.measure, counts)
            fits &= value >= test.threshold if test.above else value <= test.threshold
        decision = decision.when(fits, False)
    return decision.otherwise(True)


def rules_from_labels(counted: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> list[Rule]:
    """Learn rules from at most ``most_rows`` labelled documents, chosen by hash.

    ``counted`` has doc_id and counts, ``labels`` doc_id and quality (0 is bad).
    """
    known = labels.where("quality is not null").select(F.col("doc_id").alias("of"), (F.col("quality") == 0).alias("bad"))
    rows = (counted.where(~base_failed(F.col("counts"))).join(known, F.col("doc_id") == F.col("of"))
            .select("bad", *(measure(m, F.col("counts")).alias(m) for m in MEASURES))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows).toArrow())
    bad = rows["bad"].to_numpy().astype(bool)
    return learn_rules({m: rows[m].to_numpy() for m in MEASURES}, bad)


def judge_quality(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, list[Rule]]:
    """Counts and verdict for each document (columns doc_id, text), and the rules.

    Every text is counted once; rules are learned from the labelled ones.
    Null and empty texts have no words and fail the fixed limits.  Rows that
    repeat a doc_id are judged one by one; labels of unknown documents are
    ignored.  Other columns are ignored.
    """
    counted = Scratch(docs.sparkSession, "quality").keep(
        docs.select(F.col("doc_id").cast("long"), text_counts(F.col("text").cast("string")).alias("counts")))
    rules = rules_from_labels(counted, labels)
    return counted.select("doc_id", "counts.*", base_failed(F.col("counts")).alias("base_failed"),
                          verdict(rules, F.col("counts")).alias("kept")), rules


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on all documents by rules learned from the labels table."""
    judged, _ = judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"),
                              spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept")
