"""Quality rules learned as a decision list.

Sequential covering finds the rules: a conjunction of thresholds is grown on
two thirds of the labelled rows to cover poor documents and no good ones, then
pruned on the other third, and the rows it covers are set aside before the
next one is grown.  The list becomes one Spark conditional expression, whose
branches are tried in order; a document that no rule covers is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.labels import fold, with_label
from martkit.llm.statistics import document_statistics
from martkit.llm.texts import staged

RATIOS = {
    "symbols_per_character": ("n_symbols", "word_chars"),
    "capitals_per_letter": ("n_upper", "n_letters"),
    "stops_per_word": ("n_stops", "n_words"),
    "characters_per_word": ("word_chars", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "digits_per_character": ("n_digits", "word_chars"),
}


def ratio(name: str) -> Column:
    part, whole = RATIOS[name]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


@dataclass(frozen=True)
class Test:
    """``feature`` at or above ``limit``, or at or below it."""

    feature: str
    above: bool
    limit: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        x = rows[self.feature]
        return x >= self.limit if self.above else x <= self.limit

    def column(self) -> Column:
        x = ratio(self.feature)
        return x >= self.limit if self.above else x <= self.limit

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<='} {self.limit:.4g}"


Rule = tuple[Test, ...]


def _covered(rule: Rule, rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, bool)
    for test in rule:
        out &= test.holds(rows)
    return out


def _grow(rows: dict[str, np.ndarray], poor: np.ndarray, max_tests: int) -> Rule:
    """Add the test of the highest information gain until only poor rows are covered."""
    rule: Rule = ()
    inside = np.ones(len(poor), bool)
    while len(rule) < max_tests and (~poor & inside).any() and (poor & inside).any():
        before = np.log2((poor & inside).sum() / inside.sum())
        best, found = 0.0, None
        for name, x in rows.items():
            for limit in np.unique(np.quantile(x[poor & inside], np.linspace(0, 1, 33))):
                for above in (True, False):
                    hit = inside & (x >= limit if above else x <= limit)
                    p = (poor & hit).sum()
                    gain = p * (np.log2(p / hit.sum()) - before) if p else 0.0
                    if gain > best:
                        best, found = gain, Test(name, above, float(limit))
        if found is None:
            break
        rule += (found,)
        inside &= found.holds(rows)
    return rule


def _worth(rule: Rule, rows: dict[str, np.ndarray], poor: np.ndarray) -> float:
    hit = _covered(rule, rows, len(poor))
    p, n = (poor & hit).sum(), (~poor & hit).sum()
    return (p - n) / (p + n) if p + n else 0.0


def learn(rows: dict[str, np.ndarray], poor: np.ndarray, max_rules: int = 12, max_tests: int = 4,
          least_precision: float = 0.9) -> list[Rule]:
    """The decision list for rows of statistics, with ``poor`` true for bad ones.

    Stops when a new rule is less precise than ``least_precision`` or covers
    fewer than three poor rows.
    """
    rules: list[Rule] = []
    left = np.ones(len(poor), bool)
    prune = np.arange(len(poor)) % 3 == 2
    take = lambda at: ({k: v[at] for k, v in rows.items()}, poor[at])
    while len(rules) < max_rules and (poor & left).sum() >= 3:
        rule = _grow(*take(left & ~prune), max_tests)
        while len(rule) > 1 and _worth(rule[:-1], *take(left & prune)) >= _worth(rule, *take(left & prune)):
            rule = rule[:-1]
        hit = _covered(rule, rows, len(poor)) & left
        if not rule or (poor & hit).sum() < max(3, least_precision * hit.sum()):
            break
        rules.append(rule)
        left &= ~hit
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """Text of the first rule that covers a row, or null."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        hit = F.lit(True)
        for test in rule:
            hit = hit & test.column()
        out = F.when(hit, " and ".join(map(str, rule))).otherwise(out)
    return out


def apply_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the counts, ``base_failed``, ``kept`` and the ``rule`` that fired.

    Documents under 50 words, or with more than half of their words in repeated
    three-word runs, fail before any rule; null and empty texts are among them.
    The list is learned from at most ``sample_rows`` labelled documents outside
    fold 0 of 5 that pass that base.
    """
    stats = staged(document_statistics(docs, id_col, text_col), "quality_rules")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    labelled = with_label(stats.where(~failed & (fold(id_col, 5) != 0)), labels, "quality", id_col)
    sample = (labelled.orderBy(F.xxhash64(id_col), id_col).limit(sample_rows)
              .select("label", *[ratio(k).alias(k) for k in RATIOS]).toPandas())
    rules = learn({k: sample[k].to_numpy(float) for k in RATIOS}, sample["label"].to_numpy() == 0)
    rule = F.when(~failed, first_rule(rules))
    return stats.select("*", failed.alias("base_failed"), rule.alias("rule")).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull())
