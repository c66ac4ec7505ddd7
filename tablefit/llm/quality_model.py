"""Text quality from a sparse ensemble of rules.

Shallow trees over text statistics propose rules, each the conditions on one
path from the root. A logistic model with lasso weights keeps few of them,
and the kept rules are compiled into one Spark expression, so scoring needs
no model library.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm.common import let, stored, unit_interval, words
from tablefit.sources.tables import read_table

STATISTICS = (
    "n_words", "mean_word", "distinct_share", "stutter_share", "upper_share", "symbol_share",
    "shout_share", "bar_share", "digit_share", "stop_share",
)


def text_statistics(text: Column) -> Column:
    """Struct of STATISTICS, all doubles, and 0 where a text has nothing to count."""
    text = F.coalesce(text, F.lit(""))
    count = lambda chars: (F.char_length(text) - F.char_length(F.regexp_replace(text, f"[{chars}]+", ""))).cast("double")
    repeats = lambda w: F.size(F.filter(w, lambda x, i: (i > 0) & (x == F.get(w, F.greatest(i - 1, F.lit(0))))))
    by_word = let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("double").alias("n"),
            F.size(F.array_distinct(w)).cast("double").alias("distinct"),
            repeats(w).cast("double").alias("stutter"),
        ),
    )
    share = lambda a, b: F.when(b > 0, a / b).otherwise(0.0)

    def all_of(w: Column) -> Column:
        n, chars = w["n"], F.char_length(text)
        values = (
            n, share(chars.cast("double"), n), share(w["distinct"], n), share(w["stutter"], n), share(count(r"\p{Lu}"), chars),
            share(count("#*$%&<>"), n), share(count("!?"), n), share(count("|"), n), share(count(r"\p{N}"), chars), share(count("."), n),
        )
        return F.struct(*[v.alias(name) for name, v in zip(STATISTICS, values, strict=True)])

    return let(by_word, all_of)


@dataclass(frozen=True)
class Rule:
    """A weight for texts whose statistics lie in half-open ranges ``(above, up to]``."""

    ranges: tuple[tuple[str, float, float], ...]
    weight: float = 0.0

    def holds(self, statistic: Callable[[str], Column] = F.col) -> Column:
        result = F.lit(True)
        for name, above, up_to in self.ranges:
            if above > -math.inf:
                result &= statistic(name) > above
            if up_to < math.inf:
                result &= statistic(name) <= up_to
        return result


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    rules: tuple[Rule, ...]

    def score(self, statistic: Callable[[str], Column] = F.col) -> Column:
        """Probability of good quality, as an expression over STATISTICS, by default columns of those names."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total += F.when(rule.holds(statistic), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(forest) -> list[Rule]:
    """The path to every node of the forest's trees below the roots, each once."""
    found = {}

    def walk(node, ranges: dict[str, tuple[float, float]]) -> None:
        if ranges:
            found[Rule(tuple((name, *ranges[name]) for name in sorted(ranges)))] = None
        if node.subtreeDepth() > 0:
            name, at = STATISTICS[node.split().featureIndex()], node.split().threshold()
            above, up_to = ranges.get(name, (-math.inf, math.inf))
            walk(node.leftChild(), ranges | {name: (above, min(at, up_to))})
            walk(node.rightChild(), ranges | {name: (max(at, above), up_to)})

    for tree in forest.trees:
        walk(tree._call_java("rootNode"), {})
    return list(found)


def fit(labelled: DataFrame, max_rows: int = 20_000, trees: int = 20, depth: int = 3, lasso: float = 0.001) -> RuleEnsemble:
    """Learn from ``labelled`` (doc_id, STATISTICS, quality 0 or 1).

    At most about ``max_rows`` rows are used, picked by doc_id. Without rows
    of both kinds the score is constant: the share of good ones, or a half.
    """
    labelled = labelled.where(F.col("quality").isin(0, 1))
    n, good = labelled.agg(F.count("*"), F.coalesce(F.sum("quality"), F.lit(0))).first()
    if good in (0, n):
        share = (good + 1) / (n + 2)
        return RuleEnsemble(math.log(share / (1 - share)), ())
    picked = unit_interval(F.lit("sample"), "doc_id") < max_rows / n
    features = array_to_vector(F.array(*STATISTICS)).alias("features")
    rows = labelled.where(picked).select(*STATISTICS, F.col("quality").cast("double").alias("label"), features).persist()
    try:
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=7).fit(rows)
        rules = tree_rules(forest)
        if not rules:
            return RuleEnsemble(math.log(good / (n - good)), ())
        met = array_to_vector(F.array(*[rule.holds().cast("double") for rule in rules])).alias("features")
        chosen = rows.select("label", met).persist()
        model = LogisticRegression(regParam=lasso, elasticNetParam=1.0, maxIter=50).fit(chosen)
        chosen.unpersist()
    finally:
        rows.unpersist()
    weights = model.coefficients.toArray()
    return RuleEnsemble(
        float(model.intercept), tuple(Rule(r.ranges, float(w)) for r, w in zip(rules, weights, strict=True) if w != 0)
    )


def _known(labels: DataFrame) -> DataFrame:
    return labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out and score of ``docs`` (doc_id, text), learned from ``labels`` (doc_id, quality).

    A quarter of the documents, picked by doc_id, is held out from learning.
    The texts are read once; what follows works on their statistics.
    """
    held_out = F.coalesce((F.crc32(F.col("doc_id").cast("string")) % 4) == 2, F.lit(False))
    measured = docs.select("doc_id", held_out.alias("held_out"), text_statistics(F.col("text")).alias("s"))
    statistics = stored(measured.select("doc_id", "held_out", "s.*"), "text-statistics")
    model = fit(statistics.where(~F.col("held_out")).join(_known(labels), "doc_id"))
    return statistics.select("doc_id", "held_out", model.score().alias("score"))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose score, learned from all ``labels`` (doc_id, quality), is at least ``least``."""
    measured = docs.select("doc_id", text_statistics(F.col("text")).alias("s")).join(_known(labels), "doc_id")
    model = fit(stored(measured.select("doc_id", "quality", "s.*"), "labelled-statistics"))
    return docs.where(let(text_statistics(F.col("text")), lambda s: model.score(lambda name: s[name])) >= least)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, and whether it is at least 0.7."""
    scored = score_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
