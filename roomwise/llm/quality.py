"""Quality scores from a sparse ensemble of rules.

Shallow trees over text statistics are fitted to labelled documents. Every path of a tree
is a conjunctive rule; a logistic regression with lasso penalty weighs the rules and sets
most weights to zero. What is left becomes one Spark column expression, so scoring a
corpus is a projection without Python.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.llm.common import held_out, let, read_table, training_labels
from roomwise.sources.snapshot import materialize

# Labelled documents that a fit uses at most; beyond it, an even sample by hash.
TRAINING_ROWS = 20_000
ACCEPTED = 0.3


def statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a text; all are finite, also for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    words, lines = F.split(F.trim(text), r"\s+"), F.split(text, "\n")
    chars = F.greatest(F.length(text), F.lit(1))

    def share(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")) / chars

    return {
        "chars": F.log1p(F.length(text).cast("double")),
        "word_length": F.length(text) / F.size(words),
        "different_words": F.size(F.array_distinct(words)) / F.size(words),
        "different_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "line_length": F.log1p(F.length(text) / F.size(lines)),
        "capitals": share(r"[^\p{Lu}]+"),
        "symbols": share(r"[\p{L}\p{N}\s.,]+"),
        "digits": share("[^0-9]+"),
        "stops": share("[^.]+"),
    }


@dataclass(frozen=True)
class Rule:
    """Conditions (statistic, whether at most, bound) that all must hold, and the rule's weight."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self, statistic: Callable[[str], Column] = F.col) -> Column:
        out = F.lit(True)
        for name, at_most, bound in self.conditions:
            out = out & (statistic(name) <= bound if at_most else statistic(name) > bound)
        return out


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    rules: tuple[Rule, ...]

    def score(self, statistic: Callable[[str], Column] = F.col) -> Column:
        """Probability of the label 1, over the columns of :func:`statistics`."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.holds(statistic), F.lit(rule.weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """The paths to every node below the roots, from a forest's own description."""
    path: list[tuple[str, bool, float]] = []
    found: dict[tuple, None] = {}
    for line in description.splitlines():
        m = re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if m:
            depth = len(m[1])
            path = [c for c in path if c[0] < depth]
            path.append((depth, (names[int(m[3])], m[4] == "<=", float(m[5]))))
            found[tuple(c for _, c in path)] = None
        elif "Tree " in line:
            path = []
    return [Rule(x) for x in found]


def fit_rules(labelled: DataFrame, names: list[str], trees: int = 12, depth: int = 3) -> RuleEnsemble:
    """Fit an ensemble to rows of the statistics ``names`` and a ``label`` of 0 or 1.

    Without rows of both labels there is nothing to learn: the score is then the same for
    all documents, the share of label 1 (one half without any rows).
    """
    n, ones = labelled.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if ones in (0, n):
        return RuleEnsemble(20.0 if n and ones else -20.0 if n else 0.0, ())
    label = F.col("label").cast("double").alias("label")
    stats = array_to_vector(F.array(*[F.col(c).cast("double") for c in names])).alias("features")
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", minInstancesPerNode=5, seed=7
    ).fit(labelled.select(label, stats))
    rules = tree_rules(forest.toDebugString, names)
    if not rules:
        return RuleEnsemble(0.0, ())
    held = array_to_vector(F.array(*[r.holds().cast("double") for r in rules])).alias("features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=0.001, maxIter=40, standardization=False)
    weights = lasso.fit(labelled.select(label, held))
    return RuleEnsemble(
        float(weights.intercept),
        tuple(Rule(r.conditions, float(w)) for r, w in zip(rules, weights.coefficients, strict=True) if w),
    )


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> RuleEnsemble:
    """Learn ``label`` of (doc_id, label) from the texts of at most ``rows`` labelled documents."""
    sample = labels.dropna().orderBy(F.xxhash64("doc_id"), "label").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    stats = statistics(F.col("text"))
    return fit_rules(materialize(texts.select("label", *[c.alias(n) for n, c in stats.items()])), [*stats])


def score_quality(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """``row`` (the document's columns) and ``score``, the probability that it is good."""
    stats = [c.alias(n) for n, c in statistics(F.col("text")).items()]
    return docs.select(F.struct("*").alias("row"), *stats).select("row", ensemble.score().alias("score"))


def keep_good(docs: DataFrame, ensemble: RuleEnsemble, accepted: float = ACCEPTED) -> DataFrame:
    """The documents that score at least ``accepted``, with their own columns.

    A filter over the columns of :func:`score_quality` would compute a statistic anew for every
    rule that names it, so the filter holds all statistics in one value.
    """
    stats = F.struct(*[c.alias(n) for n, c in statistics(F.col("text")).items()])
    return docs.filter(let(stats, lambda s: ensemble.score(s.getField)) >= accepted)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Quality of every document; one labelled document in five is held out of the training."""
    docs = read_table(spark, source, "documents")
    ensemble = train(docs, training_labels(read_table(spark, source, "labels"), "quality"))
    return score_quality(docs.select("doc_id", "text"), ensemble).select(
        "row.doc_id",
        held_out(F.col("row.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"),
    )
