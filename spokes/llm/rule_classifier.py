"""A quality classifier made of a few readable rules.

Shallow trees are grown over simple statistics of labelled texts. Every path from a root to a
node is a rule, a conjunction of comparisons. A logistic regression with an L1 penalty weighs
the rules and drops most of them. What remains is compiled into one Column expression, so
scoring a corpus is a single scan without any model at run time.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm.columns import SPACE, let, words

#: About so many labelled documents are read to fit the classifier, picked by a hash of their id.
TRAINING_DOCUMENTS = 20_000
TREES, DEPTH = 8, 3
PENALTY = 0.002
LASSO_STEPS = 2000

#: A comparison of one statistic: its number, whether it must exceed the bound, the bound.
Test = tuple[int, bool, float]


def statistics(text: Column) -> dict[str, Column]:
    """The numbers that rules test. Every one is 0 for an empty text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / size
    lines = F.filter(F.split(text, "\n", -1), lambda line: line != "")
    different = lambda parts: let(parts, lambda p: F.size(F.array_distinct(p)) / F.greatest(F.size(p), F.lit(1)))
    return {
        "characters": F.length(text).cast("double"),
        "spaces": share(SPACE),
        "capitals": share("[A-Z]"),
        "digits": share("[0-9]"),
        "symbols": share(r"[#*$%&|<>{}\[\]=_~^\\]"),
        "exclamations": share("[!?]"),
        "stops": share("[.,;:]"),
        "different_words": different(words(text)),
        "different_lines": different(lines),
    }


@dataclass(frozen=True)
class RuleModel:
    """Rules with their weights; ``base`` is the score's logit when none applies."""

    base: float
    rules: tuple[tuple[tuple[Test, ...], float], ...]

    def score(self, numbers: Column) -> Column:
        """The chance of label 1, from an array of the statistics in their order."""
        total = F.lit(self.base)
        for tests, weight in self.rules:
            total = total + F.when(holds(tests, numbers), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(tests: tuple[Test, ...], numbers: Column) -> Column:
    result = F.lit(True)
    for number, above, bound in tests:
        value = numbers[number]
        result = result & ((value > bound) if above else (value <= bound))
    return result


def tree_rules(description: str) -> list[tuple[Test, ...]]:
    """Every distinct path in the printed form of a tree ensemble."""
    rules, path = {}, []
    for line in description.splitlines():
        if line.lstrip().startswith("Tree"):
            path = []
        if m := re.match(r"\s*(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            if m[1] == "Else":
                # The other side of the last open question about this bound.
                while path and not (path[-1][0] == int(m[2]) and path[-1][2] == float(m[4]) and not path[-1][1]):
                    path.pop()
                path.pop()
            path.append((int(m[2]), m[3] == ">", float(m[4])))
            rules[tuple(path)] = None
    return list(rules)


def lasso_weights(fired: np.ndarray, labels: np.ndarray, penalty: float = PENALTY) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic regression with an L1 penalty on the weights, by
    accelerated proximal gradient steps until they stand still."""
    x = np.column_stack([np.ones(len(fired)), fired])
    step = 4 * len(x) / np.linalg.norm(x, 2) ** 2
    weights = ahead = np.zeros(x.shape[1])
    for k in range(LASSO_STEPS):
        slope = x.T @ (1 / (1 + np.exp(-(x @ ahead))) - labels) / len(x)
        moved = ahead - step * slope
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - step * penalty, 0)
        ahead = moved + k / (k + 3) * (moved - weights)
        if np.abs(moved - weights).max() < 1e-5:
            break
        weights = moved
    return float(moved[0]), moved[1:]


def fit(documents: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCUMENTS) -> RuleModel:
    """Learns from ``doc_id, text`` and ``doc_id, label`` (0 or 1). Rows with a null id or
    label are left out. With one label only, every text gets that label's share, smoothed."""
    known = labels.select("doc_id", F.col("label").cast("double").alias("label")).dropna().dropDuplicates(["doc_id"])
    ones, n = known.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    base = float(np.log((ones + 1) / (n - ones + 1)))
    if ones in (0, n):
        return RuleModel(base, ())
    picked = lambda df: df.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < min(1.0, sample / n) * (1 << 20))
    numbers = F.array(*statistics(F.col("text")).values())
    rows = picked(documents).select("doc_id", numbers.alias("numbers")).join(picked(known), "doc_id").select("numbers", "label").persist()
    try:
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, labelCol="label", featuresCol="features")
        rules = tree_rules(forest.fit(rows.withColumn("features", array_to_vector("numbers"))).toDebugString)
        if not rules:
            return RuleModel(base, ())
        sample_rows = rows.toPandas()
    finally:
        rows.unpersist()
    values = np.stack(sample_rows["numbers"].to_numpy())
    fired = np.column_stack([np.all([(values[:, i] > bound) == above for i, above, bound in tests], axis=0) for tests in rules])
    base, weights = lasso_weights(fired.astype(float), sample_rows["label"].to_numpy())
    return RuleModel(base, tuple((tests, float(w)) for tests, w in zip(rules, weights) if w))


def predict(documents: DataFrame, model: RuleModel) -> DataFrame:
    """``doc_id`` and ``score`` for each row of ``doc_id, text``; other columns are ignored.
    Null and empty texts are scored by their statistics, which are all 0."""
    numbers = F.array(*statistics(F.col("text")).values())
    return documents.select("doc_id", let(numbers, model.score).alias("score"))
