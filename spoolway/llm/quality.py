"""A quality classifier based on a sparse ensemble of interpretable rules.

A random forest of shallow trees is trained on text statistics. The path to each node is a candidate rule,
and a logistic regression with a lasso penalty selects and weights a few of them. These compile to one Spark
column expression, so scoring needs no model on the executors.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolway.folders import save_with_metrics, workspace
from spoolway.llm.support.frames import bounded_sample, temp_column_name
from spoolway.llm.text_statistics import STATISTICS, text_statistics

_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    statistic: str
    comparison: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.threshold:.4g}"


type Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as the ``intercept`` plus the ``weights`` of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics_col: str) -> Column:
        """Compile the rules to a probability expression over a ``text_statistics`` column."""
        terms = [
            f"IF({_rule_to_sql(rule, statistics_col)}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-F.expr(" + ".join([f"{self.intercept!r}D", *terms]))))

    def score(
        self, docs: DataFrame, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add each full text's probability of good quality, replacing any existing ``score_col``.

        Null and blank texts get the same score as the empty string, and identical texts get identical scores.
        """
        temp_col = temp_column_name()
        doc_stats = docs.withColumn(temp_col, text_statistics(F.col(text_col)))
        return doc_stats.withColumn(score_col, self.probability(temp_col)).drop(
            temp_col
        )

    def describe(self) -> list[str]:
        """Return the rules as readable strings, sorted by descending absolute weight."""
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        return [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]


@dataclass(frozen=True)
class RuleLearner:
    """Fits a ``RuleEnsemble`` on a hash-based sample of at most ``max_examples`` labelled rows.

    A larger lasso ``penalty`` selects fewer rules, and each rule has at most ``depth`` conditions.
    """

    max_examples: int = 50_000
    trees: int = 16
    depth: int = 4
    penalty: float = 0.002
    max_iterations: int = 40
    seed: int = 7

    def fit(
        self,
        labelled: DataFrame,
        statistics_col: str = "statistics",
        label_col: str = "quality",
    ) -> RuleEnsemble:
        """Train on rows with ``text_statistics`` and a label of 0 or 1.

        Rows with any other label or null statistics are ignored, as are other columns. Duplicate rows add to the
        sample weight. With no rows, a single class or no discriminative features, the ensemble has no rules and
        predicts the smoothed fraction of positive examples for every text.
        """
        examples = labelled.select(
            F.col(statistics_col).alias("of"),
            F.col(label_col).cast("double").alias("label"),
        )
        examples = examples.where("label IN (0, 1) AND of IS NOT NULL")
        with workspace(labelled.sparkSession):
            examples, n_examples = save_with_metrics(
                examples.groupBy("of", "label").agg(F.count("*").alias("weight")),
                "count(*)",
            )
            sample = bounded_sample(
                examples, n_examples, self.max_examples, "of", "label"
            )
            sample, n_positive, n_negative = save_with_metrics(
                sample, "sum(weight * label)", "sum(weight * (1 - label))"
            )
            rules = self._candidate_rules(sample) if n_positive and n_negative else []
            if not rules:
                return RuleEnsemble(
                    math.log(((n_positive or 0) + 1) / ((n_negative or 0) + 1)), {}
                )
            lasso = LogisticRegression(
                elasticNetParam=1.0,
                regParam=self.penalty,
                maxIter=self.max_iterations,
                weightCol="weight",
            )
            model = lasso.fit(
                _with_features(
                    sample, [f"double({_rule_to_sql(rule, 'of')})" for rule in rules]
                )
            )
        weights = zip(rules, model.coefficients.toArray().tolist())
        return RuleEnsemble(
            model.intercept, {rule: weight for rule, weight in weights if weight}
        )

    def _candidate_rules(self, sample: DataFrame) -> list[Rule]:
        forest = RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            maxBins=128,
            seed=self.seed,
            weightCol="weight",
        )
        trees = forest.fit(
            _with_features(sample, [f"of.{name}" for name in STATISTICS])
        ).trees
        return sorted(
            {rule for tree in trees for rule in extract_tree_rules(tree.toDebugString)}
        )


def extract_tree_rules(debug_string: str) -> Iterator[Rule]:
    """Parse a Spark tree's ``toDebugString`` and yield the decision path to each node as a rule.

    If a path bounds a feature twice in the same direction, only the later, tighter bound is kept.
    """
    path: dict[int, Condition] = {}
    for indent, feature, comparison, threshold in _BRANCH_PATTERN.findall(debug_string):
        path = {
            depth: condition for depth, condition in path.items() if depth < len(indent)
        }
        path[len(indent)] = Condition(
            STATISTICS[int(feature)], comparison, float(threshold)
        )
        yield tuple(
            sorted(
                {
                    (condition.statistic, condition.comparison): condition
                    for condition in path.values()
                }.values()
            )
        )


def _rule_to_sql(rule: Rule, statistics_col: str) -> str:
    return " AND ".join(
        f"`{statistics_col}`.{name} {comparison} {threshold!r}D"
        for name, comparison, threshold in rule
    )


def _with_features(sample: DataFrame, features: list[str]) -> DataFrame:
    return sample.select(
        "label",
        "weight",
        array_to_vector(F.expr(f"array({', '.join(features)})")).alias("features"),
    )
