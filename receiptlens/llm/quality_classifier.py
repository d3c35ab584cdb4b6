"""Quality classifier made of a few readable rules over text statistics.

Shallow trees are grown on labelled documents, every path from a root becomes
one conjunctive rule (``n_symbols per word > 0.4 and ...``), and a logistic
regression with an L1 penalty keeps the few rules that matter. The fitted rules
compile into one Spark column expression, so scoring adds no Python step to the
counting of the text itself.

Scores lie between 0 and 1; higher means that label 1 is likelier. Null texts
count as empty and get a score like any other text. If the labels hold one class only, or
none at all, every document gets the same score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.llm.quality_statistics import count_text
from receiptlens.llm.text import bounded_sample, read_table, remainder_of_id, stored

#: Labelled documents that the rules are fitted on, at most.
MOST_EXAMPLES = 20_000
TREES, DEPTH, PENALTY = 10, 2, 0.001
HOLD_OUT = 5
KEEP_FROM = 0.3

#: Each statistic is a count by itself or a ratio of two counts.
STATISTICS = (
    ("n_words", None),
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_punctuation", "n_words"),
    ("n_upper", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_words", "n_lines"),
)
CONDITION = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")

#: A rule: (statistic index, whether it must be larger, threshold) conditions that hold together.
Rule = tuple[tuple[int, bool, float], ...]


def statistic(counts: Column, index: int) -> Column:
    count, divisor = STATISTICS[index]
    if divisor is None:
        return counts[count].cast("double")
    return F.when(counts[divisor] > 0, counts[count] / counts[divisor]).otherwise(F.lit(0.0))


def tree_rules(description: str) -> list[Rule]:
    """Every path of the trees that Spark describes as indented text, without repeats."""
    rules: dict[Rule, None] = {}
    path: list[tuple[int, tuple[int, bool, float]]] = []
    for line in description.splitlines():
        if found := CONDITION.match(line):
            depth = len(found[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, (int(found[2]), found[3] == ">", float(found[4]))))
            rules[tuple(sorted({condition for _, condition in path}))] = None
    return list(rules)


def rule_column(counts: Column, rule: Rule) -> Column:
    held = F.lit(True)
    for index, larger, threshold in rule:
        value = statistic(counts, index)
        held = held & (value > threshold if larger else value <= threshold)
    return held.cast("double")


@dataclass(frozen=True)
class RuleModel:
    intercept: float
    weighted_rules: tuple[tuple[float, Rule], ...]

    def score(self, counts: Column) -> Column:
        total = F.lit(self.intercept)
        for weight, rule in self.weighted_rules:
            total = total + weight * rule_column(counts, rule)
        return 1 / (1 + F.exp(-total))


def fit_rules(examples: DataFrame) -> RuleModel:
    """Fit on rows of (counts, label); label is 0.0 or 1.0."""
    classes = {row[0] for row in examples.select("label").distinct().collect()}
    if len(classes) < 2:
        return RuleModel(-3.0 if classes == {0.0} else 3.0, ())
    counts = F.col("counts")
    names = [f"s{i}" for i in range(len(STATISTICS))]
    measured = examples.select("label", *(statistic(counts, i).alias(n) for i, n in enumerate(names)))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, featureSubsetStrategy="onethird")
    trees = forest.fit(VectorAssembler(inputCols=names, outputCol="features").transform(measured))
    rules = tree_rules(trees.toDebugString)
    if not rules:
        return RuleModel(0.0, ())
    names = [f"r{i}" for i in range(len(rules))]
    held = examples.select("label", *(rule_column(counts, rule).alias(n) for rule, n in zip(rules, names)))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=50)
    fitted = lasso.fit(VectorAssembler(inputCols=names, outputCol="features").transform(held))
    weights = fitted.coefficients.toArray()
    return RuleModel(float(fitted.intercept), tuple((float(w), r) for w, r in zip(weights, rules) if w))


def fit_on_labels(docs: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> RuleModel:
    """Fit on at most about ``most`` labelled documents, none of them held out."""
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    known = stored(bounded_sample(known.where(remainder_of_id("doc_id", HOLD_OUT) != 0), "doc_id", most))
    # Bounded by the sample's size, so the texts need no shuffle.
    examples = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    return fit_rules(stored(examples.select(count_text("text").alias("counts"), "label")))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every document."""
    model = fit_on_labels(docs, labels)
    scored = docs.select("doc_id", count_text("text").alias("counts")).select(
        "doc_id",
        (remainder_of_id("doc_id", HOLD_OUT) == 0).alias("held_out"),
        model.score(F.col("counts")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def keep_good_documents(docs: DataFrame, model: RuleModel) -> DataFrame:
    """The documents predicted to be good, with all their columns; texts are not shuffled."""
    counted = docs.select(F.struct("*").alias("doc"), count_text("text").alias("counts"))
    return counted.where(model.score(F.col("counts")) >= KEEP_FROM).select("doc.*")


def run_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
