"""Quality rules whose cut-offs keep the rate of wrongly rejected documents under a stated risk.

Each rule rejects documents in which one ratio lies beyond a cut-off. Labelled
good documents decide the cut-off: for every band of document lengths, the
strictest one is taken whose false rejection rate is proven small by an exact
binomial (Clopper-Pearson) bound. Cut-offs are tried from the most lenient to
the strictest, stopping at the first that is not proven, so only the number of
(band, rule) pairs needs a correction for multiple testing. A band with too few
labels gets no cut-off and rejects nothing beyond the base rules.

Null texts count as empty and fail the base rules. Rows are judged one by one:
repeated ids are judged on their own texts, and null ids are judged too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.llm.quality_statistics import count_text
from receiptlens.llm.text import read_table, stored

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: Lowest word count of each band of document lengths.
BANDS = (0, 100, 300, 1000)
#: Share of good documents of a band that all rules together may reject, and the chance of exceeding it.
RISK, ERROR = 0.02, 0.05
#: (count, divisor, cut-offs from lenient to strict); a document is rejected if count / divisor is larger.
RULES = (
    ("n_symbols", "n_words", (2.0, 1.0, 0.5, 0.25, 0.1, 0.05)),
    ("n_dup_lines", "n_lines", (0.9, 0.7, 0.5, 0.4, 0.3, 0.2)),
    ("n_repeat_words", "n_words", (0.18, 0.15, 0.12, 0.1)),
    ("word_chars", "n_words", (30.0, 20.0, 15.0, 12.0, 10.0)),
    ("n_upper", "word_chars", (0.9, 0.7, 0.5, 0.4, 0.3)),
)


def false_rejection_bound(rejected: int, total: int, error: float) -> float:
    """Upper Clopper-Pearson bound of a rate after ``rejected`` of ``total`` trials."""
    if rejected >= total:
        return 1.0
    terms = [math.lgamma(total + 1) - math.lgamma(i + 1) - math.lgamma(total - i + 1) for i in range(rejected + 1)]

    def at_most(rate: float) -> float:
        return sum(math.exp(t + i * math.log(rate) + (total - i) * math.log1p(-rate)) for i, t in enumerate(terms))

    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if at_most(middle) > error else (low, middle)
    return high


def base_failed(counts: Column) -> Column:
    words, repeated = counts["n_words"], counts["n_repeat_words"]
    return (words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * words)


def length_band(counts: Column) -> Column:
    return sum(((counts["n_words"] >= least).cast("int") for least in BANDS[1:]), F.lit(0))


def exceeds(counts: Column, rule: tuple, cutoff: float) -> Column:
    count, divisor, _ = rule
    return counts[count] > cutoff * counts[divisor]


def certified_cutoffs(
    counted: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR
) -> dict[tuple[int, int], float]:
    """The strictest proven cut-off per (band, rule index).

    ``counted`` has doc_id and counts; ``labels`` has doc_id and quality. Only
    one row of sums per band reaches the driver.
    """
    good = labels.where(F.col("quality") == 1).select("doc_id").distinct()
    rows = counted.join(good, "doc_id", "left_semi").where(~base_failed(F.col("counts")))
    sums = [
        F.sum(exceeds(F.col("counts"), rule, cutoff).cast("long")).alias(f"r{i}_{j}")
        for i, rule in enumerate(RULES)
        for j, cutoff in enumerate(rule[2])
    ]
    bands = rows.groupBy(length_band(F.col("counts")).alias("band")).agg(F.count("*").alias("total"), *sums).collect()
    share = error / (len(BANDS) * len(RULES))
    found = {}
    for band in bands:
        for i, rule in enumerate(RULES):
            for j, cutoff in enumerate(rule[2]):
                rejected, total, allowed = band[f"r{i}_{j}"], band["total"], risk / len(RULES)
                if rejected > allowed * total or false_rejection_bound(rejected, total, share) > allowed:
                    break
                found[band["band"], i] = cutoff
    return found


def passes(counts: Column, cutoffs: dict[tuple[int, int], float]) -> Column:
    """True for documents that neither the base rules nor a proven cut-off rejects."""
    rejected = base_failed(counts)
    for (band, i), cutoff in sorted(cutoffs.items()):
        rejected = rejected | ((length_band(counts) == band) & exceeds(counts, RULES[i], cutoff))
    return ~rejected


def count_documents(docs: DataFrame) -> DataFrame:
    """doc_id and counts of every document, stored so that every text is read only once."""
    return stored(docs.select("doc_id", count_text("text").alias("counts")))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, the counts, base_failed and kept for every document."""
    counted = count_documents(docs)
    counts = F.col("counts")
    return counted.select(
        "doc_id",
        "counts",
        base_failed(counts).alias("base_failed"),
        passes(counts, certified_cutoffs(counted, labels)).alias("kept"),
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns; texts are not shuffled."""
    cutoffs = certified_cutoffs(count_documents(docs), labels)
    counted = docs.select(F.struct("*").alias("doc"), count_text("text").alias("counts"))
    return counted.where(passes(F.col("counts"), cutoffs)).select("doc.*")


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    judged = judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    shown = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(F.col("counts")[name].alias(name) for name in shown), "base_failed", "kept")
