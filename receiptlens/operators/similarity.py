"""Exact set-similarity self-join with prefix filtering.

For a Jaccard threshold t, two token sets x and y with J(x, y) >= t must
share a token among the first |x| - ceil(t|x|) + 1 tokens of x and the first
|y| - ceil(t|y|) + 1 tokens of y, when every set lists its tokens in one
global order. Ordering tokens rarest first makes these prefixes consist of
rare tokens, so the candidate groups formed on a prefix token are small and a
frequent token never gathers a large group. Candidates also pass the size
filter t|x| <= |y| <= |x|/t before the exact Jaccard index is computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = 1e-9


def char_trigrams(text: Column) -> Column:
    """Distinct 3-character substrings; a text shorter than 3 is its own only trigram."""
    n = F.length(text)
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))), lambda i: F.substring(text, i, 3))
    return F.array_distinct(F.when(n < 3, F.array(text)).otherwise(grams))


def jaccard_self_join(sets: DataFrame, key: str, tokens: str, threshold: float) -> DataFrame:
    """All pairs (key_a < key_b) of rows whose token sets have Jaccard index >= threshold.

    ``sets``: one row per distinct key with an array of distinct tokens.
    Returns (key_a, key_b, similarity) with the exact index; no qualifying
    pair is missed.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    base = sets.select(F.col(key).alias("k"), F.col(tokens).alias("toks")).withColumn("n", F.size("toks"))
    freq = (
        base.select("k", F.explode("toks").alias("tok"))
        .groupBy("tok")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    keyed = base.select("k", "n", F.explode("toks").alias("tok")).join(freq, "tok")
    ordered = keyed.groupBy("k", "n").agg(
        F.array_sort(F.collect_list(F.struct("df", "tok"))).alias("ranked")
    )
    prefix_len = F.col("n") - F.ceil(F.col("n") * F.lit(threshold) - F.lit(EPS)) + 1
    prefixes = ordered.select(
        "k", "n", F.explode(F.slice("ranked", 1, prefix_len)).alias("p")
    ).select("k", "n", F.col("p.tok").alias("tok"))
    a = prefixes.select(F.col("k").alias("key_a"), F.col("n").alias("n_a"), "tok")
    b = prefixes.select(F.col("k").alias("key_b"), F.col("n").alias("n_b"), "tok")
    candidates = (
        a.join(b, "tok")
        .where(F.col("key_a") < F.col("key_b"))
        .where(F.col("n_b") >= F.col("n_a") * F.lit(threshold) - F.lit(EPS))
        .where(F.col("n_a") >= F.col("n_b") * F.lit(threshold) - F.lit(EPS))
        .select("key_a", "key_b")
        .distinct()
    )
    left = base.select(F.col("k").alias("key_a"), F.col("toks").alias("ta"))
    right = base.select(F.col("k").alias("key_b"), F.col("toks").alias("tb"))
    scored = (
        candidates.join(left, "key_a")
        .join(right, "key_b")
        .withColumn("inter", F.size(F.array_intersect("ta", "tb")))
        .withColumn("union", F.size("ta") + F.size("tb") - F.col("inter"))
    )
    return scored.where(F.col("inter") >= F.col("union") * F.lit(threshold) - F.lit(EPS)).select(
        "key_a", "key_b", (F.col("inter") / F.col("union")).alias("similarity")
    )
