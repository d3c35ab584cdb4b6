"""Predicting which users scan again soon, from what was known on a given day.

Only documents that had arrived by that day count: a receipt scanned before it but
changed later was not known in its present form. The model learns from
earlier days, whose outcome was known by then, so nothing after the day enters it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.operators.joins import stored_lookup
from receiptlens.operators.model import ReceiptModel
from receiptlens.sources import sinks

CUTOFF, HORIZON_DAYS = dt.datetime(2021, 1, 1), 30
#: Earlier days to learn from, each a horizon before the next.
EARLIER_DAYS = 3
RECENT_DAYS = (7, 30, 90)


def at(moment: dt.datetime) -> Column:
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def known_on(receipts: DataFrame, day: dt.datetime) -> DataFrame:
    """Receipts that were scanned and last changed before the day."""
    return receipts.where((F.col("dateScanned") < at(day)) & (F.col("modifyDate") < at(day)))


def user_facts(receipts: DataFrame, users: DataFrame, day: dt.datetime) -> DataFrame:
    """One row per user with a receipt known on the day: habits so far and the sign-up profile."""
    ago = F.timestamp_diff("HOUR", F.col("dateScanned"), at(day)) / 24.0
    recent = [F.log1p(F.sum((ago <= days).cast("long"))).alias(f"scans_{days}d") for days in RECENT_DAYS]
    habits = known_on(receipts, day).where("userId is not null").groupBy("userId").agg(
        F.log1p(F.count(F.lit(1))).alias("scans"),
        F.log1p(F.min(ago)).alias("days_since_last"),
        F.log1p(F.max(ago)).alias("days_since_first"),
        F.log1p(F.greatest(F.coalesce(F.avg("totalSpent").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("average_total"),
        F.avg((F.col("rewardsReceiptStatus") == "FINISHED").cast("double")).alias("finished_share"),
        *recent,
    )
    sources = [F.max((F.col("signUpSource") == name).cast("double")).alias(f"from_{name}") for name in ("Email", "Google", "Apple")]
    profiles = users.where(F.col("createdDate") < at(day)).groupBy(F.col("id").alias("userId")).agg(
        F.log1p(F.max(F.timestamp_diff("DAY", F.col("createdDate"), at(day)))).alias("account_age"), *sources
    )
    # Users who scan more often than usual for how long they are with us.
    rate = F.col("scans") - F.col("days_since_first")
    facts = habits.withColumn("scan_rate", rate).join(profiles, "userId", "left")
    return facts.na.fill(0.0)


def returned(receipts: DataFrame, day: dt.datetime, horizon: int = HORIZON_DAYS) -> DataFrame:
    """(userId, label 1) of users who scan from the day on, within the horizon."""
    scans = receipts.where((F.col("dateScanned") >= at(day)) & (F.col("dateScanned") < at(day + dt.timedelta(days=horizon))))
    return scans.where("userId is not null").select("userId").distinct().withColumn("label", F.lit(1))


def past_examples(receipts: DataFrame, users: DataFrame, cutoff: dt.datetime, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Facts on earlier days with their outcome, all as known on the cutoff day."""
    known, parts = known_on(receipts, cutoff), []
    for step in range(1, EARLIER_DAYS + 1):
        day = cutoff - dt.timedelta(days=step * horizon)
        facts = user_facts(known, users, day)
        parts.append(facts.join(returned(known, day, horizon), "userId", "left").na.fill(0, ["label"]))
    return reduce(DataFrame.unionByName, parts)


def fit_return_model(examples: DataFrame, model_dir: str | None = None) -> PipelineModel:
    """A logistic model of the label; saved under ``model_dir`` if given."""
    columns = [name for name in examples.columns if name not in ("userId", "label")]
    stages = [
        VectorAssembler(inputCols=columns, outputCol="facts"),
        StandardScaler(inputCol="facts", outputCol="scaled", withMean=True),
        LogisticRegression(featuresCol="scaled", labelCol="label", regParam=0.01, maxIter=100),
    ]
    model = Pipeline(stages=stages).fit(examples)
    if model_dir:
        model.write().overwrite().save(model_dir)
    return model


def user_return_model(
    receipts: DataFrame, users: DataFrame, cutoff: dt.datetime = CUTOFF, horizon: int = HORIZON_DAYS, model_dir: str | None = None
) -> DataFrame:
    """(userId, label, p_return) of every user who scanned before the cutoff.

    Users of whom nothing was known by then yet get the average probability of the examples.
    """
    examples = past_examples(receipts, users, cutoff, horizon).checkpoint()
    outcomes = examples.agg(F.avg("label").alias("usual"), F.count_distinct("label").alias("labels")).first()
    everyone = receipts.where((F.col("dateScanned") < at(cutoff)) & F.col("userId").isNotNull()).select("userId").distinct()
    labelled = everyone.join(returned(receipts, cutoff, horizon), "userId", "left").na.fill(0, ["label"])
    facts = user_facts(receipts, users, cutoff)
    if outcomes.labels == 2:
        scored = fit_return_model(examples, model_dir).transform(facts)
        scored = scored.select("userId", vector_to_array("probability")[1].alias("p_return"))
    else:
        scored = facts.select("userId", F.lit(None).cast("double").alias("p_return"))
    result = labelled.join(stored_lookup(scored), "userId", "left")
    return result.select("userId", F.col("label").cast("int"), F.coalesce("p_return", F.lit(outcomes.usual or 0.0)).alias("p_return"))


def run_user_return_model(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = ReceiptModel.from_dir(spark, feed_dir)
    model_dir = f"{sinks.output_root(spark, 'user_return_model')}/{sinks.feed_scope(feed_dir)}/{sinks.new_run_id()}"
    return user_return_model(m.receipts, m.users, model_dir=model_dir)
