"""What receipt lines say about products: one meaning per barcode, and brand codes for lines without one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.functions.columns import strip_ws
from receiptlens.operators.joins import stored_lookup
from receiptlens.operators.model import ReceiptModel
from receiptlens.plans.attribution import normalize_description
from receiptlens.plans.prediction import is_test_id
from receiptlens.sources import sinks

#: A word's codes with less than this share of its lines say nothing, so a word votes for at most a hundred.
LEAST_SHARE = 0.01


def usable_brand_code(code: str = "brandCode") -> Column:
    """The code in upper case without surrounding white space; null if missing, ``None`` or blank."""
    text = strip_ws(code)
    return F.when((F.col(code) != "None") & (text != ""), F.upper(text))


def most_common(rows: DataFrame, key: str, value: str, lines: str = "lines") -> DataFrame:
    """(key, value, votes, total): each key's value on most lines, ties to the smallest value; nulls don't vote.

    Lines are added up per key and value first, so a key that holds many lines is spread over tasks.
    """
    votes = rows.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.sum(lines).alias("votes"))
    best = F.min(F.struct((-F.col("votes")).alias("order"), value)).alias("best")
    found = votes.groupBy(key).agg(best, F.sum("votes").alias("total"))
    return found.select(key, F.col(f"best.{value}").alias(value), (-F.col("best.order")).alias("votes"), "total")


def product_master(items: DataFrame, brands: DataFrame) -> DataFrame:
    """One row per barcode on receipts: its lines, most common brand code and description, and catalog names."""
    lines = items.where("barcode is not null").groupBy("barcode", "brandCode", "description").agg(F.count(F.lit(1)).alias("lines"))
    lines = lines.withColumns({"brand_code": usable_brand_code(), "text": normalize_description("description")}).checkpoint()
    codes = most_common(lines, "barcode", "brand_code").select(
        "barcode", "brand_code", (F.col("votes") / F.col("total")).alias("brand_share")
    )
    texts = most_common(lines, "barcode", "text").select("barcode", F.col("text").alias("description"))
    names = brands.where("barcode is not null").groupBy("barcode").agg(F.count_distinct("name").alias("catalog_names"))
    products = lines.groupBy("barcode").agg(F.sum("lines").alias("lines"))
    products = products.join(codes, "barcode", "left").join(texts, "barcode", "left").join(names, "barcode", "left")
    return products.select(
        "barcode", "lines", "brand_code", "brand_share", "description", F.coalesce("catalog_names", F.lit(0)).alias("catalog_names")
    )


# Brand codes from descriptions ---------------------------------------------------


def description_terms(descriptions: DataFrame) -> DataFrame:
    """(description, term) for every word, pair of neighbouring words and whole text of the descriptions."""
    words = F.split("text", " ")
    pairs = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda i: F.concat_ws(" ", F.slice("words", i, 2)))
    pairs = F.when(F.size("words") > 1, pairs).otherwise(F.array().cast("array<string>"))
    rows = descriptions.select("description", normalize_description("description").alias("text")).withColumn("words", words)
    # The whole text starts with a mark, which tells it from a word or a pair.
    terms = F.array_distinct(F.concat("words", pairs, F.array(F.concat(F.lit("= "), "text"))))
    return rows.select("description", F.explode(terms).alias("term"))


def learn_brand_terms(examples: DataFrame) -> DataFrame:
    """The model: (term, brand_code, vote) from examples of (description, brand_code).

    A term votes for the codes it was seen with. A vote is the squared share of the term's lines, so
    terms that name one brand outweigh any number of common ones. A null term votes when no other does.
    """
    lines = stored_lookup(examples.groupBy("description", "brand_code").agg(F.count(F.lit(1)).alias("lines")))
    terms = description_terms(lines.select("description").distinct())
    seen = terms.join(lines, "description").groupBy("term", "brand_code").agg(F.sum("lines").alias("lines"))
    seen = stored_lookup(seen)
    totals = seen.groupBy("term").agg(F.sum("lines").alias("total"))
    share = F.col("lines") / F.col("total")
    votes = seen.join(totals, "term").where(share >= LEAST_SHARE).select("term", "brand_code", (share * share).alias("vote"))
    overall = lines.groupBy("brand_code").agg(F.sum("lines").alias("lines")).orderBy(F.desc("lines"), "brand_code").limit(1)
    return votes.unionByName(overall.select(F.lit(None).cast("string").alias("term"), "brand_code", F.lit(0.0).alias("vote")))


def predict_brand_codes(descriptions: DataFrame, model: DataFrame) -> DataFrame:
    """(description, predicted_code) for every distinct description, from its text alone."""
    distinct = descriptions.select("description").distinct()
    votes = description_terms(distinct).join(model, "term").groupBy("description", "brand_code").agg(F.sum("vote").alias("votes"))
    # Rounded, so that the order in which votes are added can't decide a tie.
    best = F.min(F.struct((-F.round("votes", 6)).alias("order"), "brand_code")).getField("brand_code")
    found = votes.groupBy("description").agg(best.alias("predicted_code"))
    usual = model.where("term is null").select(F.col("brand_code").alias("usual"))
    predicted = distinct.join(found, "description", "left").join(F.broadcast(usual), how="left")
    return predicted.select("description", F.coalesce("predicted_code", "usual").alias("predicted_code"))


def fill_missing_brand_codes(items: DataFrame, root: str) -> DataFrame:
    """Learn brand codes from descriptions, fill them in, and return the predictions for held-out lines.

    Published under ``root``: the ``model``, and ``receiptItems`` with a column ``inferredBrandCode`` that is
    set on lines that have a description but no usable code. Lines of held-out receipts are never learned from.
    """
    spark, run_id = items.sparkSession, sinks.new_run_id()
    lines = items.withColumn("brand_code", usable_brand_code()).checkpoint()
    examples = lines.where("description is not null and brand_code is not null")
    sinks.publish(learn_brand_terms(examples.where(~is_test_id("receiptId"))), f"{root}/model", run_id)
    model = sinks.read_current(spark, f"{root}/model")
    # Stored, so that a description on very many lines can be split in the joins below.
    predicted = stored_lookup(predict_brand_codes(lines.where("description is not null"), model))
    inferred = F.when(F.col("brand_code").isNull(), F.col("predicted_code")).alias("inferredBrandCode")
    filled = lines.join(predicted, "description", "left").select(*items.columns, inferred)
    sinks.publish(filled, f"{root}/receiptItems", run_id)
    held_out = examples.where(is_test_id("receiptId")).join(predicted, "description")
    return held_out.select("receiptId", "description", "brand_code", "predicted_code")


# Entry points over a folder holding user_docs, brand_docs and receipt_docs.


def run_build_product_master(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = ReceiptModel.from_dir(spark, feed_dir)
    root = f"{sinks.output_root(spark, 'products')}/{sinks.feed_scope(feed_dir)}"
    sinks.publish(product_master(m.items, m.brands), root, sinks.new_run_id())
    return sinks.read_current(spark, root)


def run_fill_missing_brand_codes(spark: SparkSession, feed_dir: str) -> DataFrame:
    root = f"{sinks.output_root(spark, 'brand_codes')}/{sinks.feed_scope(feed_dir)}"
    return fill_missing_brand_codes(ReceiptModel.from_dir(spark, feed_dir).items, root)
