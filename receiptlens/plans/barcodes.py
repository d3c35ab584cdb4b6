"""Misread barcodes on receipt lines, repaired where the catalog leaves only one reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptlens.operators.joins import stored_lookup
from receiptlens.sources import sinks


def places(text: str, last: int = 0) -> Column:
    """The places 1 to length - last of a text's characters; none if it is too short."""
    end = F.length(text) - last
    return F.when(end > 0, F.sequence(F.lit(1), end)).otherwise(F.array().cast("array<int>"))


def piece(text: str, start: Column, length: Column | None = None) -> Column:
    return F.substring(F.col(text), start, F.length(text) if length is None else length)


def one_error_pairs(read: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (barcode, candidate) of a barcode as read and one in the catalog that a single error turns into it.

    An error changes, adds or leaves out one character or swaps two neighbours. Both sides list short forms
    that agree exactly if one such error lies between them, so one equality join finds all pairs and no text is
    compared with the whole catalog. ``read`` and ``catalog`` have a column ``barcode`` and no barcode in common.
    """

    def form(kind: str | Column, text: str | Column) -> Column:
        kind = F.lit(kind) if isinstance(kind, str) else kind.cast("string")
        return F.struct(kind.alias("kind"), (F.col(text) if isinstance(text, str) else text).alias("form"))

    def without(i: Column) -> Column:
        return F.concat(piece("barcode", F.lit(1), i - 1), piece("barcode", i + 1))

    def swapped(i: Column) -> Column:
        return F.concat(
            piece("barcode", F.lit(1), i - 1), piece("barcode", i + 1, F.lit(1)), piece("barcode", i, F.lit(1)), piece("barcode", i + 2)
        )

    # The place of the character left out is part of the form, so both texts differ in that place alone.
    changed = F.transform(places("barcode"), lambda i: form(i, without(i)))
    added = F.transform(places("barcode"), lambda i: form("whole", without(i)))
    turned = F.transform(places("barcode", 1), lambda i: form("whole", swapped(i)))
    read_forms = F.concat(changed, added, turned, F.array(form("short", "barcode")))
    left_out = F.transform(places("barcode"), lambda i: form("short", without(i)))
    catalog_forms = F.concat(changed, left_out, F.array(form("whole", "barcode")))
    found = read.select("barcode", F.inline(read_forms)).join(
        catalog.select(F.col("barcode").alias("candidate"), F.inline(catalog_forms)), ["kind", "form"]
    )
    return found.select("barcode", "candidate").distinct()


def repair_item_barcodes(items: DataFrame, brands: DataFrame, root: str) -> DataFrame:
    """(barcode, item_rows, candidates, repaired_barcode) of every barcode on lines that the catalog lacks.

    A barcode is repaired if exactly one catalog barcode is a single error away. All lines are published under
    ``root`` with the barcode as read and ``repairedBarcode``, which is set on repaired lines only.
    """
    spark, run_id = items.sparkSession, sinks.new_run_id()
    catalog = brands.where("barcode is not null").select("barcode").distinct()
    rows = items.where("barcode is not null").groupBy("barcode").agg(F.count(F.lit(1)).alias("item_rows"))
    unmatched = rows.join(catalog, "barcode", "left_anti").checkpoint()
    pairs = one_error_pairs(unmatched.select("barcode"), catalog).groupBy("barcode").agg(
        F.count(F.lit(1)).alias("candidates"), F.min("candidate").alias("candidate")
    )
    findings = unmatched.join(pairs, "barcode", "left").select(
        "barcode", "item_rows", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("candidate")).alias("repaired_barcode"),
    )
    findings = stored_lookup(findings)
    repairs = findings.where("repaired_barcode is not null").select("barcode", F.col("repaired_barcode").alias("repairedBarcode"))
    sinks.publish(items.join(repairs, "barcode", "left").select(*items.columns, "repairedBarcode"), f"{root}/receiptItems", run_id)
    return findings
