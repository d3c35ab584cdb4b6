"""Time-series, cohort and per-user analytics over the receipts model.

Questions about "receipts" as business objects use the current version of
each receipt (``latest_receipt_versions``); questions about model rows use
the model as it is. Spend is summed as exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receiptlens.functions.columns import minutes_between, month_start, parse_decimal, safe_ratio
from receiptlens.operators.joins import broadcast_if_bounded
from receiptlens.operators.model import ReceiptModel
from receiptlens.operators.ranking import cumulative_counts, quantile_position, value_at_position
from receiptlens.operators.sessions import sessions, sliding_window_peaks
from receiptlens.operators.versions import latest_receipt_versions, latest_user_versions, merge_versions
from receiptlens.plans.business import branded_lines, monthly_brand_receipt_counts, rank_within
from receiptlens.sources import sinks

RFM_AS_OF = "2021-03-02 00:00:00"
CHURN_QUIET_MONTHS = 3

LATEST_RECEIPT_COLUMNS = (
    "id", "userId", "rewardsReceiptStatus", "totalSpent",
    "dateScanned", "finishedDate", "modifyDate", "purchaseDate",
)
LATEST_USER_COLUMNS = (
    "id", "createdDate", "lastLogin", "active", "role", "signUpSource", "state",
)


def current_receipts(receipts: DataFrame) -> DataFrame:
    return latest_receipt_versions(receipts)


def brand_rank_history(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Every code's rank in every scan month beside its rank the calendar month before."""
    counts = monthly_brand_receipt_counts(receipts, items)
    ranked = counts.withColumn("rank", rank_within("month", "receipt_count"))
    prior = ranked.select(
        F.add_months("month", 1).alias("month"),
        "brand_code",
        F.col("receipt_count").alias("previous_receipt_count"),
        F.col("rank").alias("previous_rank"),
    )
    return ranked.join(prior, ["month", "brand_code"], "left").select(
        "month", "brand_code", "receipt_count", "rank", "previous_receipt_count", "previous_rank"
    )


def monthly_spend_by_status(receipts: DataFrame) -> DataFrame:
    total = F.sum("totalSpent")
    return (
        receipts.where(F.col("dateScanned").isNotNull())
        .groupBy(
            month_start("dateScanned").alias("month"),
            F.col("rewardsReceiptStatus").alias("rewards_receipt_status"),
        )
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            total.cast("decimal(38,2)").alias("total_spent"),
            safe_ratio(total, F.count("totalSpent")).alias("average_spent"),
        )
    )


def user_lifetime_stats(receipts: DataFrame, users: DataFrame) -> DataFrame:
    """Per userId: receipts, finished receipts, spend and first and last scan.

    Aggregated per user before the users lookup, so the lookup joins one row
    per user and the hot user costs one partial row per partition.
    """
    cur = current_receipts(receipts).where(F.col("userId").isNotNull())
    stats = cur.groupBy("userId").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_if(F.col("rewardsReceiptStatus") == "FINISHED").alias("finished_receipts"),
        F.sum("totalSpent").cast("decimal(38,2)").alias("total_spent"),
        F.min("dateScanned").alias("first_scan"),
        F.max("dateScanned").alias("last_scan"),
    )
    known = users.select(F.col("id").alias("userId")).distinct().withColumn("known_user", F.lit(True))
    return stats.join(known, "userId", "left").select(
        "userId", "receipts", "finished_receipts", "total_spent", "first_scan", "last_scan",
        F.coalesce("known_user", F.lit(False)).alias("known_user"),
    )


def cohort_monthly_activity(users: DataFrame, receipts: DataFrame) -> DataFrame:
    """Users of each sign-up month active in each scan month, with cohort sizes."""
    cohorts = (
        users.where(F.col("createdDate").isNotNull())
        .groupBy("id")
        .agg(month_start(F.min("createdDate")).alias("cohort_month"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        current_receipts(receipts)
        .where(F.col("dateScanned").isNotNull() & F.col("userId").isNotNull())
        .select(F.col("userId").alias("id"), month_start("dateScanned").alias("activity_month"))
        .distinct()
    )
    joined = active.join(cohorts, "id")
    per_cell = joined.groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("active_users")
    )
    return per_cell.join(sizes, "cohort_month").select(
        "cohort_month",
        "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
        "active_users",
        "cohort_size",
    )


def new_vs_returning_users_monthly(receipts: DataFrame) -> DataFrame:
    user_months = (
        current_receipts(receipts)
        .where(F.col("userId").isNotNull() & F.col("dateScanned").isNotNull())
        .select("userId", month_start("dateScanned").alias("month"))
        .distinct()
    )
    first = user_months.groupBy("userId").agg(F.min("month").alias("first_month"))
    flagged = user_months.join(first, "userId")
    return flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("month") == F.col("first_month")).alias("new_users"),
        F.count_if(F.col("month") != F.col("first_month")).alias("returning_users"),
    )


def brand_share_shift(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Each brand code's share of its scan month's branded receipts beside its
    share the calendar month before, to spot codes gaining or losing ground.

    A branded receipt has at least one branded line; one receipt may carry
    several codes, so the shares of a month can add up to more than 1. A code
    seen only in the month before appears with ``receipt_count`` 0, so a code
    that vanishes shows as a loss. ``previous_*`` and ``share_change`` are null
    when the month before has no branded receipts.

    Counts and month totals are distinct counts, so exact duplicate rows cannot
    change the answer, and a hot code is spread over tasks by the receipt id in
    the distinct step. The month before reuses the counts' shuffle output; the
    joins after the counts run on aggregates of one row per (month, code) or
    per month.
    """
    counts = monthly_brand_receipt_counts(receipts, items)
    totals = (
        branded_lines(receipts, items)
        .groupBy(month_start("dateScanned").alias("month"))
        .agg(F.count_distinct("receiptId").alias("branded_receipts"))
    )
    previous = counts.select(
        F.add_months("month", 1).alias("month"),
        "brand_code",
        F.col("receipt_count").alias("__previous_count"),
    )
    previous_totals = totals.select(
        F.add_months("month", 1).alias("month"),
        F.col("branded_receipts").alias("previous_branded_receipts"),
    )
    cells = (
        counts.join(previous, ["month", "brand_code"], "full")
        .join(totals, "month")
        .join(previous_totals, "month", "left")
    )
    has_previous = F.col("previous_branded_receipts").isNotNull()
    count = F.coalesce("receipt_count", F.lit(0).cast("long"))
    previous_count = F.when(has_previous, F.coalesce("__previous_count", F.lit(0).cast("long")))
    share = safe_ratio(count, F.col("branded_receipts"))
    previous_share = safe_ratio(previous_count, F.col("previous_branded_receipts"))
    return cells.select(
        "month",
        "brand_code",
        count.alias("receipt_count"),
        "branded_receipts",
        share.alias("share"),
        previous_count.alias("previous_receipt_count"),
        "previous_branded_receipts",
        previous_share.alias("previous_share"),
        (share - previous_share).alias("share_change"),
    )


def user_churn_monthly(
    receipts: DataFrame, users: DataFrame, quiet_months: int = CHURN_QUIET_MONTHS
) -> DataFrame:
    """Per scan month and sign-up source: users who scanned that month, and how
    many of them scan nothing in the following ``quiet_months`` calendar months.

    Activity comes from the current version of each receipt; the sign-up source
    from the current version of each user (null for users without a user
    document). Only months whose whole follow-up lies within the data, up to
    the last scan month, are reported, since later months cannot yet show churn.

    A user's activity is first reduced to distinct (user, month) pairs, so even
    the heaviest user contributes one row per active month. The next active
    month comes from a window over those pairs, partitioned by user like the
    join before it, so it adds no shuffle. The cut-off month is a one-row
    aggregate joined to the per-(month, source) result, not to the rows.
    """
    user_months = (
        current_receipts(receipts)
        .where(F.col("userId").isNotNull() & F.col("dateScanned").isNotNull())
        .select("userId", month_start("dateScanned").alias("month"))
        .distinct()
    )
    sources = latest_user_versions(users).select(
        F.col("id").alias("userId"), F.col("signUpSource").alias("sign_up_source")
    )
    next_month = F.lead("month").over(Window.partitionBy("userId").orderBy("month"))
    churned = F.col("next_month").isNull() | (
        F.col("next_month") > F.add_months("month", quiet_months)
    )
    per_cell = (
        user_months.join(sources, "userId", "left")
        .withColumn("next_month", next_month)
        .groupBy("month", "sign_up_source")
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.count_if(churned).alias("churned_users"),
        )
    )
    last = user_months.agg(F.max("month").alias("__last_month"))
    observed = per_cell.join(
        F.broadcast(last), F.add_months("month", quiet_months) <= F.col("__last_month")
    )
    return observed.select(
        "month",
        "sign_up_source",
        "active_users",
        "churned_users",
        safe_ratio(F.col("churned_users"), F.col("active_users")).alias("churn_rate"),
    )


def receipt_resubmissions(receipts: DataFrame) -> DataFrame:
    """Receipt versions whose status or total differs from the version before,
    with the minutes between the two, to audit how reviews change receipts.

    A version is a distinct (id, modifyDate, status, total); versions without a
    modifyDate cannot be placed in time and are left out. Versions are ordered
    by modifyDate, then status and total ascending with nulls first, so two
    versions stamped at the same moment that disagree are reported with 0
    minutes between them. Nulls compare as values: a total that turns null is
    a change.

    The distinct step drops re-delivered copies map-side before the shuffle,
    so the per-receipt window holds only genuinely different versions.
    """
    versions = (
        receipts.where(F.col("modifyDate").isNotNull())
        .select(
            F.col("id").alias("receipt_id"),
            F.col("modifyDate").alias("modify_date"),
            F.col("rewardsReceiptStatus").alias("status"),
            F.col("totalSpent").alias("total"),
        )
        .distinct()
    )
    w = Window.partitionBy("receipt_id").orderBy(
        F.asc("modify_date"), F.asc_nulls_first("status"), F.asc_nulls_first("total")
    )
    paired = versions.select(
        "*",
        F.lag("modify_date").over(w).alias("previous_modify_date"),
        F.lag("status").over(w).alias("previous_status"),
        F.lag("total").over(w).alias("previous_total"),
        F.row_number().over(w).alias("__n"),
    )
    status_changed = ~F.col("status").eqNullSafe(F.col("previous_status"))
    total_changed = ~F.col("total").eqNullSafe(F.col("previous_total"))
    return paired.where((F.col("__n") > 1) & (status_changed | total_changed)).select(
        "receipt_id",
        "previous_modify_date",
        "modify_date",
        minutes_between("previous_modify_date", "modify_date").alias("minutes_between_versions"),
        "previous_status",
        "status",
        "previous_total",
        "total",
        status_changed.alias("status_changed"),
        total_changed.alias("total_changed"),
    )


def first_scan_delay_by_source(users: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per sign-up month and source: users, how many have scanned, and the
    average days from sign-up to their first scan, to measure onboarding.

    Users are current user versions with a createdDate; the first scan is the
    earliest dateScanned over the current version of each receipt. A scan
    stamped before sign-up gives a negative delay and is kept, so the audit
    checks can find it. The first scan is a per-user minimum, combined
    map-side, so the heaviest user adds one row to the join.
    """
    signed_up = (
        latest_user_versions(users)
        .where(F.col("createdDate").isNotNull())
        .select(F.col("id").alias("userId"), "createdDate", F.col("signUpSource").alias("sign_up_source"))
    )
    first_scans = (
        current_receipts(receipts)
        .where(F.col("userId").isNotNull() & F.col("dateScanned").isNotNull())
        .groupBy("userId")
        .agg(F.min("dateScanned").alias("first_scan"))
    )
    days = minutes_between("createdDate", "first_scan") / F.lit(1440.0)
    return (
        signed_up.join(first_scans, "userId", "left")
        .groupBy(month_start("createdDate").alias("signup_month"), "sign_up_source")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count("first_scan").alias("scanning_users"),
            F.avg(days).alias("avg_days_to_first_scan"),
        )
    )


def daily_scan_counts(receipts: DataFrame) -> DataFrame:
    return (
        current_receipts(receipts)
        .where(F.col("dateScanned").isNotNull())
        .groupBy(F.col("dateScanned").cast("date").alias("scan_date"))
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.count_distinct("userId").alias("users"),
            F.sum("totalSpent").cast("decimal(38,2)").alias("total_spent"),
        )
    )


def _finished_lines_with_brands(receipts: DataFrame, items: DataFrame, brands: DataFrame, cols) -> DataFrame:
    heads = receipts.where(F.col("rewardsReceiptStatus") == "FINISHED").select(
        F.col("id").alias("receiptId"), "dateScanned"
    )
    lines = items.where(F.col("barcode").isNotNull()).select(
        "receiptId", "barcode", parse_decimal("finalPrice").alias("price"), "quantityPurchased"
    )
    catalog = broadcast_if_bounded(brands.select("barcode", *cols))
    return heads.join(lines, "receiptId").join(catalog, "barcode")


def cpg_spend_share(receipts: DataFrame, items: DataFrame, brands: DataFrame) -> DataFrame:
    """Spend credited to each consumer-goods company and its share of all credited spend.

    The share's denominator is a window over the grouped result, which has one
    row per company reference (a bounded set).
    """
    heads = receipts.where(F.col("rewardsReceiptStatus") == "FINISHED").select(
        F.col("id").alias("receiptId")
    )
    per_barcode = (
        items.where(F.col("barcode").isNotNull())
        .select("receiptId", "barcode", parse_decimal("finalPrice").alias("price"))
        .join(heads, "receiptId")
        .groupBy("barcode")
        .agg(F.sum("price").alias("spend"), F.count(F.lit(1)).alias("lines"))
    )
    catalog = broadcast_if_bounded(brands.select("barcode", "cpgId", "cpgRef"))
    per_cpg = per_barcode.join(catalog, "barcode").groupBy("cpgId", "cpgRef").agg(
        F.sum("spend").alias("spend"), F.sum("lines").cast("bigint").alias("lines")
    )
    everything = F.sum("spend").over(Window.partitionBy())
    return per_cpg.select(
        "cpgId",
        "cpgRef",
        F.col("spend").cast("double").alias("spend"),
        "lines",
        safe_ratio(F.col("spend"), everything).alias("share"),
    )


def category_spend_monthly(receipts: DataFrame, items: DataFrame, brands: DataFrame) -> DataFrame:
    joined = _finished_lines_with_brands(
        receipts.where(F.col("dateScanned").isNotNull()), items, brands, ["category"]
    )
    return joined.groupBy(month_start("dateScanned").alias("month"), "category").agg(
        F.sum("price").cast("double").alias("spend"),
        F.sum("quantityPurchased").alias("quantity"),
        F.count_distinct("receiptId").alias("receipts"),
    )


def receipt_processing_latency(receipts: DataFrame) -> DataFrame:
    """Exact median and 95th percentile of scan-to-finish minutes per scan month.

    Order statistics come from ``cumulative_counts``, so a month is never
    sorted in one task.
    """
    cur = current_receipts(receipts).where(
        (F.col("rewardsReceiptStatus") == "FINISHED") & F.col("dateScanned").isNotNull()
    ).select(
        month_start("dateScanned").alias("month"),
        minutes_between("dateScanned", "finishedDate").alias("finish_minutes"),
        minutes_between("finishedDate", "pointsAwardedDate").alias("award_minutes"),
    )
    ranked = cumulative_counts(cur, ["month"], "finish_minutes")
    median = value_at_position(ranked, ["month"], quantile_position(0.5), "median_finish_minutes")
    p95 = value_at_position(ranked, ["month"], quantile_position(0.95), "p95_finish_minutes")
    awards = cur.groupBy("month").agg(
        F.count("finish_minutes").alias("receipts"),
        F.avg("award_minutes").alias("avg_award_minutes"),
    )
    return (
        awards.where(F.col("receipts") > 0)
        .join(median.drop("group_n"), "month", "left")
        .join(p95.drop("group_n"), "month", "left")
        .select("month", "receipts", "median_finish_minutes", "p95_finish_minutes", "avg_award_minutes")
    )


def late_arriving_receipts(receipts: DataFrame, lateness_days: int = 3) -> DataFrame:
    rows = receipts.select("id", "dateScanned", "modifyDate").distinct()
    late = rows.where(
        F.col("modifyDate") > F.col("dateScanned") + F.make_dt_interval(F.lit(lateness_days))
    )
    return late.select(
        "id",
        "dateScanned",
        "modifyDate",
        F.floor(F.timestamp_diff("MICROSECOND", "dateScanned", "modifyDate") / F.lit(3_600_000_000))
        .cast("bigint")
        .alias("delay_hours"),
    )


def _scan_events(receipts: DataFrame) -> DataFrame:
    return (
        receipts.where(F.col("userId").isNotNull() & F.col("dateScanned").isNotNull())
        .select("id", "userId", "dateScanned")
        .distinct()
    )


def sessionize_user_scans(receipts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    return sessions(_scan_events(receipts), "userId", "dateScanned", "id", gap_minutes)


def scan_bursts(receipts: DataFrame, window_minutes: int = 60, threshold: int = 10) -> DataFrame:
    """Users whose busiest sliding window holds ``threshold`` or more scans."""
    peaks = sliding_window_peaks(_scan_events(receipts), "userId", "dateScanned", window_minutes)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    t = F.timestamp_diff("MICROSECOND", epoch, "dateScanned")
    best = peaks.groupBy("userId").agg(
        F.max(F.struct(F.col("in_window"), (-t).alias("neg_t"))).alias("best")
    )
    return best.where(F.col("best.in_window") >= threshold).select(
        "userId",
        F.col("best.in_window").cast("bigint").alias("max_receipts_in_window"),
        F.timestamp_add("MICROSECOND", -F.col("best.neg_t"), epoch).alias("window_start"),
    )


def user_rfm_segments(receipts: DataFrame, as_of: str = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary quintile scores of finished-receipt users.

    A score is 1 + floor(5 k / n) with k the users strictly worse; k comes from
    exact cumulative counts over distinct values, so all users are ranked
    without a global sort in one task.
    """
    cur = current_receipts(receipts).where(
        (F.col("rewardsReceiptStatus") == "FINISHED")
        & F.col("userId").isNotNull()
        & F.col("dateScanned").isNotNull()
    )
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    per_user = cur.groupBy("userId").agg(
        F.max("dateScanned").alias("last_scan"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("totalSpent"), F.lit(0)).cast("decimal(38,2)").alias("monetary"),
    ).select(
        "userId",
        F.floor(F.timestamp_diff("MICROSECOND", "last_scan", as_of_ts) / F.lit(86_400_000_000))
        .cast("bigint")
        .alias("recency_days"),
        "frequency",
        "monetary",
    )

    def score(metric: str, worse_is_larger: bool, name: str) -> DataFrame:
        ranked = cumulative_counts(per_user, [], metric)
        worse = (F.col("group_n") - F.col("through")) if worse_is_larger else F.col("below")
        return ranked.select(
            metric,
            (F.lit(1) + F.floor(F.lit(5) * worse / F.col("group_n"))).cast("int").alias(name),
        )

    out = (
        per_user.join(score("recency_days", True, "r_score"), "recency_days")
        .join(score("frequency", False, "f_score"), "frequency")
        .join(score("monetary", False, "m_score"), "monetary")
    )
    return out.select(
        "userId", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"
    )


def points_per_dollar_monthly(receipts: DataFrame) -> DataFrame:
    """Points earned per dollar spent, per scan month and status, over current receipts.

    Only receipts with both a total and a numeric pointsEarned enter the sums.
    """
    points = parse_decimal("pointsEarned", 24, 6)
    rated = points.isNotNull() & F.col("totalSpent").isNotNull()
    sums = (
        latest_receipt_versions(receipts)
        .where(F.col("dateScanned").isNotNull())
        .groupBy(month_start("dateScanned").alias("month"), F.col("rewardsReceiptStatus").alias("rewards_receipt_status"))
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.count_if(rated).alias("rated_receipts"),
            F.sum(F.when(rated, points)).cast("double").alias("points_earned"),
            F.sum(F.when(rated, F.col("totalSpent"))).cast("decimal(38,2)").alias("total_spent"),
        )
    )
    return sums.withColumn("points_per_dollar", safe_ratio(F.col("points_earned"), F.col("total_spent")))


def brand_repeat_purchase_rate(receipts: DataFrame, items: DataFrame, days: int = 30) -> DataFrame:
    """Share of a brand code's first-time buyers who buy it again within ``days`` days, per month.

    ``complete`` tells whether the data covers the whole follow-up of a month's buyers.
    """
    current = latest_receipt_versions(receipts).where(F.col("dateScanned").isNotNull())
    lines = branded_lines(current, items).select("receiptId", "brand_code").distinct()
    buyers = current.where(F.col("userId").isNotNull()).select(F.col("id").alias("receiptId"), "userId", "dateScanned")
    bought = lines.join(buyers, "receiptId").select("userId", "brand_code", "dateScanned")
    first = bought.groupBy("userId", "brand_code").agg(F.min("dateScanned").alias("first"))
    again = bought.join(first, ["userId", "brand_code"]).where(
        (F.col("dateScanned") > F.col("first"))
        & (F.col("dateScanned") <= F.timestamp_add("HOUR", F.lit(24 * days), F.col("first")))
    )
    again = again.select("userId", "brand_code", F.lit(1).alias("again")).distinct()
    rates = (
        first.join(again, ["userId", "brand_code"], "left")
        .groupBy(month_start("first").alias("month"), "brand_code")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count("again").alias("repeat_buyers"))
    )
    # One row, so the join with it only adds a column.
    last = F.broadcast(current.agg(F.max("dateScanned").alias("last")))
    covered = F.date_add(F.add_months("month", 1), days).cast("timestamp_ntz") <= F.col("last")
    return rates.crossJoin(last).select(
        "month", "brand_code", "buyers", "repeat_buyers",
        safe_ratio(F.col("repeat_buyers"), F.col("buyers")).alias("repeat_rate"),
        covered.alias("complete"),
    )


# Entry points over a folder holding user_docs, brand_docs and receipt_docs.


def _model(spark: SparkSession, feed_dir: str) -> ReceiptModel:
    return ReceiptModel.from_dir(spark, feed_dir)


def _receipt_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Receipt headers before de-duplication, for questions that read only the
    current version of each id or distinct values: exact duplicates cannot
    change either, and skipping the de-duplication saves a shuffle of every column."""
    return _model(spark, feed_dir).rows_or_tables()[0]


def upsert(incoming: DataFrame, table_dir: str, pick) -> DataFrame:
    """Merge rows into the published current table by id; the order of deliveries does not matter."""
    return sinks.merge_into_current(incoming, table_dir, lambda current, new: merge_versions(current, new, pick))


def _current_table(spark: SparkSession, name: str, feed_dir: str) -> str:
    return f"{sinks.output_root(spark, name)}/{sinks.feed_scope(feed_dir)}"


def run_latest_receipt_versions(spark, feed_dir):
    table = _current_table(spark, "current_receipts", feed_dir)
    return upsert(_receipt_rows(spark, feed_dir), table, latest_receipt_versions).select(*LATEST_RECEIPT_COLUMNS)


def run_latest_user_versions(spark, feed_dir):
    table = _current_table(spark, "current_users", feed_dir)
    return upsert(_model(spark, feed_dir).users, table, latest_user_versions).select(*LATEST_USER_COLUMNS)


def run_points_per_dollar_monthly(spark, feed_dir):
    return points_per_dollar_monthly(_receipt_rows(spark, feed_dir))


def run_brand_repeat_purchase_rate(spark, feed_dir):
    return brand_repeat_purchase_rate(*_model(spark, feed_dir).rows_or_tables())


def run_brand_rank_history(spark, feed_dir):
    return brand_rank_history(*_model(spark, feed_dir).rows_or_tables())


def run_monthly_spend_by_status(spark, feed_dir):
    return monthly_spend_by_status(_model(spark, feed_dir).receipts)


def run_user_lifetime_stats(spark, feed_dir):
    m = _model(spark, feed_dir)
    return user_lifetime_stats(m.rows_or_tables()[0], m.users)


def run_cohort_monthly_activity(spark, feed_dir):
    m = _model(spark, feed_dir)
    return cohort_monthly_activity(m.users, m.rows_or_tables()[0])


def run_new_vs_returning_users_monthly(spark, feed_dir):
    return new_vs_returning_users_monthly(_receipt_rows(spark, feed_dir))


def run_daily_scan_counts(spark, feed_dir):
    return daily_scan_counts(_receipt_rows(spark, feed_dir))


def run_cpg_spend_share(spark, feed_dir):
    m = _model(spark, feed_dir)
    return cpg_spend_share(m.receipts, m.items, m.brands)


def run_category_spend_monthly(spark, feed_dir):
    m = _model(spark, feed_dir)
    return category_spend_monthly(m.receipts, m.items, m.brands)


def run_receipt_processing_latency(spark, feed_dir):
    return receipt_processing_latency(_receipt_rows(spark, feed_dir))


def run_late_arriving_receipts(spark, feed_dir):
    return late_arriving_receipts(_receipt_rows(spark, feed_dir))


def run_sessionize_user_scans(spark, feed_dir):
    return sessionize_user_scans(_receipt_rows(spark, feed_dir))


def run_scan_bursts(spark, feed_dir):
    return scan_bursts(_receipt_rows(spark, feed_dir))


def run_user_rfm_segments(spark, feed_dir):
    return user_rfm_segments(_receipt_rows(spark, feed_dir))


def run_brand_share_shift(spark, feed_dir):
    return brand_share_shift(*_model(spark, feed_dir).rows_or_tables())


def run_user_churn_monthly(spark, feed_dir):
    m = _model(spark, feed_dir)
    return user_churn_monthly(m.rows_or_tables()[0], m.users)


def run_receipt_resubmissions(spark, feed_dir):
    return receipt_resubmissions(_receipt_rows(spark, feed_dir))


def run_first_scan_delay_by_source(spark, feed_dir):
    m = _model(spark, feed_dir)
    return first_scan_delay_by_source(m.users, m.rows_or_tables()[0])
