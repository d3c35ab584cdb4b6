"""Reference SQL (DuckDB, over the raw feed views) for the analytics queries."""

from __future__ import annotations

from receiptlens.plans.business_sql import _BRANDED
from receiptlens.plans.model_sql import decimal_sql, with_model

_CURRENT = """
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modifyDate DESC NULLS LAST,
      rewardsReceiptStatus DESC NULLS LAST, dateScanned DESC NULLS LAST,
      userId NULLS LAST, totalSpent NULLS LAST, createdDate NULLS LAST,
      finishedDate NULLS LAST, pointsAwardedDate NULLS LAST, purchaseDate NULLS LAST,
      pointsEarned NULLS LAST, bonusPointsEarned NULLS LAST, purchasedItemCount NULLS LAST) AS rn
    FROM receipts)
  WHERE rn = 1
)"""

LATEST_RECEIPT_VERSIONS_SQL = with_model(
    "SELECT id, userId, rewardsReceiptStatus, totalSpent, dateScanned, finishedDate, modifyDate, "
    "purchaseDate FROM cur",
    _CURRENT,
)

LATEST_USER_VERSIONS_SQL = with_model(
    """
SELECT id, createdDate, lastLogin, active, role, signUpSource, state FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastLogin DESC NULLS LAST,
    createdDate ASC NULLS LAST, state ASC NULLS LAST, signUpSource ASC NULLS LAST,
    active ASC NULLS LAST, role ASC NULLS LAST) AS rn
  FROM users)
WHERE rn = 1"""
)

BRAND_RANK_HISTORY_SQL = with_model(
    """
SELECT r.month, r.brand_code, r.receipt_count, r.rnk AS rank,
  p.receipt_count AS previous_receipt_count, p.rnk AS previous_rank
FROM ranked r LEFT JOIN ranked p
  ON p.brand_code = r.brand_code AND p.month = CAST(r.month - INTERVAL 1 MONTH AS DATE)""",
    _BRANDED
    + """,
ranked AS (
  SELECT month, brand_code, receipt_count,
    CAST(rank() OVER (PARTITION BY month ORDER BY receipt_count DESC) AS BIGINT) AS rnk
  FROM monthly
)""",
)

MONTHLY_SPEND_BY_STATUS_SQL = with_model(
    """
SELECT CAST(date_trunc('month', dateScanned) AS DATE) AS month,
  rewardsReceiptStatus AS rewards_receipt_status, count(*) AS receipts,
  CAST(sum(totalSpent) AS DECIMAL(38,2)) AS total_spent,
  CAST(sum(totalSpent) AS DOUBLE) / NULLIF(count(totalSpent), 0) AS average_spent
FROM receipts WHERE dateScanned IS NOT NULL GROUP BY 1, 2"""
)

USER_LIFETIME_STATS_SQL = with_model(
    """
SELECT userId, count(*) AS receipts,
  count(*) FILTER (WHERE rewardsReceiptStatus = 'FINISHED') AS finished_receipts,
  CAST(sum(totalSpent) AS DECIMAL(38,2)) AS total_spent,
  min(dateScanned) AS first_scan, max(dateScanned) AS last_scan,
  userId IN (SELECT id FROM users) AS known_user
FROM cur WHERE userId IS NOT NULL GROUP BY userId""",
    _CURRENT,
)

COHORT_MONTHLY_ACTIVITY_SQL = with_model(
    """
SELECT c.cohort_month, a.activity_month,
  CAST(datediff('month', c.cohort_month, a.activity_month) AS INT) AS months_since,
  count(*) AS active_users, s.cohort_size
FROM act a JOIN cohorts c ON a.id = c.id JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, a.activity_month, s.cohort_size""",
    _CURRENT
    + """,
cohorts AS (
  SELECT id, CAST(date_trunc('month', min(createdDate)) AS DATE) AS cohort_month
  FROM users WHERE createdDate IS NOT NULL GROUP BY id
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
act AS (
  SELECT DISTINCT userId AS id, CAST(date_trunc('month', dateScanned) AS DATE) AS activity_month
  FROM cur WHERE dateScanned IS NOT NULL AND userId IS NOT NULL
)""",
)

NEW_VS_RETURNING_USERS_MONTHLY_SQL = with_model(
    """
SELECT month, count(*) AS active_users,
  count(*) FILTER (WHERE month = first_month) AS new_users,
  count(*) FILTER (WHERE month <> first_month) AS returning_users
FROM um JOIN (SELECT userId, min(month) AS first_month FROM um GROUP BY 1) f USING (userId)
GROUP BY month""",
    _CURRENT
    + """,
um AS (
  SELECT DISTINCT userId, CAST(date_trunc('month', dateScanned) AS DATE) AS month
  FROM cur WHERE userId IS NOT NULL AND dateScanned IS NOT NULL
)""",
)

DAILY_SCAN_COUNTS_SQL = with_model(
    """
SELECT CAST(dateScanned AS DATE) AS scan_date, count(*) AS receipts,
  count(DISTINCT userId) AS users, CAST(sum(totalSpent) AS DECIMAL(38,2)) AS total_spent
FROM cur WHERE dateScanned IS NOT NULL GROUP BY 1""",
    _CURRENT,
)

_FINISHED_LINES = f"""
fl AS (
  SELECT r.id AS receiptId, r.dateScanned, b.cpgId, b.cpgRef, b.category,
    {decimal_sql('ri.finalPrice')} AS price, ri.quantityPurchased
  FROM receipts r JOIN receiptItems ri ON r.id = ri.receiptId JOIN brands b ON b.barcode = ri.barcode
  WHERE r.rewardsReceiptStatus = 'FINISHED'
)"""

CPG_SPEND_SHARE_SQL = with_model(
    """
SELECT cpgId, cpgRef, CAST(spend AS DOUBLE) AS spend, lines,
  CAST(spend AS DOUBLE) / CAST(sum(spend) OVER () AS DOUBLE) AS share
FROM (SELECT cpgId, cpgRef, sum(price) AS spend, count(*) AS lines FROM fl GROUP BY 1, 2)""",
    _FINISHED_LINES,
)

CATEGORY_SPEND_MONTHLY_SQL = with_model(
    """
SELECT CAST(date_trunc('month', dateScanned) AS DATE) AS month, category,
  CAST(sum(price) AS DOUBLE) AS spend, sum(quantityPurchased) AS quantity,
  count(DISTINCT receiptId) AS receipts
FROM fl WHERE dateScanned IS NOT NULL GROUP BY 1, 2""",
    _FINISHED_LINES,
)

RECEIPT_PROCESSING_LATENCY_SQL = with_model(
    """
SELECT a.month, a.receipts, med.fm AS median_finish_minutes, p.fm AS p95_finish_minutes,
  a.avg_award_minutes
FROM (SELECT month, count(fm) AS receipts, avg(am) AS avg_award_minutes FROM lat
      GROUP BY month HAVING count(fm) > 0) a
LEFT JOIN (SELECT month, fm FROM ord WHERE rn = greatest(1, ceil(0.5 * n))) med USING (month)
LEFT JOIN (SELECT month, fm FROM ord WHERE rn = greatest(1, ceil(0.95 * n))) p USING (month)""",
    _CURRENT
    + """,
lat AS (
  SELECT CAST(date_trunc('month', dateScanned) AS DATE) AS month,
    date_diff('microsecond', dateScanned, finishedDate) / 60000000.0 AS fm,
    date_diff('microsecond', finishedDate, pointsAwardedDate) / 60000000.0 AS am
  FROM cur WHERE rewardsReceiptStatus = 'FINISHED' AND dateScanned IS NOT NULL
),
ord AS (
  SELECT month, fm, row_number() OVER (PARTITION BY month ORDER BY fm) AS rn,
    count(*) OVER (PARTITION BY month) AS n
  FROM lat WHERE fm IS NOT NULL
)""",
)

LATE_ARRIVING_RECEIPTS_SQL = with_model(
    """
SELECT DISTINCT id, dateScanned, modifyDate,
  CAST(floor(date_diff('microsecond', dateScanned, modifyDate) / 3600000000) AS BIGINT) AS delay_hours
FROM receipts WHERE modifyDate > dateScanned + INTERVAL 3 DAY"""
)

_SCANS = """
scans AS (
  SELECT DISTINCT id, userId, dateScanned FROM receipts
  WHERE userId IS NOT NULL AND dateScanned IS NOT NULL
)"""

SESSIONIZE_USER_SCANS_SQL = with_model(
    """
SELECT userId, min(dateScanned) AS session_start, max(dateScanned) AS session_end,
  count(DISTINCT id) AS receipts
FROM (
  SELECT *, sum(nw) OVER (PARTITION BY userId ORDER BY dateScanned
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM (
    SELECT *, CASE WHEN lag(dateScanned) OVER w IS NULL
                     OR dateScanned - lag(dateScanned) OVER w > INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS nw
    FROM scans WINDOW w AS (PARTITION BY userId ORDER BY dateScanned)))
GROUP BY userId, sid""",
    _SCANS,
)

SCAN_BURSTS_SQL = with_model(
    """
SELECT c.userId, m.mx AS max_receipts_in_window, min(c.dateScanned) AS window_start
FROM counted c JOIN (SELECT userId, max(cnt) AS mx FROM counted GROUP BY 1) m
  ON c.userId = m.userId AND c.cnt = m.mx
WHERE m.mx >= 10
GROUP BY c.userId, m.mx""",
    _SCANS
    + """,
counted AS (
  SELECT userId, dateScanned, count(*) OVER (PARTITION BY userId ORDER BY dateScanned
    RANGE BETWEEN CURRENT ROW AND to_microseconds(3599999999) FOLLOWING) AS cnt
  FROM scans
)""",
)

USER_RFM_SEGMENTS_SQL = with_model(
    """
SELECT userId, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INT) AS r_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / count(*) OVER ()) AS INT) AS f_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / count(*) OVER ()) AS INT) AS m_score
FROM (
  SELECT userId,
    CAST(floor(date_diff('microsecond', max(dateScanned), TIMESTAMP '2021-03-02 00:00:00')
               / 86400000000) AS BIGINT) AS recency_days,
    count(*) AS frequency, CAST(coalesce(sum(totalSpent), 0) AS DECIMAL(38,2)) AS monetary
  FROM cur
  WHERE rewardsReceiptStatus = 'FINISHED' AND userId IS NOT NULL AND dateScanned IS NOT NULL
  GROUP BY userId)""",
    _CURRENT,
)

BRAND_SHARE_SHIFT_SQL = with_model(
    """
SELECT c.month, c.brand_code, coalesce(c.receipt_count, 0) AS receipt_count, t.branded_receipts,
  CAST(coalesce(c.receipt_count, 0) AS DOUBLE) / t.branded_receipts AS share,
  CASE WHEN pt.branded_receipts IS NOT NULL THEN coalesce(c.previous_count, 0) END
    AS previous_receipt_count,
  pt.branded_receipts AS previous_branded_receipts,
  CAST(coalesce(c.previous_count, 0) AS DOUBLE) / pt.branded_receipts AS previous_share,
  CAST(coalesce(c.receipt_count, 0) AS DOUBLE) / t.branded_receipts
    - CAST(coalesce(c.previous_count, 0) AS DOUBLE) / pt.branded_receipts AS share_change
FROM cells c
JOIN totals t ON t.month = c.month
LEFT JOIN totals pt ON pt.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)""",
    _BRANDED
    + """,
totals AS (
  SELECT CAST(date_trunc('month', dateScanned) AS DATE) AS month,
    COUNT(DISTINCT receiptId) AS branded_receipts
  FROM branded GROUP BY 1
),
cells AS (
  SELECT coalesce(cur.month, CAST(prev.month + INTERVAL 1 MONTH AS DATE)) AS month,
    coalesce(cur.brand_code, prev.brand_code) AS brand_code,
    cur.receipt_count, prev.receipt_count AS previous_count
  FROM monthly cur FULL OUTER JOIN monthly prev
    ON prev.brand_code = cur.brand_code AND cur.month = CAST(prev.month + INTERVAL 1 MONTH AS DATE)
)""",
)

USER_CHURN_MONTHLY_SQL = with_model(
    """
SELECT month, sign_up_source, count(*) AS active_users,
  count(*) FILTER (WHERE next_month IS NULL OR next_month > month + INTERVAL 3 MONTH) AS churned_users,
  CAST(count(*) FILTER (WHERE next_month IS NULL OR next_month > month + INTERVAL 3 MONTH) AS DOUBLE)
    / count(*) AS churn_rate
FROM flagged
WHERE month + INTERVAL 3 MONTH <= (SELECT max(month) FROM um)
GROUP BY 1, 2""",
    _CURRENT
    + """,
um AS (
  SELECT DISTINCT userId, CAST(date_trunc('month', dateScanned) AS DATE) AS month
  FROM cur WHERE userId IS NOT NULL AND dateScanned IS NOT NULL
),
lu AS (
  SELECT id, signUpSource FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastLogin DESC NULLS LAST,
      createdDate ASC NULLS LAST, state ASC NULLS LAST, signUpSource ASC NULLS LAST) AS rn
    FROM users)
  WHERE rn = 1
),
flagged AS (
  SELECT um.month, lu.signUpSource AS sign_up_source,
    lead(um.month) OVER (PARTITION BY um.userId ORDER BY um.month) AS next_month
  FROM um LEFT JOIN lu ON lu.id = um.userId
)""",
)

RECEIPT_RESUBMISSIONS_SQL = with_model(
    """
SELECT receipt_id, previous_modify_date, modify_date,
  date_diff('microsecond', previous_modify_date, modify_date) / 60000000.0 AS minutes_between_versions,
  previous_status, status, previous_total, total,
  status IS DISTINCT FROM previous_status AS status_changed,
  total IS DISTINCT FROM previous_total AS total_changed
FROM paired
WHERE n > 1 AND (status IS DISTINCT FROM previous_status OR total IS DISTINCT FROM previous_total)""",
    """
versions AS (
  SELECT DISTINCT id AS receipt_id, modifyDate AS modify_date, rewardsReceiptStatus AS status,
    totalSpent AS total
  FROM receipts WHERE modifyDate IS NOT NULL
),
paired AS (
  SELECT *, lag(modify_date) OVER w AS previous_modify_date, lag(status) OVER w AS previous_status,
    lag(total) OVER w AS previous_total, row_number() OVER w AS n
  FROM versions
  WINDOW w AS (PARTITION BY receipt_id ORDER BY modify_date, status NULLS FIRST, total NULLS FIRST)
)""",
)

FIRST_SCAN_DELAY_BY_SOURCE_SQL = with_model(
    """
SELECT CAST(date_trunc('month', u.createdDate) AS DATE) AS signup_month,
  u.signUpSource AS sign_up_source, count(*) AS users, count(f.first_scan) AS scanning_users,
  avg(date_diff('microsecond', u.createdDate, f.first_scan) / 60000000.0 / 1440.0) AS avg_days_to_first_scan
FROM lu u
LEFT JOIN (SELECT userId, min(dateScanned) AS first_scan FROM cur
           WHERE userId IS NOT NULL AND dateScanned IS NOT NULL GROUP BY 1) f ON f.userId = u.id
WHERE u.createdDate IS NOT NULL
GROUP BY 1, 2""",
    _CURRENT
    + """,
lu AS (
  SELECT id, createdDate, signUpSource FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastLogin DESC NULLS LAST,
      createdDate ASC NULLS LAST, state ASC NULLS LAST, signUpSource ASC NULLS LAST) AS rn
    FROM users)
  WHERE rn = 1
)""",
)

POINTS_PER_DOLLAR_MONTHLY_SQL = with_model(
    """
SELECT *, CASE WHEN total_spent <> 0 THEN points_earned / CAST(total_spent AS DOUBLE) END AS points_per_dollar
FROM (
  SELECT CAST(date_trunc('month', dateScanned) AS DATE) AS month, rewardsReceiptStatus AS rewards_receipt_status,
    count(*) AS receipts, count(*) FILTER (WHERE rated) AS rated_receipts,
    CAST(sum(points) FILTER (WHERE rated) AS DOUBLE) AS points_earned,
    sum(totalSpent) FILTER (WHERE rated) AS total_spent
  FROM rated_receipts WHERE dateScanned IS NOT NULL GROUP BY 1, 2
)""",
    _CURRENT
    + """,
rated_receipts AS (
  SELECT *, points IS NOT NULL AND totalSpent IS NOT NULL AS rated
  FROM (SELECT *, TRY_CAST(trim(pointsEarned) AS DECIMAL(24,6)) AS points FROM cur)
)""",
)

BRAND_REPEAT_PURCHASE_RATE_SQL = with_model(
    """
SELECT CAST(date_trunc('month', first_scan) AS DATE) AS month, brand_code, count(*) AS buyers,
  count(*) FILTER (WHERE again) AS repeat_buyers, count(*) FILTER (WHERE again) / count(*) AS repeat_rate,
  date_trunc('month', first_scan) + INTERVAL 1 MONTH + INTERVAL 30 DAY <= (SELECT max(dateScanned) FROM cur) AS complete
FROM buyers GROUP BY date_trunc('month', first_scan), brand_code""",
    _CURRENT
    + """,
bought AS (
  SELECT DISTINCT c.userId, i.brandCode AS brand_code, c.dateScanned AS scanned
  FROM cur c JOIN receiptItems i ON i.receiptId = c.id
  WHERE c.userId IS NOT NULL AND c.dateScanned IS NOT NULL AND i.brandCode IS NOT NULL AND i.brandCode <> 'None'
),
firsts AS (SELECT userId, brand_code, min(scanned) AS first_scan FROM bought GROUP BY 1, 2),
buyers AS (
  SELECT f.*, EXISTS (
    SELECT 1 FROM bought b WHERE b.userId = f.userId AND b.brand_code = f.brand_code
      AND b.scanned > f.first_scan AND b.scanned <= f.first_scan + INTERVAL 720 HOUR) AS again
  FROM firsts f
)""",
)
