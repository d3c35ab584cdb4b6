"""Brand share shifts, user churn, receipt resubmissions and first-scan delays on
small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt

from receiptlens.plans.analytics import (
    brand_share_shift,
    first_scan_delay_by_source,
    receipt_resubmissions,
    user_churn_monthly,
)


def _d(month: int, day: int = 5) -> dt.datetime:
    return dt.datetime(2021, month, day, 12, 0)


def test_brand_share_shift_counts_receipts_and_shows_vanished_codes(spark):
    receipts = spark.createDataFrame(
        [
            ("r1", _d(1)),
            ("r2", _d(1)),
            ("r3", _d(1)),  # only unbranded lines
            ("r4", _d(2)),
            ("r5", None),  # never scanned
            ("r6", _d(4)),  # March has no branded receipts
        ],
        "id string, dateScanned timestamp",
    )
    items = spark.createDataFrame(
        [
            ("r1", "A"), ("r1", "B"), ("r2", "A"), ("r2", "A"),
            ("r3", "None"), ("r3", None), ("r4", "B"), ("r5", "A"), ("r6", "C"),
        ],
        "receiptId string, brandCode string",
    )
    got = {
        (r.month.month, r.brand_code): tuple(r)[2:]
        for r in brand_share_shift(receipts, items).collect()
    }
    assert got == {
        (1, "A"): (2, 2, 1.0, None, None, None, None),
        (1, "B"): (1, 2, 0.5, None, None, None, None),
        (2, "A"): (0, 1, 0.0, 2, 2, 1.0, -1.0),
        (2, "B"): (1, 1, 1.0, 1, 2, 0.5, 0.5),
        (4, "C"): (1, 1, 1.0, None, None, None, None),
    }


def test_user_churn_uses_current_versions_and_skips_open_months(spark):
    receipts = spark.createDataFrame(
        [
            ("r1", "u1", _d(1), 1),
            ("r2", "u1", _d(4), 1),
            ("r3", "u2", _d(1), 1),
            ("r4", "u2", _d(5), 1),
            ("r5", "u3", _d(2), 1),
            ("r6", "u4", _d(1, 3), 1),
            ("r7", "u4", _d(1, 9), 1),
            ("r8", "u4", _d(2), 1),
            ("r9", "u5", _d(5), 1),
            ("r10", None, _d(1), 1),
            ("r11", "u6", _d(1), 1),  # superseded by the later version below
            ("r11", "u6", _d(3), 2),
            ("r12", "u7", None, 1),
        ],
        "id string, userId string, dateScanned timestamp, modifyDate long",
    ).selectExpr("*", "cast(null as string) AS rewardsReceiptStatus")
    users = spark.createDataFrame(
        [
            ("u1", _d(1), "Apple"),  # older version of u1
            ("u1", _d(3), "Email"),
            ("u2", _d(2), "Email"),
            ("u4", _d(2), "Apple"),
            ("u5", _d(5), "Google"),
            ("u6", None, None),
        ],
        "id string, lastLogin timestamp, signUpSource string",
    ).selectExpr("*", "cast(null as timestamp) AS createdDate", "cast(null as string) AS state")
    got = {
        (r.month.month, r.sign_up_source): (r.active_users, r.churned_users, r.churn_rate)
        for r in user_churn_monthly(receipts, users).collect()
    }
    assert got == {
        (1, "Email"): (2, 1, 0.5),
        (1, "Apple"): (1, 0, 0.0),
        (2, "Apple"): (1, 1, 1.0),
        (2, None): (1, 1, 1.0),
    }


def test_receipt_resubmissions_report_changed_versions_only(spark):
    receipts = spark.createDataFrame(
        [
            ("r1", _d(1, 1), "SUBMITTED", "5.00"),
            ("r1", _d(1, 1), "SUBMITTED", "5.00"),  # re-delivered copy
            ("r1", _d(1, 2), "FINISHED", "5.00"),
            ("r1", _d(1, 3), "FINISHED", "5.00"),  # no change
            ("r1", _d(1, 4), "FINISHED", None),  # total removed
            ("r2", _d(2, 1), "REJECTED", "1.00"),
            ("r2", _d(2, 1), "FINISHED", "1.00"),  # same moment, different status
            ("r3", None, "FINISHED", "9.00"),  # cannot be placed in time
            ("r3", _d(3, 1), "SUBMITTED", "9.00"),
            ("r4", _d(3, 1), "FINISHED", "2.00"),
        ],
        "id string, modifyDate timestamp, rewardsReceiptStatus string, totalSpent string",
    ).selectExpr("id", "modifyDate", "rewardsReceiptStatus", "cast(totalSpent AS decimal(18,2)) AS totalSpent")
    got = sorted(
        (r.receipt_id, r.modify_date, r.minutes_between_versions, r.previous_status, r.status,
         None if r.total is None else str(r.total), r.status_changed, r.total_changed)
        for r in receipt_resubmissions(receipts).collect()
    )
    assert got == [
        ("r1", _d(1, 2), 1440.0, "SUBMITTED", "FINISHED", "5.00", True, False),
        ("r1", _d(1, 4), 1440.0, "FINISHED", "FINISHED", None, False, True),
        ("r2", _d(2, 1), 0.0, "FINISHED", "REJECTED", "1.00", True, False),
    ]


def test_first_scan_delay_uses_current_versions_and_keeps_early_scans(spark):
    users = spark.createDataFrame(
        [
            ("u1", _d(1), _d(1, 1), "Apple"),  # older version of u1
            ("u1", _d(3), _d(1, 1), "Email"),
            ("u2", _d(2), _d(1, 10), "Apple"),  # never scans
            ("u3", _d(2), _d(2, 1), "Email"),  # scans the day before sign-up
            ("u4", _d(2), None, "Email"),  # no sign-up date
        ],
        "id string, lastLogin timestamp, createdDate timestamp, signUpSource string",
    ).selectExpr("*", "cast(null as string) AS state")
    receipts = spark.createDataFrame(
        [
            ("r1", "u1", _d(1, 3), 1),
            ("r2", "u1", _d(1, 5), 1),
            ("r5", "u1", _d(1, 2), 1),  # superseded by the later version below
            ("r5", "u1", _d(1, 6), 2),
            ("r3", "u3", _d(1, 31), 1),
            ("r4", "u4", _d(2), 1),
        ],
        "id string, userId string, dateScanned timestamp, modifyDate long",
    ).selectExpr("*", "cast(null as string) AS rewardsReceiptStatus")
    got = {
        (r.signup_month.month, r.sign_up_source): (r.users, r.scanning_users, r.avg_days_to_first_scan)
        for r in first_scan_delay_by_source(users, receipts).collect()
    }
    assert got == {
        (1, "Email"): (1, 1, 2.0),
        (1, "Apple"): (1, 0, None),
        (2, "Email"): (1, 1, -1.0),
    }
