"""Column expressions shared by the feed normalizers and the queries.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space code points: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad
# through hair space (U+2000-U+200A), line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(code) for code in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional minus sign, digits, optional point with digits.
PLAIN_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"

# The receipt statuses the rewards program defines.
CANONICAL_STATUSES = ("FINISHED", "REJECTED", "SUBMITTED", "PENDING", "FLAGGED")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unwrap_oid(c: str | Column) -> Column:
    """The string inside an extended-JSON id wrapper ``{"$oid": ...}``."""
    return col_of(c).getField("$oid")


def epoch_millis_to_ntz(ms: str | Column) -> Column:
    """Epoch milliseconds as a zone-less timestamp of the UTC wall clock.

    Adding the milliseconds to the zone-less epoch keeps the result independent
    of the session time zone (casting ``timestamp_millis`` to NTZ would not).
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", col_of(ms), epoch)


def unwrap_date(c: str | Column) -> Column:
    """A ``{"$date": epoch_ms}`` wrapper as timestamp_ntz; null when missing."""
    return epoch_millis_to_ntz(col_of(c).getField("$date"))


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(col_of(c), F.lit(UNICODE_WHITESPACE))


def is_plain_number(c: str | Column) -> Column:
    """True when the stripped text is a plain decimal number (null for null)."""
    return strip_ws(c).rlike(PLAIN_NUMBER_PATTERN)


def parse_decimal(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Money text as a decimal, rounded half away from zero.

    Text that is not a plain decimal number, or that does not fit the type,
    becomes null instead of failing the job.
    """
    stripped = strip_ws(c)
    return F.when(
        stripped.rlike(PLAIN_NUMBER_PATTERN),
        stripped.try_cast(f"decimal({precision},{scale})"),
    )


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(col_of(ts).cast("date"), "month")


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in minutes as double; exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)) / F.lit(60_000_000.0)


def money_to_double(total: Column) -> Column:
    """An exact decimal aggregate returned as double."""
    return total.cast("double")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, null when the denominator is 0 or null."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def is_branded(brand_code: str | Column) -> Column:
    """A line carries a brand code: not null and not the literal text ``None``."""
    c = col_of(brand_code)
    return c.isNotNull() & (c != F.lit("None"))


def ean_check_digit_ok(barcode: str | Column) -> Column:
    """True when the last digit is the GS1 check digit of a digit string.

    Weights run from the right, excluding the check digit, alternately 3 and 1
    starting with 3; the check digit brings the weighted sum to a multiple of 10.
    Expressed with ``aggregate`` over the digit positions so it stays JVM-side.
    """
    c = col_of(barcode)
    n = F.length(c)
    body = F.sequence(F.lit(1), n - 1)
    weighted = F.aggregate(
        body,
        F.lit(0),
        lambda acc, i: acc
        + F.substring(c, i, 1).cast("int")
        * F.when(((n - i) % 2) == 1, F.lit(3)).otherwise(F.lit(1)),
    )
    check = F.substring(c, -1, 1).cast("int")
    return ((weighted + check) % 10) == 0
