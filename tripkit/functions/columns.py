"""Scalar column functions used across staging, reports and ingestion.

All of them are built from native Spark expressions so that they stay inside
whole-stage code generation; none of them depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripkit.schemas import MONEY

# Payment type codes and their descriptions (1 to 6); other codes have none.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Text layout of timestamps in CSV files and trip keys.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"
_TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payment_description(code) -> Column:
    """Description of a payment type code; NULL for any other value."""
    code = _col(code)
    expr = F.when(code == F.lit(1), F.lit(PAYMENT_TYPES[1]))
    for k in sorted(PAYMENT_TYPES)[1:]:
        expr = expr.when(code == F.lit(k), F.lit(PAYMENT_TYPES[k]))
    return expr


def surrogate_key(*cols) -> Column:
    """Lower-case hex MD5 of the parts joined by '-'; a NULL part is empty text.

    Timestamps are written as 'yyyy-MM-dd HH:mm:ss' before hashing.
    """
    parts = []
    for c in cols:
        c = _col(c)
        parts.append(F.coalesce(c.cast("string"), F.lit("")))
    joined = F.concat_ws("-", *parts)
    return F.md5(joined)


def trip_key(vendor, dropoff) -> Column:
    """The trip key of staged trips: vendor and dropoff time."""
    return surrogate_key(_col(vendor), F.substring(_col(dropoff).cast("string"), 1, 19))


def money(c) -> Column:
    """A double amount as exact decimal(38,9), rounded to nine places."""
    return F.round(_col(c), 9).cast(MONEY)


def month_start(ts) -> Column:
    """First instant of the calendar month of a zone-less timestamp."""
    ts = _col(ts)
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.lit(1), zero, zero, zero)


def file_month(source_file) -> Column:
    """First instant of the month that a monthly file's name states, as in 'yellow_tripdata_2021-06.csv.gz'."""
    return F.concat(F.regexp_extract(_col(source_file), r"_(\d{4}-\d{2})\.", 1), F.lit("-01")).try_cast("timestamp_ntz")


def hour_start(ts) -> Column:
    """A zone-less timestamp truncated to its hour."""
    ts = _col(ts)
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), zero, zero)


def seconds(ts) -> Column:
    """Whole seconds from 1970 to a zone-less timestamp."""
    ts = _col(ts)
    return F.unix_date(F.to_date(ts)).cast("bigint") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def duration_hours(start, end) -> Column:
    """(end - start) in seconds divided by 3,600; negative if end is earlier."""
    return (seconds(end) - seconds(start)).cast("double") / F.lit(3600.0)


def text_or_null(c) -> Column:
    """Trimmed text, with empty text as NULL."""
    t = F.trim(_col(c))
    return F.when(t != F.lit(""), t)


def integral(c, to: str = "bigint") -> Column:
    """An integer read from text or number; '48.0' and '1.2E3' count, '48.5' and 'NA' give NULL."""
    text = text_or_null(_col(c).cast("string"))
    large = F.when(text.rlike(r"^[+-]?\d+(\.\d+)?[eE]\+?\d+$"), text.try_cast("double"))
    whole = F.when(text.rlike(r"^[+-]?\d+(\.0*)?$"), F.substring_index(text, ".", 1).try_cast(to))
    return F.coalesce(whole, F.when(large == F.floor(large), large.try_cast(to)))


def parse_timestamp(c) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text as a zone-less timestamp; malformed or impossible values give NULL."""
    t = text_or_null(_col(c))
    return F.when(t.rlike(_TIMESTAMP_SHAPE), t.try_cast("timestamp_ntz"))


def base_id(code) -> Column:
    """Short identifier of a dispatching base code.

    The text after the first character, trimmed, must be all digits; it is
    read as n. The prefix is 's/' when n % 7 == 0, else 'a/' when n % 3 == 0,
    else 'e'; then n follows in lower-case hexadecimal, at least three digits.
    Anything else, NULL, or a number of more than 38 digits gives NULL.
    """
    rest = F.trim(F.substring(_col(code), 2, 1 << 30))
    n = F.when(rest.rlike(r"^[0-9]+$"), rest.try_cast("decimal(38,0)"))
    # hex() takes 64-bit numbers, so longer ones are written in two parts
    part = F.lit(1 << 60).cast("decimal(38,0)")
    low, high = (n % part).cast("bigint"), ((n - n % part) / part).cast("bigint")
    digits = F.lower(F.when(high == 0, F.hex(low)).otherwise(F.concat(F.hex(high), F.lpad(F.hex(low), 15, "0"))))
    padded = F.when(F.length(digits) < 3, F.lpad(digits, 3, "0")).otherwise(digits)
    prefix = (
        F.when(n % 7 == 0, F.lit("s/"))
        .when(n % 3 == 0, F.lit("a/"))
        .otherwise(F.lit("e"))
    )
    return F.when(n.isNotNull(), F.concat(prefix, padded))
