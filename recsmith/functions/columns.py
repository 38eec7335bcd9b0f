"""Scalar column expressions.

Everything here is a plain ``Column`` built from Spark SQL built-ins, so it stays
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Day-month-year text with a 12-hour clock and no AM/PM mark, as the rating reports print it.
REPORT_TIME_PATTERN = "dd-MM-yyyy hh:mm"

def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def complete_rating(item: str = "item_key", user: str = "user_key", rating: str = "rating", ts: str = "ts") -> Column:
    """True for a usable rating row: no null key, rating or time, and a rating that is not NaN.

    Empty strings are ordinary keys.
    """
    return (
        F.col(item).isNotNull()
        & F.col(user).isNotNull()
        & F.col(rating).isNotNull()
        & ~F.isnan(F.col(rating))
        & F.col(ts).isNotNull()
    )


def pct_half_even(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """``100 * part / whole`` rounded half-to-even (3.125 -> 3.12), null when whole is 0."""
    return F.bround(F.try_divide(_c(part).cast("double") * F.lit(100.0), _c(whole).cast("double")), scale)


_PATTERN_TOKEN = re.compile(r"(yyyy|MM|dd|HH|hh|mm|ss)")


def epoch_text(epoch_seconds: Column | str, pattern: str = REPORT_TIME_PATTERN) -> Column:
    """Epoch seconds rendered as UTC text with the tokens yyyy, MM, dd, HH, hh, mm and ss.

    ``hh`` is a 12-hour clock without AM/PM (hours 0 and 12 print as 12). The text is
    built from integer arithmetic on the epoch (days since 1970-01-01 and seconds of the
    day), so no time zone takes part, whatever the session time zone. Null stays null.
    """
    ts = _c(epoch_seconds).cast("bigint")
    days = F.floor(ts / F.lit(86400)).cast("bigint")
    secs = ts - days * F.lit(86400)
    date = F.date_from_unix_date(days.cast("int"))
    hour = F.floor(secs / F.lit(3600)).cast("int")
    parts = {
        "yyyy": (F.year(date), 4),
        "MM": (F.month(date), 2),
        "dd": (F.dayofmonth(date), 2),
        "HH": (hour, 2),
        "hh": (F.pmod(hour + F.lit(11), F.lit(12)) + F.lit(1), 2),
        "mm": (F.floor(F.pmod(secs, F.lit(3600)) / F.lit(60)).cast("int"), 2),
        "ss": (F.pmod(secs, F.lit(60)).cast("int"), 2),
    }
    pieces = []
    for piece in _PATTERN_TOKEN.split(pattern):
        if not piece:
            continue
        if piece in parts:
            value, width = parts[piece]
            pieces.append(F.lpad(value.cast("string"), width, "0"))
        else:
            pieces.append(F.lit(piece))
    return F.when(ts.isNull(), F.lit(None).cast("string")).otherwise(F.concat(*pieces))


def _sql_of(col: Column | str) -> str:
    if isinstance(col, str):
        return f"`{col}`"
    raise TypeError("pass a column name")


def java_string_hash(key: Column | str) -> Column:
    """32-bit string hash: sum of UTF-16 code units times powers of 31, modulo 2^32, signed.

    This is the classic ``String.hashCode`` (so 'Aa' and 'BB' both give 2112, '' gives 0).
    The text is encoded as UTF-16BE and every 4 hex digits form one code unit, so characters
    outside the Basic Multilingual Plane count as their two surrogate units.
    """
    name = _sql_of(key)
    hexed = f"hex(encode({name}, 'UTF-16BE'))"
    folded = F.expr(
        f"aggregate(sequence(1, greatest(length({hexed}) div 4, 1)), 0L, "
        f"(acc, i) -> pmod(acc * 31 + cast(conv(substr({hexed}, 4 * i - 3, 4), 16, 10) as bigint), 4294967296L))"
    )
    unsigned = F.when(F.length(F.col(key)) == 0, F.lit(0).cast("bigint")).otherwise(folded)
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return F.when(F.col(key).isNull(), F.lit(None)).otherwise(signed).cast("int")


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two numeric arrays in double precision, summed left to right."""
    products = F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def l2_norm(a: Column | str) -> Column:
    return F.sqrt(F.aggregate(_c(a), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def cosine(a: Column | str, b: Column | str) -> Column:
    """``dot(a, b) / (|a| * |b|)``; null when either vector is all zeros."""
    return F.try_divide(dot(a, b), l2_norm(a) * l2_norm(b))


def is_zero_vector(a: Column | str) -> Column:
    return F.forall(_c(a), lambda x: x == 0.0)
