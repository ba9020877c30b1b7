"""Column expressions shared by the reports.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display texts used by the dashboard reports.
NOT_APPLICABLE = "Fundamento não se aplica!"
LABEL_SEPARATOR = "    -    "
MONEY_PREFIX = "R$ "

# The sector the Graham method excludes, compared exactly as stored.
EXCLUDED_GRAHAM_SECTOR = "Tecnologia da Informação"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def no_negative_zero(x: Column | str) -> Column:
    """Map -0.0 to 0.0 so that a tiny loss never prints as a signed zero.

    Adding +0.0 does it in IEEE arithmetic (-0.0 + 0.0 is +0.0) and refers to
    ``x`` once, which keeps nested expressions small.
    """
    return col(x) + F.lit(0.0)


def round2(x: Column | str) -> Column:
    """Round to two decimals, halves away from zero.

    ``round(x * 100) / 100`` rounds the scaled binary value, which is what a
    double can actually hold; ``round(x, 2)`` would round the shortest
    decimal text instead and disagree on values such as 1.005.
    """
    x = col(x)
    return no_negative_zero(F.round(x * F.lit(100.0)) / F.lit(100.0))


def pct_change(new: Column | str, base: Column | str) -> Column:
    """``round2((new - base) / base * 100)``; NULL when base is 0 or NULL."""
    new, base = col(new), col(base)
    return round2(F.try_divide(new - base, base) * F.lit(100.0))


def rounded_pct_change(last: Column | str, base: Column | str) -> Column:
    """Percentage change of two closes, each rounded to cents first."""
    return pct_change(round2(last), round2(base))


def fixed2(x: Column | str) -> Column:
    """Text with exactly two decimals and no thousands separator; NULL stays NULL."""
    x = col(x)
    return F.when(x.isNotNull(), F.format_string("%.2f", round2(x)))


def signed_pct(x: Column | str, plus_on_zero: bool = True) -> Column:
    """'+1.23%' / '-1.23%'. Zero takes a plus sign only when ``plus_on_zero``.

    The sign is decided on the value rounded to cents, so a tiny loss shows
    as zero rather than as a signed zero.
    """
    x = round2(x)
    positive = (x >= 0) if plus_on_zero else (x > 0)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(positive, F.concat(F.lit("+"), fixed2(x), F.lit("%")))
            .otherwise(F.concat(fixed2(x), F.lit("%"))))


def money(x: Column | str) -> Column:
    """'R$ 12.34'; NULL stays NULL."""
    return F.concat(F.lit(MONEY_PREFIX), fixed2(x))


def company_label(ticker: Column | str, name: Column | str) -> Column:
    """'TICK3    -    Company'; NULL when either part is NULL."""
    return F.concat(col(ticker), F.lit(LABEL_SEPARATOR), col(name))


def graham_number(eps: Column | str, bvps: Column | str) -> Column:
    """Graham fair value ``round2(sqrt(22.5 * eps * bvps))``."""
    return round2(F.sqrt(F.lit(22.5) * col(eps) * col(bvps)))


def day_of(ts: Column | str) -> Column:
    """Calendar day of a wall-clock timestamp."""
    return F.to_date(col(ts))


def ntz_literal(value: dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal (midnight for a date), independent of any time zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Epoch seconds to a UTC wall-clock TIMESTAMP_NTZ, independent of the session zone."""
    return F.timestamp_add("SECOND", col(seconds).cast("long"),
                          F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def bar_order(prefix: str = "") -> Column:
    """Ordering key of a price bar: latest ts, then greatest values; NULL lowest.

    ``max`` over this struct picks one bar deterministically among rows that
    share a timestamp.
    """
    names = ["ts", "close", "open", "high", "low", "volume", "adjusted_close"]
    return F.struct(*[F.col(f"{prefix}{n}").alias(n) for n in names])


def year_range(lo: Column | str, hi: Column | str) -> Column:
    """Inclusive list of years; empty when lo > hi (``sequence`` would count down)."""
    lo, hi = col(lo), col(hi)
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))
