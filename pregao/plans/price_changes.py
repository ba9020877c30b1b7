"""Price-change reports: latest close and returns over six look-back periods.

Plan shape (one scan of the history):

    bars -> one close per (ticker, day)       partial + final aggregate
         -> per ticker: last close; for every calendar period the close of
            the earliest day on or after its cutoff (``min_by`` over a day
            that is NULL outside the period); the days since the one-month
            cutoff, newest first, for the five-session base
                                               one aggregate, no window, no self-joins

The base of a period is the first close inside it, not the last one before
it, and a period has no upper bound; so all periods share the last close.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.functions.expressions import rounded_pct_change, signed_pct
from pregao.functions.periods import as_date, calendar_periods
from pregao.operators.bars import daily_closes
from pregao.operators.companies import ticker_labels
from pregao.sources.tables import read_table

REPORT_DATE = dt.date(2024, 12, 31)
SESSIONS = 5


def period_endpoints(bars: DataFrame, as_of: dt.date, sessions: int = SESSIONS) -> DataFrame:
    """One row per ticker with a bar: last day/close and every period's base day/close.

    The five-session base is the earliest of the ticker's last ``sessions``
    days on or after the one-month cutoff.
    """
    periods = calendar_periods(as_of)
    month_cutoff = periods[0].cutoff
    daily = daily_closes(bars)
    # Days on or after the one-month cutoff, newest first. One row per day, so
    # the list is bounded by the sessions in that span (about 22 for a
    # current as_of), never by the number of bars.
    recent = F.when(F.col("day") >= F.lit(month_cutoff), F.struct("day", "close"))
    aggs = [F.max("day").alias("last_day"),
            F.max_by("close", "day").alias("last_close"),
            F.sort_array(F.collect_list(recent), asc=False).alias("_recent")]
    for p in periods:
        inside = F.when(F.col("day") >= F.lit(p.cutoff), F.col("day"))
        aggs += [F.min(inside).alias(f"base_day_{p.code}"),
                 F.min_by("close", inside).alias(f"base_close_{p.code}")]
    ends = daily.groupBy("ticker").agg(*aggs)
    five = F.element_at("_recent", F.least(F.size("_recent"), F.lit(sessions)))
    return (ends.withColumn("_five", F.when(F.size("_recent") > 0, five))
            .withColumn("base_day_5d", F.col("_five.day"))
            .withColumn("base_close_5d", F.col("_five.close"))
            .drop("_recent", "_five"))


def _codes() -> list[str]:
    return ["5d", "1m", "6m", "ytd", "1y", "5y"]


def price_change_values(bars: DataFrame, as_of: dt.date | str = REPORT_DATE) -> DataFrame:
    """Typed price changes: one row per ticker and period in which it has a day."""
    as_of = as_date(as_of)
    ends = period_endpoints(bars, as_of)
    rows = F.array(*[
        F.struct(F.lit(code).alias("period"),
                 F.col(f"base_day_{code}").alias("base_day"),
                 F.col(f"base_close_{code}").alias("base_close"))
        for code in _codes()])
    return (ends.select("ticker", "last_day", "last_close", F.inline(rows))
            .filter(F.col("base_day").isNotNull())
            .select("ticker", "period", "base_day", "base_close", "last_day", "last_close",
                    rounded_pct_change("last_close", "base_close").alias("change_pct")))


def price_changes(bars: DataFrame, fundamentals: DataFrame,
                  as_of: dt.date | str = REPORT_DATE) -> DataFrame:
    """Dashboard price changes: ticker, price, six '+1.23%' texts and the label.

    Every ticker with a bar appears, however stale; a ticker missing from the
    fundamentals keeps a NULL label.
    """
    as_of = as_date(as_of)
    ends = period_endpoints(bars, as_of)
    # Numbers first, display text in a second projection over plain columns.
    numbers = ends.select("ticker", F.col("last_close").alias("price"),
                          *[rounded_pct_change("last_close", f"base_close_{code}")
                            .alias(f"_c_{code}") for code in _codes()])
    report = numbers.select("ticker", "price",
                            *[signed_pct(f"_c_{code}").alias(f"change_{code}")
                              for code in _codes()])
    return (report.join(ticker_labels(fundamentals), "ticker", "left")
            .select("ticker", "price", "change_5d", "change_1m", "change_6m", "change_ytd",
                    "change_1y", "change_5y", "label"))


def run_price_changes(spark: SparkSession, root: str,
                      as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Price-change report over the tables stored under ``root``."""
    return price_changes(read_table(spark, root, "price_bars"),
                         read_table(spark, root, "company_metrics"), as_of)


def run_price_change_values(spark: SparkSession, root: str,
                            as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Typed price changes over the tables stored under ``root``."""
    return price_change_values(read_table(spark, root, "price_bars"), as_of)
