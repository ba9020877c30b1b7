"""Building blocks over stored price bars.

Price history is skewed: one index ticker holds a large share of all rows as
intraday snapshots. Every operator here therefore aggregates on
``(ticker, day)`` or ``(ticker, ts)`` first, with map-side partial
aggregation, and only then groups by ticker alone, when each ticker has at
most one row per day left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pregao.functions.expressions import bar_order, day_of, ntz_literal
from pregao.schemas import BAR_VALUES
from pregao.session import stored

BAR_COLUMNS = ["ticker", "ts", *BAR_VALUES]


def with_day(bars: DataFrame) -> DataFrame:
    """Bars with a non-NULL ts and their calendar ``day``."""
    return bars.filter(F.col("ts").isNotNull()).withColumn("day", day_of("ts"))


def since(bars: DataFrame, first_day: dt.date | None) -> DataFrame:
    """Keep bars from ``first_day`` on, as a ts predicate Parquet can push down."""
    if first_day is None:
        return bars
    return bars.filter(F.col("ts") >= ntz_literal(first_day))


def daily_bars(bars: DataFrame) -> DataFrame:
    """One bar per ticker and day: the day's latest bar, ties broken by values.

    Columns: ticker, day, ts, open, high, low, close, volume, adjusted_close, rows.
    """
    best = (with_day(bars)
            .groupBy("ticker", "day")
            .agg(F.max(bar_order()).alias("b"), F.count(F.lit(1)).alias("rows")))
    return best.select("ticker", "day", *[F.col(f"b.{c}").alias(c) for c in ["ts", *BAR_VALUES]],
                       "rows")


def daily_closes(bars: DataFrame) -> DataFrame:
    """ticker, day, close: the close of each ticker's latest bar of the day."""
    return (with_day(bars)
            .groupBy("ticker", "day")
            .agg(F.max(F.struct("ts", "close")).getField("close").alias("close")))


def latest_close_bars(bars: DataFrame) -> DataFrame:
    """ticker, ts, close of the ticker's bar with the greatest ts, then close."""
    best = (bars.filter(F.col("ts").isNotNull())
            .groupBy("ticker").agg(F.max(F.struct("ts", "close")).alias("b")))
    return best.select("ticker", "b.ts", "b.close")


def latest_close_per_ticker(bars: DataFrame) -> DataFrame:
    """ticker, close: close of the ticker's bar with the greatest ts, then close."""
    return latest_close_bars(bars).select("ticker", "close")


def rows_at_latest_ts(bars: DataFrame) -> DataFrame:
    """Every bar at its ticker's greatest ts, ties and repeats kept.

    The per-ticker maximum is stored first, so its size is known before the join
    and the bars need no shuffle while it is small. If it is not, the join on
    ``(ticker, ts)`` spreads the hot ticker's rows over many partitions.
    """
    valid = bars.filter(F.col("ts").isNotNull())
    newest = stored(valid.groupBy("ticker").agg(F.max("ts").alias("ts")), "newest")
    return valid.join(newest, ["ticker", "ts"], "left_semi").select(*BAR_COLUMNS)


def ranked_days(daily: DataFrame, first_day: dt.date, name: str = "recency") -> DataFrame:
    """Number each ticker's days on or after ``first_day`` from the latest (1 = latest)."""
    w = Window.partitionBy("ticker").orderBy(F.col("day").desc())
    return (daily.filter(F.col("day") >= F.lit(first_day))
            .withColumn(name, F.row_number().over(w).cast("long")))


def with_recency(daily: DataFrame, first_day: dt.date, name: str = "recency") -> DataFrame:
    """Add ``name``: the day's number from the latest among days on or after
    ``first_day`` (1 = latest), NULL for older days. Keeps every row, so one
    pass serves both recent-session and calendar periods."""
    recent = F.when(F.col("day") >= F.lit(first_day), F.col("day"))
    w = Window.partitionBy("ticker").orderBy(recent.desc_nulls_last())
    return daily.withColumn(name, F.when(recent.isNotNull(), F.row_number().over(w).cast("long")))


def last_n_days(daily: DataFrame, first_day: dt.date, n: int) -> DataFrame:
    """The ``n`` latest days per ticker on or after ``first_day`` (top-k per group)."""
    return ranked_days(daily, first_day).filter(F.col("recency") <= n)
