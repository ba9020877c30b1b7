"""Reports over stored price history: cleaned daily bars, latest rows,
per-ticker bounds and quality, the market calendar and trailing statistics.

Each plan aggregates on ``(ticker, day)`` or ``(ticker, ts)`` before it
groups by ticker alone, so a ticker holding a large share of the rows never
lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pregao.functions.expressions import day_of, ntz_literal
from pregao.functions.periods import add_months
from pregao.operators.bars import (
    BAR_COLUMNS, daily_bars, daily_closes, last_n_days, rows_at_latest_ts, with_day)
from pregao.operators.bars import since as since_day
from pregao.schemas import BAR_VALUES, BARS
from pregao.session import materialize, scratch_path
from pregao.sources.store import TableStore
from pregao.sources.tables import read_table

REPORT_DATE = dt.date(2024, 12, 31)
SESSION_CUTOFF = dt.date(2024, 12, 16)
STALE_AFTER_DAYS = 15
TRAILING_SESSIONS = 200
TRADING_DAY_SHARE = 0.10

# Stored form of the cleaned daily history.
DAILY_BARS = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("day", T.DateType())]
    + [f for f in BARS.fields if f.name != "ticker"]
    + [T.StructField("rows", T.LongType())])


def latest_close(bars: DataFrame) -> DataFrame:
    """ticker, day, close: distinct closes (NULL counts) on each ticker's last day.

    Rows are first reduced to distinct ``(ticker, day, close)``; the last-day
    table (one row per ticker) is joined on ``(ticker, day)``.
    """
    distinct = with_day(bars).select("ticker", "day", "close").distinct()
    last = distinct.groupBy("ticker").agg(F.max("day").alias("day"))
    return distinct.join(last, ["ticker", "day"], "left_semi").select("ticker", "day", "close")


def ticker_bounds(bars: DataFrame) -> DataFrame:
    """ticker, first_day, last_day, days, rows (NULL-ts rows count only in rows)."""
    per_day = (bars.withColumn("day", day_of("ts"))
               .groupBy("ticker", "day").agg(F.count(F.lit(1)).alias("_n")))
    return (per_day.groupBy("ticker")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count("day").cast("long").alias("days"),
                 F.sum("_n").cast("long").alias("rows")))


def last_sessions(bars: DataFrame, since: dt.date = SESSION_CUTOFF, n: int = 5) -> DataFrame:
    """ticker, day, recency, close: each ticker's ``n`` latest days on or after ``since``."""
    return (last_n_days(daily_closes(since_day(bars, since)), since, n)
            .select("ticker", "day", "recency", "close"))


def stale_tickers(bars: DataFrame, fundamentals: DataFrame, as_of: dt.date = REPORT_DATE,
                  max_age_days: int = STALE_AFTER_DAYS) -> DataFrame:
    """ticker, last_day, age_days, listed: tickers whose last bar is older than the threshold."""
    limit = as_of - dt.timedelta(days=max_age_days)
    last = (with_day(bars).groupBy("ticker").agg(F.max("day").alias("last_day"))
            .filter(F.col("last_day") < F.lit(limit)))
    listed = (fundamentals.filter(F.col("ticker").isNotNull()).select("ticker").distinct()
              .withColumn("listed", F.lit(True)))
    return (last.join(listed, "ticker", "left")
            .select("ticker", "last_day",
                    F.datediff(F.lit(as_of), F.col("last_day")).cast("long").alias("age_days"),
                    F.coalesce("listed", F.lit(False)).alias("listed")))


def bar_quality(bars: DataFrame) -> DataFrame:
    """Per-ticker counts of repeats, multi-bar days, missing and zero values.

    Rows are first counted per distinct bar (all eight columns, NULLs equal),
    which is the only pass over the raw rows.
    """
    distinct = bars.groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    v = {c: F.col(c) for c in BAR_VALUES}
    all_null = F.lit(True)
    for c in BAR_VALUES:
        all_null = all_null & v[c].isNull()
    n = F.col("_copies")
    per_row = distinct.select(
        "ticker", day_of("ts").alias("day"), n.alias("_copies"),
        F.when(F.col("ts").isNull(), n).otherwise(0).alias("_null_ts"),
        F.when(v["close"].isNull(), n).otherwise(0).alias("_null_close"),
        F.when(all_null, n).otherwise(0).alias("_all_null"),
        F.when(v["close"] == 0, n).otherwise(0).alias("_zero_close"),
        F.when(v["high"] < v["low"], n).otherwise(0).alias("_bad_range"))
    per_day = (per_row.groupBy("ticker", "day")
               .agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
                    *[F.sum(c).alias(c) for c in
                      ["_null_ts", "_null_close", "_all_null", "_zero_close", "_bad_range"]]))
    multi = F.when(F.col("day").isNotNull() & (F.col("_distinct") >= 2), 1).otherwise(0)
    return (per_day.groupBy("ticker")
            .agg(F.sum("_rows").cast("long").alias("rows"),
                 (F.sum("_rows") - F.sum("_distinct")).cast("long").alias("repeated_rows"),
                 F.sum(multi).cast("long").alias("multi_bar_days"),
                 F.sum("_null_ts").cast("long").alias("null_ts"),
                 F.sum("_null_close").cast("long").alias("null_close"),
                 F.sum("_all_null").cast("long").alias("all_null"),
                 F.sum("_zero_close").cast("long").alias("zero_close"),
                 F.sum("_bad_range").cast("long").alias("bad_range")))


def trading_days(bars: DataFrame) -> DataFrame:
    """day, tickers, rows, weekday (ISO, 1 = Monday): the market calendar."""
    per_ticker = (with_day(bars).groupBy("day", "ticker")
                  .agg(F.count(F.lit(1)).alias("_n")))
    return (per_ticker.groupBy("day")
            .agg(F.count(F.lit(1)).cast("long").alias("tickers"),
                 F.sum("_n").cast("long").alias("rows"))
            .withColumn("weekday", (F.weekday("day") + 1).cast("int")))


def missing_sessions(bars: DataFrame, share: float = TRADING_DAY_SHARE) -> DataFrame:
    """ticker, day: trading days strictly inside a ticker's history with no bar.

    A trading day has rows from at least ``share`` of all tickers. Trading
    days are numbered in time order, so two neighbouring days of a ticker show
    by their numbers whether days lie between them, and only those days
    become rows.
    """
    # Distinct ticker-days (bounded by tickers x calendar days) feed several
    # branches; written once so the history is scanned once.
    days = materialize(with_day(bars).select("ticker", "day").distinct())
    universe = days.select(F.countDistinct("ticker")).scalar()
    # One row per calendar day: ``_no`` counts the trading days up to it. The window
    # has one partition, and the calendar bounds its rows whatever the history's size.
    trading = (F.col("_tickers") >= F.lit(share) * universe).cast("int")
    calendar = materialize(
        days.groupBy("day").agg(F.count(F.lit(1)).alias("_tickers"))
        .select("day", trading.alias("_trading"))
        .withColumn("_no", F.sum("_trading").over(
            Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)).cast("int")))
    following = Window.partitionBy("ticker").orderBy("day")
    gaps = (days.join(calendar, "day")
            .select("ticker", (F.col("_no") + 1).alias("_from"),
                    F.lead(F.col("_no") - F.col("_trading")).over(following).alias("_to"))
            .filter(F.col("_from") <= F.col("_to")))
    missing = gaps.select("ticker", F.explode(F.sequence("_from", "_to")).alias("_no"))
    return (missing.join(calendar.filter(F.col("_trading") == 1), "_no")
            .select("ticker", "day"))


def trailing_price_stats(bars: DataFrame, as_of: dt.date = REPORT_DATE,
                         sessions: int = TRAILING_SESSIONS) -> DataFrame:
    """ticker, high_52w, low_52w, avg_200, sessions_200 from stored bars up to ``as_of``."""
    end = as_of + dt.timedelta(days=1)
    daily = daily_closes(bars.filter(F.col("ts") < ntz_literal(end)))
    year_start = add_months(as_of, -12)
    w = Window.partitionBy("ticker").orderBy(F.col("day").desc())
    ranked = daily.withColumn("_k", F.row_number().over(w))
    in_year = F.col("day") >= F.lit(year_start)
    recent = F.col("_k") <= sessions
    return (ranked.groupBy("ticker")
            .agg(F.max(F.when(in_year, F.col("close"))).alias("high_52w"),
                 F.min(F.when(in_year, F.col("close"))).alias("low_52w"),
                 F.avg(F.when(recent, F.col("close"))).alias("avg_200"),
                 F.count(F.when(recent, F.lit(1))).cast("long").alias("sessions_200")))


def daily_history(bars: DataFrame) -> DataFrame:
    """One bar per ticker and day (the day's latest bar) with its row count."""
    return daily_bars(bars)


def ticker_coverage(bars: DataFrame, fundamentals: DataFrame, amounts: DataFrame,
                    yields: DataFrame) -> DataFrame:
    """ticker, in_bars, in_fundamentals, in_amounts, in_yields."""
    flags = ["in_bars", "in_fundamentals", "in_amounts", "in_yields"]
    sources = [bars, fundamentals, amounts, yields]
    tagged = None
    for flag, df in zip(flags, sources):
        part = (df.filter(F.col("ticker").isNotNull()).select("ticker").distinct()
                .select("ticker", *[F.lit(f == flag).alias(f) for f in flags]))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy("ticker").agg(*[F.max(f).alias(f) for f in flags])


# --- runners over stored tables -------------------------------------------

def publish_daily_history(store: TableStore, bars: DataFrame, name: str = "daily_bars") -> int:
    """Write the cleaned daily history as a store table, one folder per month."""
    daily = daily_history(bars).withColumn("month", F.date_format("day", "yyyy-MM"))
    return store.import_partitioned(name, daily, "month")


def publish_latest_bars(store: TableStore, bars: DataFrame, name: str = "latest_bars") -> int:
    """Replace the latest-bars table with every row at each ticker's greatest ts."""
    return store.replace(name, rows_at_latest_ts(bars))


def run_daily_closes(spark: SparkSession, root: str) -> DataFrame:
    """Publish the daily bars (latest bar of each ticker-day) of the history under
    ``root`` as a month-partitioned table and read it back."""
    store = TableStore(spark, scratch_path(spark, "store"))
    publish_daily_history(store, read_table(spark, root, "price_bars"))
    return store.read("daily_bars", DAILY_BARS)


def run_latest_bars(spark: SparkSession, root: str) -> DataFrame:
    """Publish all rows at each ticker's greatest timestamp under ``root``; read them back."""
    store = TableStore(spark, scratch_path(spark, "store"))
    publish_latest_bars(store, read_table(spark, root, "price_bars"))
    return store.read("latest_bars", BARS)


def run_latest_close(spark: SparkSession, root: str) -> DataFrame:
    """Distinct closes on each ticker's last day under ``root``."""
    return latest_close(read_table(spark, root, "price_bars"))


def run_ticker_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First/last day, days and rows per ticker under ``root``."""
    return ticker_bounds(read_table(spark, root, "price_bars"))


def run_last_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Last five sessions since 2024-12-16 per ticker under ``root``."""
    return last_sessions(read_table(spark, root, "price_bars"))


def run_stale_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Tickers without a bar in the 15 days before 2024-12-31 under ``root``."""
    return stale_tickers(read_table(spark, root, "price_bars"),
                         read_table(spark, root, "company_metrics"))


def run_bar_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker quality counts of the history under ``root``."""
    return bar_quality(read_table(spark, root, "price_bars"))


def run_trading_days(spark: SparkSession, root: str) -> DataFrame:
    """Market calendar of the history under ``root``."""
    return trading_days(read_table(spark, root, "price_bars"))


def run_missing_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Trading days missing inside each ticker's history under ``root``."""
    return missing_sessions(read_table(spark, root, "price_bars"))


def run_trailing_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """52-week range and 200-session average per ticker under ``root``."""
    return trailing_price_stats(read_table(spark, root, "price_bars"))


def run_ticker_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which tables list each ticker under ``root``."""
    return ticker_coverage(read_table(spark, root, "price_bars"),
                           read_table(spark, root, "company_metrics"),
                           read_table(spark, root, "dividend_amounts"),
                           read_table(spark, root, "dividend_yields"))

