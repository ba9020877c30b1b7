"""Risk beside return: one-year risk per ticker and a back-test of the ceiling price."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregao.functions.expressions import ntz_literal
from pregao.operators.bars import daily_closes, since
from pregao.sources.tables import read_table

INDEX_TICKER = "ZZZZ11"
FIRST_DAY, LAST_DAY = dt.date(2023, 12, 31), dt.date(2024, 12, 31)
SESSIONS_PER_YEAR = 252
BUY_YEARS = range(2019, 2024)
TARGET_PCT = 6.0


def until(bars: DataFrame, last_day: dt.date) -> DataFrame:
    """Keep bars up to the end of ``last_day``."""
    return bars.where(F.col("ts") < ntz_literal(last_day + dt.timedelta(days=1)))


def risk_profile(bars: DataFrame, index: str = INDEX_TICKER, first_day: dt.date = FIRST_DAY,
                 last_day: dt.date = LAST_DAY) -> DataFrame:
    """Yearly volatility, deepest fall and beta against ``index`` per ticker.

    Beta pairs each return with the index's return between the same two days.
    """
    daily = daily_closes(until(since(bars, first_day), last_day)).where("close > 0")
    by_day = Window.partitionBy("ticker").orderBy("day")
    steps = daily.select("ticker", "day", "close", F.lag("day").over(by_day).alias("day_before"),
                         F.lag("close").over(by_day).alias("close_before"),
                         F.max("close").over(by_day).alias("high"))
    # At most one row per day of the period, so its size is bounded.
    levels = F.broadcast(daily.where(F.col("ticker") == index).select(
        F.col("day").alias("index_day"), F.col("close").alias("level")))
    before = levels.select(F.col("index_day").alias("index_before"), F.col("level").alias("level_before"))
    paired = (steps.join(levels, F.col("day") == F.col("index_day"), "left")
              .join(F.broadcast(before), F.col("day_before") == F.col("index_before"), "left")
              .select("ticker", (F.col("close") / F.col("close_before") - 1).alias("step"),
                      (F.col("level") / F.col("level_before") - 1).alias("index_step"),
                      ((F.col("high") - F.col("close")) / F.col("high") * 100).alias("fall")))
    return paired.groupBy("ticker").agg(
        F.count("step").alias("returns"),
        (F.stddev_samp("step") * math.sqrt(SESSIONS_PER_YEAR) * 100).alias("volatility_pct"),
        F.max("fall").alias("max_drawdown_pct"),
        (F.covar_samp("step", "index_step")
         / F.nullif(F.var_samp("index_step"), F.lit(0.0))).alias("beta"))


def barsi_backtest(bars: DataFrame, amounts: DataFrame, buy_years: range = BUY_YEARS,
                   target_pct: float = TARGET_PCT) -> DataFrame:
    """Next-year returns of stocks bought at year end, within their ceiling or above it.

    A ticker's ceiling for a year uses only dividends stored up to that year.
    """
    year = F.year("ts").cast("long")
    period = until(since(bars, dt.date(buy_years[0], 1, 1)), dt.date(buy_years[-1] + 1, 12, 31))
    closes = (period.groupBy("ticker", year.alias("buy_year"))
              .agg(F.max(F.struct("ts", "close")).getField("close").alias("close")).where("close > 0"))
    following = Window.partitionBy("ticker").orderBy("buy_year")
    held = (closes.withColumns({"next_year": F.lead("buy_year").over(following),
                                "next_close": F.lead("close").over(following)})
            .where("next_year = buy_year + 1"))
    # One entry per year and ticker, however many rows repeat it.
    paid = (amounts.groupBy("ticker", F.col("year").cast("long").alias("year"))
            .agg(F.coalesce(F.max("amount"), F.lit(0.0)).alias("amount")).groupBy("ticker")
            .agg(F.map_from_entries(F.collect_list(F.struct("year", "amount"))).alias("paid")))

    def paid_in(offset: int) -> Column:
        return F.coalesce(F.try_element_at("paid", F.col("buy_year") + offset), F.lit(0.0))

    known = F.filter(F.map_keys("paid"), lambda y: y <= F.col("buy_year"))
    ceiling = F.col("five_year_sum") / 5 / (target_pct / 100)
    gain = (F.col("next_close") + paid_in(1) - F.col("close")) / F.col("close") * 100
    return (held.join(paid, "ticker").where(F.array_max(known) - F.array_min(known) >= 5)
            .withColumn("five_year_sum", sum((paid_in(k) for k in range(-3, 1)), paid_in(-4)))
            .where("five_year_sum > 0")
            .select("buy_year", (F.col("close") <= ceiling).alias("within_ceiling"), gain.alias("gain"))
            .groupBy("buy_year", "within_ceiling")
            .agg(F.count("*").alias("tickers"), F.count_if(F.col("gain") > 0).alias("winners"),
                 F.avg("gain").alias("mean_return_pct")))


def run_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Risk of every ticker in the stored history under ``root``."""
    return risk_profile(read_table(spark, root, "price_bars"))


def run_barsi_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Back-test the ceiling price over the tables under ``root``."""
    return barsi_backtest(read_table(spark, root, "price_bars"),
                          read_table(spark, root, "dividend_amounts"))
