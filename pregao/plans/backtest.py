"""Price-change back-test: one- and one-year changes replayed at every month end.

For each month end ``m`` only days up to ``m`` count. Instead of running the
report once per month end, every daily close is sent to the (at most 13)
month ends whose trailing year contains it, with one bounded ``explode``;
one aggregation on ``(as_of, ticker)`` then yields each month end's last
close and period bases. No join, and the fan-out is fixed per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.functions.expressions import rounded_pct_change
from pregao.functions.periods import add_months
from pregao.operators.bars import daily_closes, since
from pregao.sources.tables import read_table

FIRST_AS_OF = dt.date(2020, 1, 31)
LAST_AS_OF = dt.date(2024, 12, 31)


def price_changes_backtest(bars: DataFrame, first_as_of: dt.date = FIRST_AS_OF,
                           last_as_of: dt.date = LAST_AS_OF) -> DataFrame:
    """as_of, ticker, last_close, change_1m, change_1y for every month end."""
    daily = daily_closes(since(bars, add_months(first_as_of, -12)))
    ends = F.transform(F.sequence(F.lit(0), F.lit(12)),
                       lambda k: F.last_day(F.add_months(F.col("day"), k)))
    fanned = (daily.filter(F.col("day") <= F.lit(last_as_of))
              .select("ticker", "day", "close", F.explode(ends).alias("as_of"))
              .filter((F.col("as_of") >= F.lit(first_as_of))
                      & (F.col("as_of") <= F.lit(last_as_of))
                      & (F.col("day") >= F.add_months("as_of", -12))))
    month_start = F.add_months("as_of", -1)
    agg = (fanned.groupBy("as_of", "ticker")
           .agg(F.max_by("close", "day").alias("last_close"),
                F.min_by("close", F.when(F.col("day") >= month_start, F.col("day")))
                .alias("_base_1m"),
                F.min_by("close", "day").alias("_base_1y")))
    return agg.select("as_of", "ticker", "last_close",
                      rounded_pct_change("last_close", "_base_1m").alias("change_1m"),
                      rounded_pct_change("last_close", "_base_1y").alias("change_1y"))


def run_price_changes_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Month-end replay (2020-01 to 2024-12) over the history under ``root``."""
    return price_changes_backtest(read_table(spark, root, "price_bars"))
