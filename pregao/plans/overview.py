"""Cheap market-overview figures built on approximate aggregates.

Both use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna for quantiles): partial sketches are built map-side and
merged after the shuffle, so no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.functions.expressions import day_of
from pregao.plans.price_changes import REPORT_DATE, price_change_values
from pregao.sources.tables import read_table

# Relative standard deviation of the distinct-count sketch (well inside 5%).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: relative rank error 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_active_tickers(bars: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """month, rows, active_tickers (approximate distinct tickers with a row that month)."""
    return (bars.filter(F.col("ts").isNotNull())
            .groupBy(F.trunc(day_of("ts"), "month").alias("month"))
            .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                 F.approx_count_distinct("ticker", rsd).cast("long").alias("active_tickers")))


def approx_return_quantiles(bars: DataFrame, fundamentals: DataFrame, as_of=REPORT_DATE,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """sector, tickers, p10, p50, p90 of the one-year price change per sector."""
    values = (price_change_values(bars, as_of)
              .filter((F.col("period") == "1y") & F.col("change_pct").isNotNull())
              .select("ticker", "change_pct"))
    sectors = (fundamentals.filter(F.col("ticker").isNotNull())
               .groupBy("ticker").agg(F.min("sector").alias("sector")))
    q = F.percentile_approx("change_pct", [0.1, 0.5, 0.9], accuracy)
    return (values.join(sectors, "ticker", "left")
            .groupBy("sector")
            .agg(F.count(F.lit(1)).cast("long").alias("tickers"), q.alias("_q"))
            .select("sector", "tickers", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))


def run_approx_active_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate active tickers per month in the history under ``root``."""
    return approx_active_tickers(read_table(spark, root, "price_bars"))


def run_approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate one-year return quantiles per sector under ``root``."""
    return approx_return_quantiles(read_table(spark, root, "price_bars"),
                                   read_table(spark, root, "company_metrics"))
