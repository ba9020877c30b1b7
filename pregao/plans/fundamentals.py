"""Fundamentals-side views: a sector overview of the snapshot and yearly
income totals from the income-statement payloads.

Both feed dashboard tiles next to the valuations: the overview compares a
stock's multiples with its sector, and the yearly totals show whether a
company's profit is growing before its Graham or Barsi price is trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregao.functions.expressions import pct_change, round2
from pregao.sources.company_data import parse_income_statements
from pregao.sources.tables import read_table

MEDIAN_ACCURACY = 10000


def sector_overview(fundamentals: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """sector, companies, tickers, median_pe, median_pb, median_dividend_yield, market_cap.

    Distinct snapshot rows are grouped by the sector text as stored (NULL is
    its own group). Medians are approximate sketches merged across
    partitions and skip NULL and non-positive multiples, which carry no
    valuation meaning.
    """
    rows = fundamentals.distinct()

    def positive(c: str) -> F.Column:
        return F.when(F.col(c) > 0, F.col(c))
    return (rows.groupBy("sector")
            .agg(F.countDistinct("company_id").cast("long").alias("companies"),
                 F.countDistinct("ticker").cast("long").alias("tickers"),
                 F.percentile_approx(positive("pe"), 0.5, accuracy).alias("median_pe"),
                 F.percentile_approx(positive("pb"), 0.5, accuracy).alias("median_pb"),
                 F.percentile_approx(F.col("dividend_yield"), 0.5, accuracy)
                 .alias("median_dividend_yield"),
                 F.sum("market_cap").alias("market_cap")))


def annual_income(statements: DataFrame) -> DataFrame:
    """ticker, year, quarters, net_revenue, net_income, net_margin_pct, income_growth_pct.

    Quarter rows are first made unique per ticker, year and quarter (the
    greatest figures win), then summed per year. The growth compares with
    the ticker's previous reported year, in a window over at most one row
    per year.
    """
    quarters = (statements.filter(F.col("year").isNotNull() & F.col("quarter").isNotNull())
                .groupBy("ticker", "year", "quarter")
                .agg(F.max("net_revenue").alias("net_revenue"),
                     F.max("net_income").alias("net_income")))
    # A year holds a handful of quarters; adding them in quarter order makes
    # the sums independent of partitioning.
    per_year = (quarters.groupBy("ticker", "year")
                .agg(F.array_sort(F.collect_list(
                    F.struct("quarter", "net_revenue", "net_income"))).alias("_q")))

    def ordered_sum(field: str) -> F.Column:
        total = F.aggregate("_q", F.lit(None).cast("double"), lambda acc, q: F.when(
            q[field].isNull(), acc).otherwise(F.coalesce(acc, F.lit(0.0)) + q[field]))
        return total.alias(field)
    years = per_year.select("ticker", "year", F.size("_q").cast("long").alias("quarters"),
                            ordered_sum("net_revenue"), ordered_sum("net_income"))
    w = Window.partitionBy("ticker").orderBy("year")
    previous = F.lag("net_income").over(w)
    return years.select(
        "ticker", "year", "quarters", "net_revenue", "net_income",
        round2(F.try_divide(F.col("net_income"), F.col("net_revenue")) * 100)
        .alias("net_margin_pct"),
        F.when(previous > 0, pct_change(F.col("net_income"), previous))
        .alias("income_growth_pct"))


def run_sector_overview(spark: SparkSession, root: str) -> DataFrame:
    """Sector overview of the fundamentals snapshot under ``root``."""
    return sector_overview(read_table(spark, root, "company_metrics"))


def run_annual_income(spark: SparkSession, root: str) -> DataFrame:
    """Yearly income totals from the newest income payloads under ``root``."""
    return annual_income(parse_income_statements(read_table(spark, root, "ticker_payloads")))
