"""Dividend history: yearly yield and amount per ticker, gaps shown as zero.

Years run from the ticker's first year in the yield table through the
current year. Instead of a year spine left-joined twice, the spine rows and
both tables' rows are tagged, unioned and grouped once on ``(ticker, year)``
(one shuffle); a series is 0 for a year without rows and NULL when all its
rows are NULL. Every row appears with the full-history scope, and the last
five years again with the recent scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.functions.expressions import year_range
from pregao.operators.companies import ticker_labels
from pregao.sources.tables import read_table

CURRENT_YEAR = 2024
RECENT_YEARS = 5
# Scope labels of the dashboard's dividend charts.
SCOPE_FULL = "HISTÓRICO COMPLETO"
SCOPE_RECENT = "HISTÓRICO ÚLTIMOS 5 ANOS"


def is_src(tag: str) -> F.Column:
    return F.col("_src") == tag


def _series(value_rows: DataFrame, value: str, tag: str) -> DataFrame:
    return value_rows.select("ticker", F.col("year").cast("long").alias("year"),
                             F.lit(tag).alias("_src"), F.col(value).alias("_v"))


def dividend_history(yields: DataFrame, amounts: DataFrame, fundamentals: DataFrame,
                     current_year: int = CURRENT_YEAR) -> DataFrame:
    """ticker, label, year, yield_pct, amount, scope."""
    labels = ticker_labels(fundamentals)
    firsts = (yields.groupBy("ticker").agg(F.min("year").cast("long").alias("_first"))
              .join(labels, "ticker"))
    spine = firsts.select("ticker",
                          F.explode(year_range("_first", F.lit(current_year).cast("long")))
                          .alias("year"),
                          F.lit("spine").alias("_src"), F.lit(None).cast("double").alias("_v"))
    in_range = F.col("year") <= current_year
    tagged = (spine
              .unionByName(_series(yields.filter(in_range), "yield_pct", "yield"))
              .unionByName(_series(amounts.filter(in_range), "amount", "amount")))
    years = (tagged.groupBy("ticker", "year")
             .agg(F.max(is_src("spine")).alias("_in_spine"),
                  F.max(is_src("yield")).alias("_has_yield"),
                  F.max(F.when(is_src("yield"), F.col("_v"))).alias("_yield"),
                  F.max(is_src("amount")).alias("_has_amount"),
                  F.max(F.when(is_src("amount"), F.col("_v"))).alias("_amount"))
             .filter(F.col("_in_spine")))
    filled = years.select(
        "ticker", "year",
        F.when(F.col("_has_yield"), F.col("_yield")).otherwise(F.lit(0.0)).alias("yield_pct"),
        F.when(F.col("_has_amount"), F.col("_amount")).otherwise(F.lit(0.0)).alias("amount"))
    scopes = F.array_compact(F.array(
        F.lit(SCOPE_FULL),
        F.when(F.col("year") >= current_year - RECENT_YEARS + 1, F.lit(SCOPE_RECENT))))
    return (filled.join(labels, "ticker")
            .select("ticker", "label", "year", "yield_pct", "amount",
                    F.explode(scopes).alias("scope")))


def run_dividend_history(spark: SparkSession, root: str,
                         current_year: int = CURRENT_YEAR) -> DataFrame:
    """Dividend history over the tables stored under ``root``."""
    return dividend_history(read_table(spark, root, "dividend_yields"),
                            read_table(spark, root, "dividend_amounts"),
                            read_table(spark, root, "company_metrics"), current_year)
