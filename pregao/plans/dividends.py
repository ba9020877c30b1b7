"""Dividend-table reports: history span, five-year mean and duplicate ticker-years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pregao.operators.dividends import dividend_duplicates, dividend_span, mean_dividend
from pregao.sources.tables import read_table

CURRENT_YEAR = 2024


def run_dividend_span(spark: SparkSession, root: str) -> DataFrame:
    """First/last dividend year and span class per ticker under ``root``."""
    return dividend_span(read_table(spark, root, "dividend_amounts"))


def run_mean_dividend(spark: SparkSession, root: str) -> DataFrame:
    """Five-year mean dividend per share (2020-2024) per ticker under ``root``."""
    return mean_dividend(read_table(spark, root, "dividend_amounts"), CURRENT_YEAR)


def run_dividend_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Ticker-years stored more than once in either dividend table under ``root``."""
    return dividend_duplicates(read_table(spark, root, "dividend_amounts"),
                               read_table(spark, root, "dividend_yields"))
