"""Company dimension built from the fundamentals snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.functions.expressions import company_label


def ticker_labels(fundamentals: DataFrame) -> DataFrame:
    """ticker, label: 'TICK3    -    Company' with the smallest non-NULL name.

    One row per listed ticker; the label is NULL when the ticker has no name.
    """
    return (fundamentals.filter(F.col("ticker").isNotNull())
            .groupBy("ticker")
            .agg(F.min("company_name").alias("company_name"))
            .select("ticker", company_label("ticker", "company_name").alias("label")))


def ticker_universe(fundamentals: DataFrame) -> DataFrame:
    """ticker, companies, rows: distinct tickers with their company and row counts."""
    return (fundamentals.filter(F.col("ticker").isNotNull())
            .groupBy("ticker")
            .agg(F.countDistinct("company_id").cast("long").alias("companies"),
                 F.count(F.lit(1)).cast("long").alias("rows")))
