"""Checks of one provider feed against another, before reports rely on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.functions.expressions import day_of
from pregao.operators.bars import latest_close_per_ticker
from pregao.session import stored
from pregao.sources.quotes import parse_quote_headers
from pregao.sources.screener import newest_snapshot, screener_elements
from pregao.sources.tables import read_table

YIELD_TOLERANCE = 0.5


def dividend_consistency(amounts: DataFrame, yields: DataFrame, bars: DataFrame,
                         tolerance: float = YIELD_TOLERANCE) -> DataFrame:
    """Ticker-years whose stored yield is far from the one their amount implies.

    The implied yield is the amount over the latest close; the tolerance is a share
    of it, wide enough for price moves since the dividend year.
    """
    def yearly(table: DataFrame, value: str) -> DataFrame:
        return table.groupBy("ticker", F.col("year").cast("long").alias("year")).agg(
            F.max(value).alias(value))

    closes = latest_close_per_ticker(bars).where("close > 0")
    implied = F.col("amount") / F.col("close") * 100
    return (yearly(amounts, "amount").join(yearly(yields, "yield_pct"), ["ticker", "year"])
            .join(closes, "ticker").withColumn("implied_yield_pct", implied)
            .where(F.abs(F.col("yield_pct") - F.col("implied_yield_pct"))
                   > tolerance * F.abs("implied_yield_pct"))
            .select("ticker", "year", "close", "amount", "yield_pct", "implied_yield_pct"))


def quote_vs_history(payloads: DataFrame, bars: DataFrame) -> DataFrame:
    """Each ticker's newest quoted price beside its latest stored close.

    Tickers without stored bars stay, with NULLs: their history is missing.
    """
    quoted = (parse_quote_headers(payloads, keep=("ticker", "fetched_at")).groupBy("ticker")
              .agg(F.max(F.struct("fetched_at", "payload_id", "regular_market_price")).alias("q")))
    stored = (bars.where("ts IS NOT NULL").groupBy("ticker")
              .agg(F.max(F.struct("ts", "close")).alias("b")))
    difference = F.col("quote_price") - F.col("last_close")
    return (quoted.join(stored, "ticker", "left")
            .select("ticker", day_of("q.fetched_at").alias("quote_day"),
                    F.col("q.regular_market_price").alias("quote_price"),
                    day_of("b.ts").alias("last_day"), F.col("b.close").alias("last_close"))
            .select("*", difference.alias("difference"),
                    (difference / F.nullif("last_close", F.lit(0.0)) * 100).alias("difference_pct"),
                    F.datediff("quote_day", "last_day").cast("long").alias("days_behind")))


def snapshot_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What a new fundamentals snapshot adds, removes or changes, per ticker.

    A column has changed when its distinct values over the ticker's rows differ;
    NULL counts as a value. An empty new snapshot replaces nothing: no rows.
    """
    columns = [c for c in old.columns if c != "ticker"]
    numbers = {name for name, dtype in old.dtypes if dtype == "double"}

    def side(rows: DataFrame, is_new: bool) -> DataFrame:
        # Adding zero makes -0 and 0 one value.
        values = [(F.col(c) + 0.0 if c in numbers else F.col(c)).alias(c) for c in columns]
        return rows.where("ticker IS NOT NULL").select("ticker", F.lit(is_new).alias("is_new"), *values)

    def values_of(column: str, is_new: bool) -> Column:
        value = F.when(F.col("is_new") == is_new, F.struct(column))
        return F.array_sort(F.collect_set(value)).alias(f"{column}_{is_new}")

    grouped = side(old, False).union(side(new, True)).distinct().groupBy("ticker").agg(
        F.min("is_new").alias("added"), (~F.max("is_new")).alias("removed"),
        *[values_of(c, is_new) for c in columns for is_new in (False, True)])
    changed = F.array_compact(F.array(*[
        F.when(F.col(f"{c}_False") != F.col(f"{c}_True"), F.lit(c)) for c in columns]))
    one_sided = F.col("added") | F.col("removed")
    rows = grouped.select("ticker", "added", "removed", F.when(
        one_sided, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"))
    status = (F.when(F.col("added"), "added").when(F.col("removed"), "removed")
              .when(F.size("changed_columns") > 0, "changed").otherwise("same"))
    return rows.where(F.lit(not new.isEmpty())).select("ticker", status.alias("status"), "changed_columns")


def run_dividend_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Compare the stored dividend tables under ``root``."""
    return dividend_consistency(*[read_table(spark, root, name) for name in (
        "dividend_amounts", "dividend_yields", "price_bars")])


def run_quote_vs_history(spark: SparkSession, root: str) -> DataFrame:
    """Compare the quote payloads under ``root`` with the stored history."""
    return quote_vs_history(read_table(spark, root, "quote_payloads"),
                            read_table(spark, root, "price_bars"))


def run_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Compare the stored snapshot under ``root`` with the newest screener run."""
    elements = stored(screener_elements(read_table(spark, root, "screener_pages")), "elements")
    return snapshot_changes(read_table(spark, root, "company_metrics"),
                            stored(newest_snapshot(elements), "snapshot"))
