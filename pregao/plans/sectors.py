"""Daily price index per sector: did a stock move with its sector or on its own?"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregao.operators.bars import daily_closes
from pregao.sources.tables import read_table


def _accented() -> dict[str, str]:
    """Every character that is a letter with combining marks, and that letter."""
    out = {}
    for char in map(chr, range(0xC0, min(sys.maxunicode, 0xFFFF))):
        base, *marks = unicodedata.normalize("NFD", char)
        if marks and all(unicodedata.category(m) == "Mn" for m in marks):
            out[char] = base
    return out


def plain_text(text: Column | str) -> Column:
    """Lower case, without accents and surrounding white space."""
    accented = _accented()
    bare = F.translate(F.lower(text), "".join(accented), "".join(accented.values()))
    return F.regexp_replace(F.regexp_replace(bare, r"\p{Mn}+", ""), r"(?U)^\s+|\s+$", "")


def sector_indices(bars: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """``sector``, ``day``, ``tickers``, ``return_pct``, ``level``, from 100 before the first day.

    Each day, all of a sector's tickers with a return weigh the same. Tickers without a
    sector form a group of their own (NULL).
    """
    by_day = Window.partitionBy("ticker").orderBy("day")
    steps = (daily_closes(bars).where("close > 0")
             .withColumn("step", F.col("close") / F.lag("close").over(by_day) - 1)
             .where("step IS NOT NULL"))
    sectors = fundamentals.where("ticker IS NOT NULL").groupBy("ticker").agg(
        F.min(plain_text("sector")).alias("sector"))
    daily = (steps.join(sectors, "ticker", "left").groupBy("sector", "day")
             .agg(F.count("*").alias("tickers"), F.avg("step").alias("step")))
    # One row per sector and day: a partition is as long as the calendar.
    so_far = Window.partitionBy("sector").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("sector", "day", "tickers", (F.col("step") * 100).alias("return_pct"),
                        (F.product(F.col("step") + 1).over(so_far) * 100).alias("level"))


def run_sector_indices(spark: SparkSession, root: str) -> DataFrame:
    """Indices of all sectors over the stored history under ``root``."""
    return sector_indices(read_table(spark, root, "price_bars"),
                          read_table(spark, root, "company_metrics"))
