"""Laws the reports must obey whatever the physical layout of their input."""

from __future__ import annotations

from pyspark.sql import functions as F

from pregao.operators.bars import daily_bars
from pregao.plans.dividend_history import dividend_history
from pregao.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_daily_bars_copy_of_a_row_changes_only_the_count(spark, sf_small):
    bars = read_table(spark, sf_small, "price_bars")
    copies = bars.filter(F.col("ts").isNotNull()).orderBy("ticker", "ts").limit(25)
    base = {(r["ticker"], r["day"]): r for r in daily_bars(bars).collect()}
    more = {(r["ticker"], r["day"]): r for r in daily_bars(bars.unionByName(copies)).collect()}
    assert base.keys() == more.keys()
    copied = {}
    for r in copies.collect():
        key = (r["ticker"], r["ts"].date())
        copied[key] = copied.get(key, 0) + 1
    for key, row in base.items():
        other = more[key]
        assert row.asDict() | {"rows": 0} == other.asDict() | {"rows": 0}
        assert other["rows"] == row["rows"] + copied.get(key, 0)


def test_dividend_history_has_no_gaps(spark, sf_small):
    rows = dividend_history(read_table(spark, sf_small, "dividend_yields"),
                            read_table(spark, sf_small, "dividend_amounts"),
                            read_table(spark, sf_small, "company_metrics"))
    spans = (rows.filter(F.col("scope") == "HISTÓRICO COMPLETO").groupBy("ticker")
             .agg(F.min("year").alias("lo"), F.max("year").alias("hi"),
                  F.count(F.lit(1)).alias("n")))
    assert spans.filter(F.col("hi") != 2024).count() == 0
    assert spans.filter(F.col("n") != F.col("hi") - F.col("lo") + 1).count() == 0
