"""Column expressions: rounding, display text, dates and periods."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pregao.functions import expressions as X
from pregao.functions.periods import add_months, calendar_periods


def _one(spark, expr, value, dtype="double"):
    df = spark.createDataFrame([(value,)], f"x {dtype}")
    return df.select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("value,expected", [
    (1.004, 1.0), (1.006, 1.01), (-1.006, -1.01), (2.5, 2.5), (374.3386, 374.34),
    (-0.001, 0.0), (None, None), (23.450000762939453, 23.45)])
def test_round2(spark, value, expected):
    got = _one(spark, X.round2, value)
    assert got == expected
    if expected == 0.0:
        assert str(got) == "0.0"  # never a negative zero


@pytest.mark.parametrize("value,expected", [
    (12.0, "12.00"), (1234567.891, "1234567.89"), (0.005, "0.01"), (None, None),
    (-0.004, "0.00")])
def test_fixed2(spark, value, expected):
    assert _one(spark, X.fixed2, value) == expected


@pytest.mark.parametrize("value,plus_on_zero,expected", [
    (1.234, True, "+1.23%"), (-1.235, True, "-1.24%"), (0.0, True, "+0.00%"),
    (0.0, False, "0.00%"), (-0.0001, True, "+0.00%"), (None, True, None)])
def test_signed_pct(spark, value, plus_on_zero, expected):
    assert _one(spark, lambda c: X.signed_pct(c, plus_on_zero), value) == expected


def test_rounded_pct_change_rounds_closes_first(spark):
    df = spark.createDataFrame([(1.006, 1.004), (5.0, 0.0), (0.0, 0.0), (5.0, None)],
                               "last double, base double")
    got = [r[0] for r in df.select(X.rounded_pct_change("last", "base")).collect()]
    assert got == [1.0, None, None, None]


def test_company_label_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("AAAA3", "Alfa SA"), ("BBBB4", None)], "t string, n string")
    got = [r[0] for r in df.select(X.company_label("t", "n")).collect()]
    assert got == ["AAAA3    -    Alfa SA", None]


def test_graham_number(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 20.0)], "e double, b double")
    assert [r[0] for r in df.select(X.graham_number("e", "b")).collect()] == [4.74, 30.0]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def test_from_epoch_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = _one(spark, X.from_epoch_seconds, 1700000000, "bigint")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == dt.datetime(2023, 11, 14, 22, 13, 20)


def test_year_range_is_empty_when_reversed(spark):
    df = spark.createDataFrame([(2020, 2022), (2025, 2024)], "lo bigint, hi bigint")
    got = [r[0] for r in df.select(X.year_range("lo", "hi")).collect()]
    assert got == [[2020, 2021, 2022], []]


def test_add_months_clamps():
    assert add_months(dt.date(2024, 3, 31), -1) == dt.date(2024, 2, 29)
    assert add_months(dt.date(2024, 2, 29), -12) == dt.date(2023, 2, 28)
    assert add_months(dt.date(2024, 12, 31), -60) == dt.date(2019, 12, 31)


def test_calendar_periods():
    cutoffs = {p.code: p.cutoff for p in calendar_periods(dt.date(2024, 12, 31))}
    assert cutoffs == {"1m": dt.date(2024, 11, 30), "6m": dt.date(2024, 6, 30),
                       "ytd": dt.date(2024, 1, 1), "1y": dt.date(2023, 12, 31),
                       "5y": dt.date(2019, 12, 31)}
