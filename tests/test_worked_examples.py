"""Reports on a few made-up rows, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pregao.operators import companies, runs
from pregao.plans import backtest, fundamentals, history, operations, prices
from pregao.schemas import (
    BARS, DIVIDEND_AMOUNTS, DIVIDEND_YIELDS, FUNDAMENTALS, INCOME_STATEMENTS, QUOTE_PAYLOADS,
    TICKER_PAYLOADS)

D = dt.date


def at(text):
    return text and dt.datetime.fromisoformat(text)


def bars_df(spark, rows):
    """Rows of ticker, time, close; all other values equal the close."""
    return spark.createDataFrame([(t, at(ts), c, c, c, c, c, c) for t, ts, c in rows], BARS)


def metrics_df(spark, rows):
    return spark.createDataFrame(
        [tuple(row.get(f.name) for f in FUNDAMENTALS.fields) for row in rows], FUNDAMENTALS)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def bars(spark):
    """A trades to the end, with a correction on its last day; B stopped in November."""
    return bars_df(spark, [
        ("A", "2024-12-13 17:00", 9.0), ("A", "2024-12-16 17:00", 10.0), ("A", "2024-12-30 12:00", 11.0),
        ("A", "2024-12-30 17:00", 12.0), ("A", "2024-12-30 17:00", None), ("A", "2024-12-30 12:00", 11.0),
        ("A", None, 99.0), ("B", "2023-12-29 17:00", 8.0), ("B", "2024-11-29 17:00", 4.0),
        ("b", None, 1.0)])


@pytest.fixture(scope="module")
def listed(spark):
    return metrics_df(spark, [{"ticker": "A", "company_id": 1}, {"ticker": "A", "company_id": 2},
                              {"ticker": "A", "company_id": 2}, {"ticker": "a", "company_id": None}, {}])


def test_ticker_universe(listed):
    assert found(companies.ticker_universe(listed)) == [("A", 2, 3), ("a", 0, 1)]


def test_ticker_bounds(bars):
    assert found(history.ticker_bounds(bars)) == [
        ("A", D(2024, 12, 13), D(2024, 12, 30), 3, 7), ("B", D(2023, 12, 29), D(2024, 11, 29), 2, 2),
        ("b", None, None, 0, 1)]


def test_latest_close_keeps_every_close_of_the_last_day(bars):
    last = D(2024, 12, 30)
    assert found(history.latest_close(bars)) == [
        ("A", last, 11.0), ("A", last, 12.0), ("A", last, None), ("B", D(2024, 11, 29), 4.0)]


def test_last_sessions(bars):
    both = [("A", D(2024, 12, 16), 2, 10.0), ("A", D(2024, 12, 30), 1, 12.0)]
    assert found(history.last_sessions(bars)) == both
    assert found(history.last_sessions(bars, n=1)) == both[1:]


def test_stale_tickers(bars, listed):
    assert found(history.stale_tickers(bars, listed)) == [("B", D(2024, 11, 29), 32, False)]
    # Fifteen days old is not stale, sixteen are.
    assert found(history.stale_tickers(bars, listed, D(2025, 1, 14)))[0][0] == "B"
    assert found(history.stale_tickers(bars, listed, D(2025, 1, 15)))[0] == ("A", D(2024, 12, 30), 16, True)


def test_trailing_price_stats(bars):
    assert found(history.trailing_price_stats(bars, sessions=2)) == [
        ("A", 12.0, 9.0, 11.0, 2), ("B", 4.0, 4.0, 6.0, 2)]


def test_bar_quality(spark, bars):
    odd = spark.createDataFrame([("Z", at("2024-01-02"), 1.0, 1.0, 2.0, 0.0, None, None),
                                 ("Z", at("2024-01-03"), *[None] * 6)], BARS)
    assert found(history.bar_quality(bars.union(odd))) == [
        ("A", 7, 1, 1, 1, 1, 1, 0, 0), ("B", 2, 0, 0, 0, 0, 0, 0, 0), ("Z", 2, 0, 0, 0, 1, 1, 1, 1),
        ("b", 1, 0, 0, 1, 0, 0, 0, 0)]


def test_ticker_coverage(spark, bars, listed):
    amounts = spark.createDataFrame([("B", 2024, 1.0), ("A ", 2024, None)], DIVIDEND_AMOUNTS)
    yields = spark.createDataFrame([("B", 2024, 1.0)], DIVIDEND_YIELDS)
    assert found(history.ticker_coverage(bars, listed, amounts, yields)) == [
        ("A ", False, False, True, False), ("A", True, True, False, False), ("B", True, False, True, True),
        ("a", False, True, False, False), ("b", True, False, False, False)]


def test_price_changes_backtest(spark):
    bars = bars_df(spark, [("A", "2020-02-29 17:00", 10.0), ("A", "2021-01-28 17:00", 16.0),
                           ("A", "2021-02-26 17:00", 20.0), ("A", "2021-03-30 17:00", 25.0)])
    got = found(backtest.price_changes_backtest(bars, D(2021, 2, 28), D(2021, 3, 31)))
    # One month before the end of February is 28 January; a year before it, 28 February 2020.
    assert got == [(D(2021, 2, 28), "A", 20.0, 25.0, 100.0), (D(2021, 3, 31), "A", 25.0, 0.0, 56.25)]


def test_annual_income(spark):
    def quarter(year, number, revenue, income):
        return "A", year, number, revenue, None, income, None, None, None, None
    rows = [quarter(2022, 1, 100.0, 10.0), quarter(2022, 1, 100.0, 10.0), quarter(2022, 2, 100.0, 30.0),
            quarter(2024, 1, 200.0, 60.0), quarter(None, 1, 7.0, 7.0)]
    assert found(fundamentals.annual_income(spark.createDataFrame(rows, INCOME_STATEMENTS))) == [
        ("A", 2022, 2, 200.0, 40.0, 20.0, None), ("A", 2024, 1, 200.0, 60.0, 30.0, 50.0)]


def quote(price, *bars, symbol="S"):
    """A made-up provider answer with bars of (seconds since 1970, close)."""
    keys = ("open", "high", "low", "close", "volume", "adjustedClose")
    return json.dumps({"results": [{
        "symbol": symbol, "regularMarketPrice": price,
        "historicalDataPrice": [{"date": s, **dict.fromkeys(keys, c)} for s, c in bars]}]})


def test_quote_reports(spark):
    day = dt.datetime(2024, 12, 30)
    payloads = spark.createDataFrame([
        (1, 1, "A", day - dt.timedelta(days=1), 200, quote(1, (900, 9.0))),
        (2, 2, "A", day, 200, quote("2", (60, 1.0), (120, 2.0), (120, 2.0))),
        (3, 2, "A", day, 500, quote(3, (120, 3.0))), (4, 2, "B", day, 429, None),
        (5, 2, "C", day, 200, quote(5, symbol="s"))], QUOTE_PAYLOADS)
    last = dt.datetime(1970, 1, 1, 0, 2)
    assert [r[:3] for r in found(prices.batch_latest_bars(payloads))] == [
        ("A", last, 2.0), ("A", last, 2.0), ("A", last, 3.0)]
    newest = prices.latest_quotes(payloads).select("symbol", "payload_id", "fetched_at", "regular_market_price")
    assert found(newest) == [("S", 3, day, 3.0)]

    others = spark.createDataFrame([(1, 3, "yield", "A", day, 200, "[]"), (2, 3, "amount", "A", day, 404, "{}")],
                                   TICKER_PAYLOADS)
    assert found(operations.fetch_failure_rates(payloads, others)) == [
        (1, "quote", 1, 0, 0, 0.0, day - dt.timedelta(days=1), day - dt.timedelta(days=1)),
        (2, "quote", 4, 1, 2, 0.25, day, day), (3, "amount", 2, 1, 1, 0.5, day, day)]


def test_load_audit(bars, listed):
    assert found(runs.load_audit({"bars": bars, "none": listed.limit(0)})) == [
        ("bars", 10, 8), ("none", 0, 38)]
