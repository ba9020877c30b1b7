"""Feed checks, risk and the ceiling back-test on small tables with hand-computed answers."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pregao.plans import feed_checks, loads, risk
from pregao.schemas import (
    BARS, DIVIDEND_AMOUNTS, DIVIDEND_YIELDS, FUNDAMENTALS, QUOTE_PAYLOADS)
from pregao.sources.tables import read_table


def bars_df(spark, rows):
    return spark.createDataFrame([
        (t, day and dt.datetime.fromisoformat(day), c, c, c, c, 1.0, c) for t, day, c in rows], BARS)


def metrics_df(spark, rows):
    return spark.createDataFrame(
        [tuple(row.get(f.name) for f in FUNDAMENTALS.fields) for row in rows], FUNDAMENTALS)


def test_dividend_consistency(spark):
    bars = bars_df(spark, [("A", "2024-01-02", 5.0), ("A", "2024-01-03", 20.0), ("A", None, 1.0),
                           ("Z", "2024-01-03", 0.0)])
    amounts = spark.createDataFrame([("A", 2022, 1.0), ("A", 2022, None), ("A", 2023, 1.0),
                                     ("A", 2024, 1.0), ("Z", 2023, 1.0)], DIVIDEND_AMOUNTS)
    yields = spark.createDataFrame([("A", 2022, 7.5), ("A", 2023, 0.05), ("A", 2023, 0.05),
                                    ("A", 2024, None), ("Z", 2023, 9.0)], DIVIDEND_YIELDS)
    got = feed_checks.dividend_consistency(amounts, yields, bars).collect()
    assert [tuple(r) for r in got] == [("A", 2023, 20.0, 1.0, 0.05, 5.0)]


def test_quote_vs_history(spark):
    bar = {k: 1 for k in ("date", "open", "high", "low", "close", "volume", "adjustedClose")}

    def payload(i, ticker, day, price):
        body = {"results": [{"symbol": "x", "regularMarketPrice": price, "historicalDataPrice": [bar]}]}
        return i, 1, ticker, dt.datetime(2024, 12, day), 200, json.dumps(body)
    payloads = spark.createDataFrame([payload(1, "A", 30, 12.0), payload(2, "A", 29, 99.0),
                                      payload(3, "NEW", 30, 3.0)], QUOTE_PAYLOADS)
    bars = bars_df(spark, [("A", "2024-12-27", 10.0), ("OLD", "2024-12-27", 1.0)])
    got = {r["ticker"]: tuple(r)[1:] for r in feed_checks.quote_vs_history(payloads, bars).collect()}
    assert got == {
        "A": (dt.date(2024, 12, 30), 12.0, dt.date(2024, 12, 27), 10.0, 2.0, 20.0, 3),
        "NEW": (dt.date(2024, 12, 30), 3.0, None, None, None, None, None)}


def test_snapshot_changes(spark):
    old = metrics_df(spark, [{"ticker": "A", "price": 0.0}, {"ticker": "A", "price": 0.0},
                             {"ticker": "B", "price": 1.0, "sector": "x"}, {"ticker": "GONE"}, {}])
    new = metrics_df(spark, [{"ticker": "A", "price": -0.0}, {"ticker": "NEW"},
                             {"ticker": "B", "price": None, "sector": "x "}])
    got = {r["ticker"]: (r["status"], r["changed_columns"])
           for r in feed_checks.snapshot_changes(old, new).collect()}
    assert got == {"A": ("same", []), "B": ("changed", ["price", "sector"]),
                   "GONE": ("removed", []), "NEW": ("added", [])}
    assert feed_checks.snapshot_changes(old, new.limit(0)).count() == 0


def test_risk_profile(spark):
    days = ["2024-01-02", "2024-01-03", "2024-01-04"]
    rows = [("ZZZZ11", d, c) for d, c in zip(days, (100.0, 110.0, 99.0))]
    rows += [("A", d, c) for d, c in zip(days, (10.0, 12.0, 9.6))] + [("ONE", days[0], 5.0)]
    rows += [("ONE", days[1], 0.0), ("A", "2023-12-30", 500.0)]
    got = {r["ticker"]: tuple(r)[1:] for r in risk.risk_profile(bars_df(spark, rows)).collect()}
    # Returns +20 % and -20 % against +10 % and -10 %: twice the index.
    assert got["A"] == pytest.approx((2, 0.08**0.5 * 252**0.5 * 100, 20.0, 2.0))
    assert got["ZZZZ11"] == pytest.approx((2, 0.02**0.5 * 252**0.5 * 100, 10.0, 1.0))
    assert got["ONE"] == (0, None, 0.0, None)


def test_barsi_backtest(spark):
    bars = bars_df(spark, [("A", "2020-12-30", 10.0), ("A", "2021-12-30", 12.0),
                           ("B", "2020-12-30", 30.0), ("B", "2021-12-30", 15.0),
                           ("SHORT", "2020-12-30", 1.0), ("SHORT", "2021-12-30", 2.0)])
    # Five-year sum 6 over 2016 to 2020, so the ceiling is 6 / 5 / 0.06 = 20.
    amounts = spark.createDataFrame(
        [(t, y, a) for t in ("A", "B") for y, a in ((2015, None), (2018, 2.0), (2020, 4.0), (2021, 1.0))]
        + [("SHORT", 2019, 5.0), ("SHORT", 2030, 5.0)], DIVIDEND_AMOUNTS)
    got = sorted(tuple(r) for r in risk.barsi_backtest(bars, amounts).collect())
    assert got == [(2020, False, 1, 0, pytest.approx(-1400 / 30)), (2020, True, 1, 1, pytest.approx(30.0))]


def test_appended_load_keeps_stored_rows(spark, sf_tiny):
    stored, added = read_table(spark, sf_tiny, "company_metrics"), loads.run_load_fundamentals(spark, sf_tiny)
    got = loads.run_append_csv_load(spark, sf_tiny)
    assert got.schema.names == FUNDAMENTALS.names
    assert got.count() == stored.count() + added.count()
    assert stored.union(added.select(stored.columns)).exceptAll(got.select(stored.columns)).count() == 0
