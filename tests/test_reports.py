"""Dashboard reports on small hand-built tables with hand-computed answers."""

from __future__ import annotations

import datetime as dt

import pytest

from pregao.plans.close_series import close_series
from pregao.plans.dividend_history import dividend_history
from pregao.plans.price_changes import price_change_values, price_changes
from pregao.schemas import BARS, DIVIDEND_AMOUNTS, DIVIDEND_YIELDS, FUNDAMENTALS

AS_OF = dt.date(2024, 3, 15)
NA = "Fundamento não se aplica!"


def bars_df(spark, rows):
    """rows: (ticker, 'YYYY-MM-DD' or datetime, close)."""
    out = []
    for ticker, when, close in rows:
        ts = when if isinstance(when, dt.datetime) else dt.datetime.fromisoformat(when + " 13:00:00")
        out.append((ticker, ts, close, close, close, close, 100.0, close))
    return spark.createDataFrame(out, BARS)


def fundamentals_df(spark, rows):
    """rows: dicts with any fundamentals columns; the rest are NULL."""
    names = [f.name for f in FUNDAMENTALS.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], FUNDAMENTALS)


ELEVEN = [("AAAA3", "2019-03-14", 1.0), ("AAAA3", "2019-03-15", 5.0),
          ("AAAA3", "2023-03-15", 8.0), ("AAAA3", "2023-09-15", 10.0),
          ("AAAA3", "2024-01-02", 12.5), ("AAAA3", "2024-02-15", 15.0),
          ("AAAA3", "2024-03-11", 16.0), ("AAAA3", "2024-03-12", 17.0),
          ("AAAA3", "2024-03-13", 18.0), ("AAAA3", "2024-03-14", 19.0),
          ("AAAA3", "2024-03-15", 20.0)]


def test_price_changes_eleven_bars(spark):
    bars = bars_df(spark, ELEVEN)
    names = fundamentals_df(spark, [{"ticker": "AAAA3", "company_name": "Alfa SA"}])
    row = price_changes(bars, names, AS_OF).first().asDict()
    assert row == {"ticker": "AAAA3", "price": 20.0, "change_5d": "+25.00%",
                   "change_1m": "+33.33%", "change_6m": "+100.00%", "change_ytd": "+60.00%",
                   "change_1y": "+150.00%", "change_5y": "+300.00%",
                   "label": "AAAA3    -    Alfa SA"}


def test_price_changes_odd_tickers(spark):
    bars = bars_df(spark, [
        ("ONE3", "2024-02-20", 7.0),                      # a single recent bar
        ("OLD3", "2018-05-02", 3.0),                      # only a bar before every period
        ("TINY3", "2024-03-01", 1.004), ("TINY3", "2024-03-14", 1.006),
        ("ZERO3", "2024-03-01", 0.0), ("ZERO3", "2024-03-14", 5.0),
        ("NULL3", "2024-03-01", None), ("NULL3", "2024-03-14", 5.0),
        # an intraday snapshot and a later correction on the same day
        ("FIX3", dt.datetime(2024, 3, 14, 11, 0), 9.0), ("FIX3", dt.datetime(2024, 3, 14, 18, 0), 10.0),
        ("FIX3", "2024-03-13", 8.0)])
    names = fundamentals_df(spark, [{"ticker": "TINY3", "company_name": "Tiny"}])
    got = {r["ticker"]: r.asDict() for r in price_changes(bars, names, AS_OF).collect()}
    assert got["ONE3"]["change_5d"] == "+0.00%" and got["ONE3"]["label"] is None
    assert got["OLD3"]["price"] == 3.0
    assert [got["OLD3"][f"change_{p}"] for p in ["5d", "1m", "6m", "ytd", "1y", "5y"]] == [None] * 6
    assert got["TINY3"]["change_1m"] == "+1.00%"
    assert got["ZERO3"]["change_1m"] is None
    assert got["NULL3"]["change_1m"] is None
    assert got["FIX3"]["price"] == 10.0 and got["FIX3"]["change_5d"] == "+25.00%"


def test_price_change_values_rows(spark):
    rows = price_change_values(bars_df(spark, ELEVEN), AS_OF).collect()
    got = {r["period"]: (r["base_day"], r["change_pct"]) for r in rows}
    assert got["5d"] == (dt.date(2024, 3, 11), 25.0)
    assert got["1y"] == (dt.date(2023, 3, 15), 150.0)
    assert len(rows) == 6


def test_close_series_counts(spark):
    bars = bars_df(spark, ELEVEN + [("GONE3", "2024-03-14", 3.0)])
    names = fundamentals_df(spark, [{"ticker": "AAAA3", "company_name": "Alfa SA"}])
    rows = close_series(bars, names, AS_OF).collect()
    counts = {}
    for r in rows:
        counts[r["period"]] = counts.get(r["period"], 0) + 1
    assert counts == {"5 Dias": 5, "1 Mês": 6, "6 Mêses": 8, "YTD": 7, "1 Ano": 9, "5 Anos": 10}
    assert {r["ticker"] for r in rows} == {"AAAA3"}


def _graham_rows():
    base = {"eps": 2.0, "bvps": 20.0, "pe": 10.0, "pb": 1.0, "daily_liquidity": 5000.0,
            "sector": "Energia", "price": 20.0}
    spec = [("G1", {"eps": 1.0, "bvps": 1.0}, 1.0), ("G2", {}, 20.0), ("G3", {}, 20.0),
            ("G4", {}, 30.0), ("G5", {}, 40.0), ("G6", {}, None), ("G7", {}, 0.0),
            ("G8", {"eps": -2.0, "bvps": -20.0}, 20.0),
            ("G9", {"sector": "Tecnologia da Informação"}, 20.0),
            ("G10", {"sector": None}, 20.0), ("G11", {"daily_liquidity": 1.0}, 20.0),
            ("G12", {"sector": "Tecnologia da Informacao"}, 20.0)]
    rows, bars = [], []
    for ticker, extra, close in spec:
        rows.append({**base, **extra, "ticker": ticker, "company_name": f"Co {ticker}"})
        bars.append((ticker, "2024-03-14", close))
    return rows, bars


def _barsi_inputs(spark):
    amounts = [("B1", 2019, 1.0), ("B1", 2024, 1.0),
               ("B2", 2018, 9.0), ("B2", 2020, 2.0), ("B2", 2022, 2.0), ("B2", 2024, 2.0),
               ("B3", 2010, 1.0), ("B3", 2016, 1.0),
               ("B4", 2018, 1.0), ("B4", 2023, 3.0),
               *[("B5", y, 1.0) for y in range(2020, 2025)],
               ("B6", 2018, 1.0), ("B6", 2023, 3.0),
               ("B7", 2018, 1.0), ("B7", 2024, None), ("B7", 2024, 2.0)]
    closes = {"B1": 1.0, "B2": 10.0, "B3": 10.0, "B4": 20.0, "B5": 10.0, "B6": 20.0, "B7": 5.0}
    fund = [{"ticker": t, "company_name": f"Co {t}", "price": 0.0 if t == "B6" else 10.0,
             "sector": "Energia"} for t in closes]
    return (spark.createDataFrame(amounts, DIVIDEND_AMOUNTS),
            bars_df(spark, [(t, "2024-03-14", c) for t, c in closes.items()]),
            fundamentals_df(spark, fund))


def test_dividend_history(spark):
    yields = spark.createDataFrame([("D1", 2018, 4.0), ("D1", 2021, None), ("D1", 2024, 5.0),
                                    ("D2", 2025, 1.0), ("D3", 2020, 1.0)], DIVIDEND_YIELDS)
    amounts = spark.createDataFrame([("D1", 2017, 9.0), ("D1", 2018, 1.0), ("D1", 2022, 2.0),
                                     ("D4", 2022, 2.0)], DIVIDEND_AMOUNTS)
    fund = fundamentals_df(spark, [{"ticker": t, "company_name": f"Co {t}"}
                                   for t in ["D1", "D2", "D4"]])
    rows = dividend_history(yields, amounts, fund, 2024).collect()
    full = {r["year"]: (r["yield_pct"], r["amount"]) for r in rows
            if r["scope"] == "HISTÓRICO COMPLETO"}
    recent = [r["year"] for r in rows if r["scope"] == "HISTÓRICO ÚLTIMOS 5 ANOS"]
    assert sorted(full) == list(range(2018, 2025))
    assert sorted(recent) == list(range(2020, 2025))
    assert full[2019] == (0.0, 0.0) and full[2021] == (None, 0.0) and full[2022] == (0.0, 2.0)
    assert {r["ticker"] for r in rows} == {"D1"}
