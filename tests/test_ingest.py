"""Parsing raw provider responses: screener pages, quote payloads, company data.

Every payload below is made up for the test; none is a real provider answer.
"""

from __future__ import annotations

import datetime as dt
import json

from pregao.schemas import QUOTE_PAYLOADS, SCREENER_PAGES, TICKER_PAYLOADS
from pregao.sources import quotes

RUN_AT = dt.datetime(2024, 12, 30, 6, 0, 5, 123456)


def _record(i: int, **extra) -> dict:
    rec = {"companyId": 1000 + i, "companyName": f"Empresa {i} S.A.", "ticker": f"TK{i:02d}3",
           "price": 10.0 + i, "p_L": 5.0, "p_VP": 1.0, "lpa": 2.0, "vpa": 20.0,
           "liquidezMediaDiaria": 5000.0, "sectorName": "Energia"}
    rec.update(extra)
    return rec


def _pages(spark, pages):
    rows = [(pid, run, RUN_AT, i + 1, 200, body) for i, (pid, run, body) in enumerate(pages)]
    return spark.createDataFrame(rows, SCREENER_PAGES)


def _bar(date, **values):
    bar = {"date": date, "open": 10.0, "high": 11.0, "low": 9.0, "close": 10.5,
           "volume": 100, "adjustedClose": 10.4}
    bar.update(values)
    return bar


def _quote(symbol, bars, **header):
    result = {"symbol": symbol, "currency": "BRL", "regularMarketPrice": "20.5",
              "historicalDataPrice": bars}
    result.update(header)
    return json.dumps({"results": [result, {"symbol": "IGNORED"}]})


def _payloads(spark, bodies):
    fetched = dt.datetime(2024, 12, 30, 20, 0)
    rows = [(i + 1, 7, ticker, fetched + dt.timedelta(seconds=i), 200, body)
            for i, (ticker, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, QUOTE_PAYLOADS)


def test_quote_bars_and_rejects(spark):
    no_key = {k: v for k, v in _bar(1700000000).items() if k != "adjustedClose"}
    bodies = [
        ("AAAA3", _quote("aaaa3", [_bar(1700000000), no_key, _bar(None),
                                   _bar(1700172800, open=None, high=None, low=None, close=None,
                                        volume=None, adjustedClose=None),
                                   _bar("1700259200", close="12.25")])),
        ("BBBB3", "<html>Too Many Requests</html>"),
        ("CCCC3", json.dumps({"error": True})),
        ("DDDD3", json.dumps({"results": []})),
        ("EEEE3", _quote("EEEE3", [no_key])),
        ("FFFF3", _quote("FFFF3", [_bar(1700000000, open=None, high=None, low=None, close=None,
                                        volume=None, adjustedClose=None)])),
        ("GGGG3", None),
    ]
    payloads = _payloads(spark, bodies)
    bars = quotes.parse_quote_bars(payloads).orderBy("payload_id", "position").collect()
    assert [(b["ticker"], b["position"]) for b in bars] == [("AAAA3", 1), ("AAAA3", 5)]
    assert bars[0]["ts"] == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert bars[1]["close"] == 12.25
    rejects = {r["ticker"]: r["reason"] for r in quotes.quote_rejects(payloads).collect()}
    assert rejects == {"BBBB3": "bad_body", "CCCC3": "no_results", "DDDD3": "no_results",
                       "EEEE3": "no_bars", "GGGG3": "bad_body"}
    headers = {r["payload_id"]: r for r in quotes.parse_quote_headers(payloads).collect()}
    assert set(headers) == {1, 6}                     # FFFF3 keeps its header
    assert headers[1]["symbol"] == "aaaa3" and headers[1]["regular_market_price"] == 20.5


def _company(spark, rows):
    fetched = dt.datetime(2024, 12, 29, 3, 0)
    data = [(i + 1, 3, feed, ticker, fetched + dt.timedelta(minutes=i), 200, body)
            for i, (feed, ticker, body) in enumerate(rows)]
    return spark.createDataFrame(data, TICKER_PAYLOADS)
