"""Peers, forecasts, sector indices, refetches and dated fundamentals, with known answers."""

from __future__ import annotations

import datetime as dt
import json
import random

import numpy as np
import pandas as pd
import pytest

from pregao.plans import forecast, fundamentals_history, operations, peers, sectors
from pregao.schemas import (
    BARS, DIVIDEND_AMOUNTS, FUNDAMENTALS, QUOTE_PAYLOADS, SCREENER_PAGES, TICKER_PAYLOADS)
from pregao.sources.store import TableStore
from pregao.session import scratch_path

START = dt.datetime(2024, 1, 1, 17)


def bars_df(spark, series):
    """Bars of one close a day from ``START`` on; None leaves a day out."""
    return spark.createDataFrame([
        (t, START + dt.timedelta(days=i), c, c, c, c, 1.0, c)
        for t, closes in series.items() for i, c in enumerate(closes) if c is not None], BARS)


def metrics_df(spark, rows):
    return spark.createDataFrame(
        [tuple(row.get(f.name) for f in FUNDAMENTALS.fields) for row in rows], FUNDAMENTALS)


def test_copies_of_returns_do_not_grow_with_the_tickers():
    assert [peers.block_count(n) for n in (0, 300, 3_000, 30_000, 180_000)] == [1, 1, 8, 16, 16]
    assert peers.block_count(1_200_000) == 100


@pytest.mark.parametrize("split", [None, 9])
def test_blocks_are_compared_in_tiles(monkeypatch, split):
    rng = np.random.default_rng(4)
    days = [np.sort(rng.choice(90, 80, replace=False)) for _ in range(20)]
    series = pd.DataFrame({"ticker": [f"T{i:02d}" for i in range(20)], "spans": days,
                           "steps": [rng.normal(size=80) for _ in days]})
    left, right = (series, None) if split is None else (series[:split], series[split:])

    def found():
        best = peers._compare_blocks(left, right, 3, 60)
        return {(r.ticker, r.peer): (r.common_returns, round(r.correlation, 9))
                for r in best.itertuples()}

    whole = found()
    monkeypatch.setattr(peers, "TILE_TICKERS", 4)
    assert len(whole) == 60 and found() == whole


@pytest.mark.parametrize("block_tickers", [400, 3])
def test_closest_movers_match_pairwise_correlation(spark, block_tickers):
    rng = random.Random(3)
    market = [rng.gauss(0, 0.02) for _ in range(90)]
    series = {}
    for k in range(9):
        close, closes = 10.0 + k, []
        for step in market:
            close *= 1 + step + rng.gauss(0, 0.005 * (k + 1))
            closes.append(None if rng.random() < 0.02 else close)
        series[f"T{k}"] = closes
    series |= {"TWIN": series["T0"], "FLAT": [5.0] * 90, "SHORT": series["T1"][:40]}
    bars = bars_df(spark, series)
    got = {}
    for r in peers.closest_movers(bars.union(bars.limit(50)), block_tickers=block_tickers).collect():
        got.setdefault(r["ticker"], {})[r["peer"]] = (r["common_returns"], r["correlation"], r["place"])

    def returns(closes):
        held = [(i, c) for i, c in enumerate(closes) if c is not None]
        return {(i, j): b / a - 1 for (i, a), (j, b) in zip(held, held[1:])}
    steps = {t: returns(c) for t, c in series.items()}
    assert set(got) == set(series) - {"FLAT", "SHORT"}
    for ticker in got:
        expected = []
        for peer in set(got) - {ticker}:
            common = sorted(steps[ticker].keys() & steps[peer].keys())
            r = np.corrcoef([steps[ticker][k] for k in common], [steps[peer][k] for k in common])[0, 1]
            if len(common) >= 60:
                expected.append((round(r, 10), peer, len(common)))
        scores = [r for r, _, _ in expected]
        expected = {p: (n, pytest.approx(r, abs=1e-9), 1 + sum(s > r for s in scores))
                    for r, p, n in expected if sum(s > r for s in scores) < 5}
        assert got[ticker] == expected
        assert all(got[p].get(ticker, (0, c))[1] == c for p, (_, c, _) in got[ticker].items())


def test_constant_common_returns_have_no_correlation():
    steps = np.array([[0.1] * 60 + [0.3, np.nan], [*np.linspace(0, 1, 60), np.nan, 0.5],
                      [*np.linspace(0, 2, 60), np.nan, 1.0]])
    common, found = peers.correlations(steps, steps)
    assert common[0, 1] == 60 and np.isnan(found[0, 1]) and found[1, 2] == pytest.approx(1)


def test_forecast_finds_the_rule_behind_the_dividends(spark):
    """Made-up payers whose next dividend is 0.7 of the last one and 0.2 of the one before."""
    rng, rows = random.Random(1), []
    for k in range(20):
        paid = [rng.uniform(1, 9) for _ in range(2)]
        while len(paid) < 16:
            paid.append(0.7 * paid[-1] + 0.2 * paid[-2] if len(paid) > 8 else rng.uniform(1, 9))
        rows += [(f"T{k}", 2010 + i, 10.0**(k % 3) * p) for i, p in enumerate(paid)]
    rows += [("T1", 2024, None), ("NEVER", 2024, 0.0), ("OLD", 2015, 3.0), ("NEW", 2024, 5.0), rows[0]]
    kept = [r for r in rows if r[1] <= 2024]
    # Years after the last one, and repeated rows, don't matter.
    amounts = spark.createDataFrame(rows + [("T2", 2031, 99.0)], DIVIDEND_AMOUNTS)
    forecasts, model = forecast.dividend_forecast(amounts)
    got = {r["ticker"]: (r["five_year_mean"], r["forecast"]) for r in forecasts.collect()}
    assert set(got) == {*(f"T{k}" for k in range(20)), "NEW"}
    row = model.first()
    assert row["weights"] == pytest.approx([0.7, 0.2, 0, 0, 0], abs=1e-3)
    assert row["model_error"] < 0.01 < row["mean_error"]
    by_ticker = {t: {y: a for u, y, a in kept if u == t and a is not None} for t in got}
    for ticker, (mean, estimate) in got.items():
        last = [by_ticker[ticker].get(y, 0.0) for y in range(2024, 2019, -1)]
        assert mean == pytest.approx(sum(last) / 5)
        assert estimate == pytest.approx(np.dot(row["weights"], last))
    nothing, untrained = forecast.dividend_forecast(amounts.limit(0))
    assert nothing.count() == 0 and untrained.first()["weights"] == [0.2] * 5


def test_sector_indices(spark):
    bars = bars_df(spark, {"A": [10.0, 11.0, None, 22.0], "B": [10.0, 13.0, 0.0, 13.0], "C": [1.0, 2.0]})
    metrics = metrics_df(spark, [{"ticker": "A", "sector": "  Comunicações\n"},
                                 {"ticker": "B", "sector": "COMUNICAÇÕES"},
                                 {"ticker": "B", "sector": "x"}, {"ticker": "B"}])
    got = sorted(map(tuple, sectors.sector_indices(bars, metrics).collect()),
                 key=lambda r: (r[0] or "", r[1]))
    days = [dt.date(2024, 1, 2), dt.date(2024, 1, 4)]
    assert got == [(None, days[0], 1, pytest.approx(100.0), pytest.approx(200.0)),
                   ("comunicacoes", days[0], 2, pytest.approx(20.0), pytest.approx(120.0)),
                   ("comunicacoes", days[1], 2, pytest.approx(50.0), pytest.approx(180.0))]


def test_refetch_list(spark):
    bar = {k: 1 for k in ("date", "open", "high", "low", "close", "volume", "adjustedClose")}
    good = json.dumps({"results": [{"historicalDataPrice": [bar]}]})

    def at(day, hour=1):
        return dt.datetime(2024, 12, day, hour)
    quotes = spark.createDataFrame([
        (1, 1, "A", at(29), 200, good), (2, 2, "A", at(30), 429, None), (3, 2, "A", at(30), 500, "{}"),
        (4, 2, "B", at(30, 2), 503, good), (5, 1, "C", at(29), 200, good)], QUOTE_PAYLOADS)
    others = spark.createDataFrame([
        (1, 1, "income", "A", at(30), 200, "[]"), (2, 1, "income", "B", at(30), 200, '[{"a": 1}, 2]'),
        (3, 1, "income", "C", at(30), 404, '[{"a": 1}]'), (4, 1, "yield", "A", at(28), 200, "{}")],
        TICKER_PAYLOADS)
    metrics = metrics_df(spark, [{"ticker": t} for t in ("A", "A", "B", "C", None)])
    got = {tuple(r) for r in operations.refetch_list(metrics, quotes, others).collect()}
    assert got == {
        ("quote", "A", 2, 500, at(29)), ("quote", "C", 0, None, at(29)), ("income", "B", 1, 200, None),
        ("yield", "A", 1, 200, None), ("yield", "B", 0, None, None), ("yield", "C", 0, None, None),
        *(("amount", t, 0, None, None) for t in "ABC")}


def page(run, day, prices):
    """A screener page of one record per ticker and price."""
    records = [{"ticker": t, "price": p} for t, p in prices.items()]
    return run, run, dt.datetime(2024, 12, day), 1, json.dumps({"list": records})


RUNS = {1: (1, {"X": 1.0, "Y": 0.0}), 2: (2, {"X": 2.0, "Y": -0.0}), 3: (3, {"X": 1.0, "Z": 1.0}),
        4: (3, {"W": 1.0}), 5: (5, {"X": 1.0, "Y": 0.0})}


@pytest.mark.parametrize("order", [[[1, 2, 3, 4, 5]], [[1], [2], [3, 4], [5], [5]],
                                   [[5], [3], [1], [4, 2], [3]]])
def test_fundamentals_history_in_any_order(spark, order):
    filler = {f"F{i}": 1.0 for i in range(12)}
    store = TableStore(spark, scratch_path(spark, "versions"))
    for batch in order:
        pages = [page(run, RUNS[run][0], RUNS[run][1] | filler) for run in batch]
        # A refused run between the others: too few records.
        pages.append(page(9, 4, {"X": 9.0}))
        rows = [dict(zip(("page_id", "run_id", "run_at", "page_no", "body"), p)) for p in pages]
        frame = spark.createDataFrame([tuple(r[f.name] if f.name in r else None for f in SCREENER_PAGES)
                                       for r in rows], SCREENER_PAGES)
        history = fundamentals_history.keep_history(store, frame)
    got = {(r["ticker"], r["price"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
           for r in history.collect()}
    assert history.count() == len(got)
    assert got == {("X", 1.0, 1, 2), ("X", 2.0, 2, 3), ("X", 1.0, 3, None), ("Y", 0.0, 1, 3),
                   ("Y", 0.0, 5, None), ("Z", 1.0, 3, 5), ("W", 1.0, 3, 5),
                   *((f, 1.0, 1, None) for f in filler)}
