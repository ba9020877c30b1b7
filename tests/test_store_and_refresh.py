"""Versioned store, incremental history refresh, loads and CSV staging."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from pregao.plans import loads, prices
from pregao.schemas import BARS, FUNDAMENTALS, QUOTE_PAYLOADS, SCREENER_PAGES
from pregao.sources.csv_stage import export_csv, load_csv_folder
from pregao.sources.store import TableStore


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="pregao-store-"))


def _bar(ticker, day, close=10.0, hour=13):
    ts = dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)
    return (ticker, ts, close, close, close, close, 1.0, close)


def _rows(df):
    return sorted(((r["ticker"], r["ts"], r["close"]) for r in df.collect()),
                  key=lambda t: (t[0], t[1] is not None, t[1] or dt.datetime.min, t[2]))


def test_replace_keeps_versions(spark, store):
    df1 = spark.createDataFrame([_bar("A", "2024-03-01")], BARS)
    df2 = spark.createDataFrame([_bar("B", "2024-03-02")], BARS)
    assert store.replace("t", df1) == 1
    assert store.replace("t", df2) == 2
    assert [r["ticker"] for r in store.read("t", BARS).collect()] == ["B"]
    assert store.read("missing", BARS).count() == 0


def test_refresh_scopes(spark):
    history = spark.createDataFrame([_bar(t, f"2024-03-0{d}") for t in "AB" for d in (1, 2, 3)]
                                    + [("A", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)], BARS)
    batch = spark.createDataFrame([_bar("A", "2024-03-02", 20.0), _bar("A", "2024-03-04", 21.0)],
                                  BARS)
    glob = prices.refresh_history(history, batch, "global").collect()
    tick = prices.refresh_history(history, batch, "ticker").collect()

    def days(rows, t):
        return sorted(r["ts"].day for r in rows if r["ticker"] == t and r["ts"] is not None)
    assert days(glob, "A") == [1, 2, 4] and days(glob, "B") == [1]
    assert days(tick, "A") == [1, 2, 4] and days(tick, "B") == [1, 2, 3]
    assert sum(1 for r in tick if r["ts"] is None) == 1
    empty = spark.createDataFrame([], BARS)
    assert _rows(prices.refresh_history(history, empty, "global")) == _rows(history)


def test_apply_batch_rewrites_months_and_drops_emptied_ones(spark, store):
    history = spark.createDataFrame(
        [_bar("A", "2024-01-15"), _bar("A", "2024-02-10"), _bar("A", "2024-03-05"),
         _bar("B", "2024-02-20")], BARS)
    prices.seed_history(store, history)
    before = store.partitions(prices.HISTORY)
    batch = spark.createDataFrame([_bar("A", "2024-02-01", 30.0), _bar("B", "2024-02-01", 31.0)],
                                  BARS)
    prices.apply_batch(store, batch, scope="global")
    after = store.partitions(prices.HISTORY)
    assert after["2024-01"] == before["2024-01"]          # untouched month keeps its folder
    assert after["2024-02"] != before["2024-02"]
    assert "2024-03" not in after                         # emptied month is gone
    got = _rows(prices.read_history(store))
    assert [(t, ts.date().isoformat()) for t, ts, _ in got] == [
        ("A", "2024-01-15"), ("A", "2024-02-01"), ("B", "2024-02-01")]


def test_refresh_twice_equals_once(spark, store):
    history = spark.createDataFrame([_bar("A", "2024-03-01"), _bar("A", "2024-03-05"),
                                     _bar("B", "2024-03-02")], BARS)
    batch = spark.createDataFrame([_bar("A", "2024-03-03", 5.0)], BARS)
    prices.seed_history(store, history)
    prices.apply_batch(store, batch, "ticker")
    once = _rows(prices.read_history(store))
    prices.apply_batch(store, batch, "ticker")
    assert _rows(prices.read_history(store)) == once


def _screener(spark, n_records, run_id, run_at):
    body = json.dumps({"list": [{"ticker": f"T{i:03d}3", "price": 1.0} for i in range(n_records)]})
    return spark.createDataFrame([(run_id, run_id, run_at, 1, 200, body)], SCREENER_PAGES)


def test_refused_run_keeps_the_previous_snapshot(spark, store):
    first = _screener(spark, 11, 1, dt.datetime(2024, 12, 27, 6, 0))
    loads.load_fundamentals(store, first)
    assert store.read("fundamentals", FUNDAMENTALS).count() == 11
    refused = _screener(spark, 10, 2, dt.datetime(2024, 12, 28, 6, 0))
    audit = {r["table_name"]: r for r in loads.load_fundamentals(store, refused).collect()}
    assert store.version("fundamentals") == 1
    assert store.read("fundamentals", FUNDAMENTALS).count() == 11
    assert audit["fundamentals"]["column_count"] == 38


def test_csv_round_trip_keeps_every_value(spark, store):
    names = [f.name for f in FUNDAMENTALS.fields]
    tricky = {"company_id": 1, "company_name": ' Vírgula, "aspas"\ne quebra ',
              "ticker": "AAAA3", "price": 23.450000762939453, "pe": -0.1, "pb": 1e-300,
              "sector": "Tecnologia da Informação ", "dividend_yield": None}
    plain = {"company_id": 2, "company_name": "Beta", "ticker": "BBBB4", "price": 0.1 + 0.2}
    rows = [tuple(r.get(n) for n in names) for r in (tricky, plain, plain)]
    df = spark.createDataFrame(rows, FUNDAMENTALS)
    folder = tempfile.mkdtemp(prefix="pregao-csv-") + "/stage"
    export_csv({"company_metrics": df}, folder)
    load_csv_folder(spark, folder, ["company_metrics"], {"company_metrics": FUNDAMENTALS}, store)
    back = store.read("company_metrics", FUNDAMENTALS)
    assert back.schema == FUNDAMENTALS
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_declared_schema_wins(spark, store):
    df = spark.createDataFrame([(1, "007")], "company_id bigint, ticker string")
    folder = tempfile.mkdtemp(prefix="pregao-csv-") + "/stage"
    export_csv({"t": df}, folder)
    load_csv_folder(spark, folder, ["t"], {"t": df.schema}, store)
    assert store.read("t", df.schema).first()["ticker"] == "007"
    assert store.read("t", df.schema).select(F.col("ticker")).schema == df.select("ticker").schema


def test_ensure_and_append(spark, store):
    assert store.ensure("t", BARS) == 1
    assert store.read("t", BARS).count() == 0
    assert store.ensure("t", BARS) == 1                   # an existing table is left alone
    store.append("t", spark.createDataFrame([_bar("A", "2024-03-01")], BARS))
    store.append("t", spark.createDataFrame([_bar("B", "2024-03-02")], BARS))
    assert sorted(r["ticker"] for r in store.read("t", BARS).collect()) == ["A", "B"]
    assert store.version("t") == 3


def _count_written(spark, store, table):
    """Rows in the folders that the store itself has written for ``table``."""
    own = [p for p in store.partitions(table).values() if p.startswith(store.root)]
    return sum(spark.read.parquet(p).count() for p in own)


@pytest.mark.parametrize("scope", ["global", "ticker"])
def test_linked_history_copies_only_what_a_refresh_changes(spark, store, scope):
    """A history read in place gives the rows of a copied one, and old months stay where they are."""
    history = spark.createDataFrame(
        [_bar(t, f"2024-{m:02d}-10") for t in "ABC" for m in range(1, 7)] * 2
        + [("A", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)], BARS)
    source = f"{tempfile.mkdtemp(prefix='pregao-bars-')}/bars"
    history.write.parquet(source)
    copied = TableStore(spark, tempfile.mkdtemp(prefix="pregao-store-"))
    prices.seed_history(copied, history)
    prices.link_history(store, source)
    assert _rows(prices.read_history(store)) == _rows(history)
    # The second batch starts before the first, so more of the linked rows move.
    for first, later in (("2024-05-05", "2024-06-20"), ("2024-03-20", "2024-04-01"),
                         ("2024-06-01", "2024-07-01")):
        batch = spark.createDataFrame([_bar("A", first, 20.0), _bar("B", later, 21.0)], BARS)
        for target in (store, copied):
            prices.apply_batch(target, batch, scope)
        assert _rows(prices.read_history(store)) == _rows(prices.read_history(copied))
        if first == "2024-05-05":
            assert _count_written(spark, store, prices.HISTORY) <= 14
    assert store.partitions(prices.HISTORY)["linked"] == source


def test_refresh_joins_the_history_by_ticker_and_month(spark):
    history = spark.createDataFrame([_bar("A", "2024-03-01")], BARS)
    batch = spark.createDataFrame([_bar("A", "2024-02-03", 5.0)], BARS)
    plan = prices.refresh_history(history, batch)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftAnti" in line]
    assert len(joins) == 1 and "_month" in joins[0]


def test_a_load_parses_each_payload_once(spark, store, monkeypatch):
    from pregao.sources import quotes
    parses, parse = [], quotes.quote_elements
    monkeypatch.setattr(quotes, "quote_elements", lambda p: parses.append(1) or parse(p))
    prices.seed_history(store, spark.createDataFrame([], BARS))
    stamp = dt.datetime(2024, 12, 30)
    bar = {k: 1.0 for k in quotes.BAR_KEYS} | {"date": 1735300000}
    sent = [(1, 1, "A", stamp, 200, json.dumps({"results": [{"symbol": "A", "historicalDataPrice": [bar]}]})),
            (2, 1, "B", stamp, 200, "<html>")]
    loads.load_prices(store, spark.createDataFrame(sent, QUOTE_PAYLOADS), stamp.date())
    assert len(parses) == 1 and prices.read_history(store).count() == 1
    assert store.read("quote_rejects", "payload_id long, reason string").collect() == [(2, "bad_body")]
