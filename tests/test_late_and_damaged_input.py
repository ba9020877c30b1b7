"""Payloads that arrive late, damaged or not at all, and tables stored as folders."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pregao.plans import loads, prices
from pregao.schemas import BARS, QUOTE_PAYLOADS, QUOTES
from pregao.session import scratch_path
from pregao.sources import json as text
from pregao.sources import quotes
from pregao.sources.store import TableStore
from pregao.sources.tables import read_table, table_path
from pregao.streaming import incremental, jobs

DAY = dt.datetime(2024, 12, 30)


def body(days, close, later=()):
    bars = [{"date": int(dt.datetime(2024, 12, d, 13, tzinfo=dt.timezone.utc).timestamp()), "open": 1,
             "high": 1, "low": 1, "close": close, "volume": 1, "adjustedClose": 1} for d in days]
    return json.dumps({"results": [{"symbol": "ABCD3", "historicalDataPrice": bars}, *later]})


def payloads(spark, rows):
    """Rows of (payload_id, fetched_at, body) as quote payloads of one ticker."""
    values = {"run_id": 1, "ticker": "ABCD3", "http_status": 200}
    names = QUOTE_PAYLOADS.fieldNames()
    full = [{**values, "payload_id": i, "fetched_at": at, "body": b} for i, at, b in rows]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in full], QUOTE_PAYLOADS)


def test_quote_bodies_read_the_first_result_only(spark):
    # Bodies damaged on purpose for the test.
    bad = {3: "{not json", 4: body([2], 1)[:-30], 5: '{"results": []}', 6: '{"results": [5]}', 7: None}
    rows = [(1, DAY, body([2], 5)), (2, DAY, body([2], 6, later=[5, "x"])),
            *((i, DAY, b) for i, b in bad.items())]
    table = payloads(spark, rows)
    closes = {r["payload_id"]: r["close"] for r in quotes.parse_quote_bars(table).collect()}
    assert closes == {1: 5.0, 2: 6.0}
    reasons = {r["payload_id"]: r["reason"] for r in quotes.quote_rejects(table).collect()}
    assert reasons == {3: "bad_body", 4: "bad_body", 5: "no_results", 6: "no_bars", 7: "bad_body"}


def test_only_numeric_text_is_a_number(spark):
    texts = ["1", " -2.5e3 ", ".5", "3.", "12f", "1d", "Infinity", "NaN", "", "0x1", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(text.number("t"))
    assert [r[0] for r in df.collect()] == [1, -2500, .5, 3] + [None] * 7


@pytest.mark.parametrize("batches", [[[0, 1]], [[0], [1]], [[1], [0]], [[1], [0], [0, 1]]])
def test_late_payloads_leave_newer_days_alone(spark, batches):
    sent = [(1, dt.datetime(2024, 12, 26), body([20, 23, 26], 1)),
            (2, dt.datetime(2024, 12, 30), body([23, 27, 30], 2))]
    store = TableStore(spark, scratch_path(spark, "late"))
    for number, picked in enumerate(batches):
        incremental.merge_quote_batch(store, payloads(spark, [sent[i] for i in picked]), number)
    history = {r["ts"].day: r["close"] for r in prices.read_history(store).collect()}
    assert history == {20: 1.0, 23: 2.0, 27: 2.0, 30: 2.0}


def test_a_run_without_usable_payloads_changes_only_the_rejects(spark):
    store = TableStore(spark, scratch_path(spark, "failed"))
    prices.seed_history(store, spark.createDataFrame([], BARS))
    for number, sent in enumerate((body([27, 30], 2), "<html>")):
        loads.load_prices(store, payloads(spark, [(number, DAY, sent)]), DAY.date())
    assert prices.read_history(store).count() == 2
    assert store.read("quotes", QUOTES).count() == store.read("latest_bars", BARS).count() == 1
    assert store.read("quote_rejects", quotes.quote_rejects(payloads(spark, [])).schema).count() == 1


def test_streams_read_tables_of_many_files(spark, sf_tiny):
    root = scratch_path(spark, "folders")
    for name in ("price_bars", "run_logs"):
        read_table(spark, sf_tiny, name).repartition(3).write.parquet(table_path(root, name))
    for job in (jobs.run_stream_latest_bars, jobs.run_stream_run_status):
        files, folder = (sorted(map(str, job(spark, r).collect())) for r in (sf_tiny, root))
        assert files == folder != []
    with pytest.raises(ValueError, match="together"):
        jobs.run_stream_run_status(spark, root, store_root=f"{root}/kept")
