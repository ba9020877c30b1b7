"""Streaming jobs: results equal the batch answer whatever the arrival order,
batch boundaries or restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pregao.operators.bars import daily_bars, rows_at_latest_ts
from pregao.operators.runs import run_status
from pregao.schemas import BARS, QUOTE_PAYLOADS, RUN_LOGS
from pregao.sources import quotes
from pregao.sources.store import TableStore
from pregao.streaming import incremental as inc


def _bars(spark):
    rows = []
    base = dt.datetime(2024, 12, 2, 13, 0)
    for d in range(6):
        for t in ["AAAA3", "BBBB4"]:
            rows.append((t, base + dt.timedelta(days=d), 10.0 + d, 10.0, 10.0, 10.0 + d, 5.0, None))
    # A late correction with a later timestamp, an intraday snapshot, a repeat and a NULL ts.
    rows.append(("AAAA3", base + dt.timedelta(days=5, hours=4), 99.0, 1.0, 1.0, 99.0, 1.0, 1.0))
    rows.append(("AAAA3", base + dt.timedelta(days=5, hours=2), 50.0, 1.0, 1.0, 50.0, 1.0, 1.0))
    rows.append(rows[0])
    rows.append(("BBBB4", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0))
    return spark.createDataFrame(rows, BARS)


def _land(df, folder, pieces, seed):
    """Write ``df`` into ``folder`` as ``pieces`` files, shuffled by ``seed``."""
    parts = df.withColumn("_k", (F.rand(seed) * pieces).cast("int"))
    for k in range(pieces):
        parts.filter(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(folder)


def _latest(spark, df_in, pieces, seed):
    work = tempfile.mkdtemp(prefix="pregao-stream-")
    landing = os.path.join(work, "landing")
    _land(df_in, landing, pieces, seed)
    store = TableStore(spark, os.path.join(work, "store"))
    stream = inc.landing_stream(spark, landing, BARS, files_per_batch=1)
    inc.stream_latest_bars(stream, store, os.path.join(work, "ck")).awaitTermination()
    return store, stream, work


def _key_rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_latest_bars_stream_matches_batch(spark):
    df = _bars(spark)
    expected = (rows_at_latest_ts(df).groupBy("ticker").agg(F.max("close").alias("close")))
    for pieces, seed in [(1, 1), (4, 2), (6, 3)]:
        store, _, _ = _latest(spark, df, pieces, seed)
        got = store.read("latest_bars", inc.LATEST_BARS)
        assert _key_rows(got, ["ticker", "close"]) == _key_rows(expected, ["ticker", "close"])


def test_daily_closes_stream_survives_restart(spark):
    df = _bars(spark)
    work = tempfile.mkdtemp(prefix="pregao-stream-")
    landing = os.path.join(work, "landing")
    store = TableStore(spark, os.path.join(work, "store"))
    ck = os.path.join(work, "ck")
    first, second = df.randomSplit([0.5, 0.5], seed=5)
    _land(first, landing, 2, 1)
    inc.stream_daily_closes(inc.landing_stream(spark, landing, BARS, files_per_batch=1),
                            store, ck).awaitTermination()
    _land(second, landing, 2, 2)
    inc.stream_daily_closes(inc.landing_stream(spark, landing, BARS, files_per_batch=1),
                            store, ck).awaitTermination()
    got = store.read("daily_closes", inc.DAILY_CLOSES)
    expected = daily_bars(df).select("ticker", "day", "ts", "close", F.col("rows").alias("bars"))
    cols = ["ticker", "day", "ts", "close", "bars"]
    assert _key_rows(got, cols) == _key_rows(expected, cols)


def test_replayed_batch_is_skipped(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="pregao-stream-"))
    batch = _bars(spark)
    calls = []

    def merge(b, i):
        calls.append(i)
        inc.merge_daily_closes(store, "daily_closes", b, i)
    run = inc._once_per_batch(store, "daily_closes", merge)
    run(batch, 0)
    run(batch, 0)
    assert calls == [0]
    total = store.read("daily_closes", inc.DAILY_CLOSES).agg(F.sum("bars")).first()[0]
    assert total == batch.filter(F.col("ts").isNotNull()).count()


def test_first_load_of_daily_closes_groups_bars_once(spark, monkeypatch):
    store = TableStore(spark, tempfile.mkdtemp(prefix="pregao-stream-"))
    plans, write = [], store.replace_partitions

    def spy(name, df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(name, df, *args, **kwargs)

    monkeypatch.setattr(store, "replace_partitions", spy)
    df = _bars(spark)
    inc.merge_daily_closes(store, "daily_closes", df, 0)
    assert plans[0].count("Exchange hashpartitioning") == 1 and "InMemory" not in plans[0]
    inc.merge_daily_closes(store, "daily_closes", df, 1)
    got = store.read("daily_closes", inc.DAILY_CLOSES)
    expected = daily_bars(df).select("ticker", "day", "close", (2 * F.col("rows")).alias("bars"))
    assert _key_rows(got, expected.columns) == _key_rows(expected, expected.columns)


def test_daily_closes_begin_with_a_batch_without_times(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="pregao-stream-"))
    df = _bars(spark)
    inc.merge_daily_closes(store, "daily_closes", df.filter("ts IS NULL"), 0)
    assert store.read("daily_closes", inc.DAILY_CLOSES).count() == 0
    for batch_id, rows in enumerate([df, df.filter("ts IS NULL"), df.limit(0)], 1):
        inc.merge_daily_closes(store, "daily_closes", rows, batch_id)
        assert store.read("daily_closes", inc.DAILY_CLOSES).agg(F.sum("bars")).first()[0] == 15


def test_run_status_stream_counts_repeated_lines_once(spark):
    t0 = dt.datetime(2024, 12, 27, 6, 0)
    lines = [(100, 1, t0, "Início da carga"), (100, 2, t0 + dt.timedelta(seconds=1), "ABCD3 -> Erro 429"),
             (101, 1, t0, "tudo certo"), (101, 2, t0 + dt.timedelta(seconds=3), "fim, sem erros"),
             (102, 1, t0, "ok")]
    df = spark.createDataFrame(lines + lines[:2], RUN_LOGS)
    work = tempfile.mkdtemp(prefix="pregao-stream-")
    landing = os.path.join(work, "landing")
    _land(df, landing, 3, 4)
    store = TableStore(spark, os.path.join(work, "store"))
    stream = inc.landing_stream(spark, landing, RUN_LOGS, files_per_batch=1)
    inc.stream_run_status(stream, store, os.path.join(work, "ck")).awaitTermination()
    got = store.read("run_status", inc.RUN_STATUS)
    cols = ["run_id", "line_count", "error_lines", "failed", "started_at", "ended_at"]
    assert _key_rows(got, cols) == _key_rows(run_status(df.distinct()), cols)


def test_a_kept_store_refuses_another_checkpoint(spark):
    store, _, work = _latest(spark, _bars(spark), 1, 1)
    stream = inc.landing_stream(spark, os.path.join(work, "landing"), BARS)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        inc.stream_latest_bars(stream, store, os.path.join(work, "other")).awaitTermination()
    inc.stream_latest_bars(stream, store, os.path.join(work, "ck")).awaitTermination()


def test_each_quote_batch_writes_its_own_rows_alone(spark):
    """Rejects and applied payloads are added per batch; a repeated batch or payload adds nothing."""
    store = TableStore(spark, tempfile.mkdtemp(prefix="pregao-stream-"))
    bar = {k: 1.0 for k in quotes.BAR_KEYS} | {"date": 1735300000}
    good = json.dumps({"results": [{"symbol": "A", "historicalDataPrice": [bar]}]})

    def payloads(*ids):
        return spark.createDataFrame([(i, 1, "A", dt.datetime(2024, 12, i), 200, body)
                                      for i in ids for body in ([good, "<html>"][i % 2],)], QUOTE_PAYLOADS)
    for number, ids in enumerate([(1, 2), (3, 4), (5, 6)]):
        inc.merge_quote_batch(store, payloads(*ids), number)
    inc.merge_quote_batch(store, payloads(5, 6), 2)
    for table in ("quote_rejects", "applied_payloads"):
        assert [spark.read.parquet(p).count() for p in store.partitions(table).values()] == [1, 1, 1]
    inc.merge_quote_batch(store, payloads(1, 2), 3)
    assert sorted(r["payload_id"] for r in inc.reject_table(store).collect()) == [1, 3, 5]
