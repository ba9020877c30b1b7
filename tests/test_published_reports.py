"""Reports published as one set, jobs with named stores and dates, gaps and alerts."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pregao.operators.bars import rows_at_latest_ts
from pregao.plans.history import missing_sessions
from pregao.schemas import BARS, QUOTE_PAYLOADS
from pregao.streaming import incremental


def bars(spark, rows):
    """Bars from (ticker, day of December 2024 or None, close)."""
    return spark.createDataFrame(
        [(t, d and dt.datetime(2024, 12, d, 17), *[float(c)] * 4, 1.0, float(c)) for t, d, c in rows],
        BARS.names).select([F.col(f.name).cast(f.dataType) for f in BARS])


def test_missing_sessions_are_the_trading_days_between_two_bars(spark):
    every = [(f"T{i}", d, 1) for i in range(20) for d in (2, 3, 4, 5, 6)]
    rows = [*every, ("GAPS", 2, 1), ("GAPS", 2, 2), ("GAPS", 5, 1), ("GAPS", 10, 1), ("GAPS", None, 1),
            ("LATE", 4, 1), ("ODD", 1, 1), ("ODD", 3, 1), ("ODD", 9, 1)]
    got = {(r.ticker, r.day.day) for r in missing_sessions(bars(spark, rows)).collect()}
    # The 1st, 9th and 10th have too few tickers to be trading days.
    assert got == {("GAPS", 3), ("GAPS", 4), ("GAPS", 6), ("ODD", 2), ("ODD", 4), ("ODD", 5), ("ODD", 6)}
    assert missing_sessions(bars(spark, rows[:1])).count() == 0


def test_latest_rows_need_no_shuffle_of_the_history(spark):
    found = rows_at_latest_ts(bars(spark, [("A", 2, 1), ("A", 3, 2), ("A", 3, 2), ("B", 2, 5), ("B", None, 9)]))
    assert sorted((r.ticker, r.close) for r in found.collect()) == [("A", 2), ("A", 2), ("B", 5)]
    assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()


def quote(price):
    bar = {"date": 1735500000, "open": 1, "high": 1, "low": 1, "close": 1, "volume": 1, "adjustedClose": 1}
    return json.dumps({"results": [{"symbol": "X", "regularMarketPrice": price, "historicalDataPrice": [bar]}]})


def test_alerts_are_kept_once_over_restarts(spark, tmp_path):
    ceilings = spark.createDataFrame([("AAAA3", 10.0), ("BBBB3", 1.0)], "ticker string, ceiling double")
    at = dt.datetime(2024, 12, 30, 20)
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "alerts", "checkpoint"))

    def land(rows):
        values = {"run_id": 1, "fetched_at": at, "http_status": 200}
        spark.createDataFrame([tuple((values | {"payload_id": i, "ticker": t, "body": quote(p)})[n]
                                     for n in QUOTE_PAYLOADS.names) for i, t, p in rows],
                              QUOTE_PAYLOADS).write.mode("append").parquet(landing)
        stream = incremental.landing_stream(spark, landing, QUOTE_PAYLOADS)
        incremental.stream_ceiling_alerts(stream, ceilings, out, checkpoint).awaitTermination()
        return {(r.payload_id, r.price, round(r.upside_pct, 6)) for r in spark.read.parquet(out).collect()}

    first = {(1, 8.0, 25.0), (2, 10.0, 0.0)}
    assert land([(1, "AAAA3", 8), (2, "AAAA3", 10), (3, "AAAA3", 10.5), (4, "BBBB3", 2),
                 (5, "CCCC3", 1), (6, "AAAA3", 0), (7, "AAAA3", None)]) == first
    assert land([(8, "BBBB3", 0.5)]) == first | {(8, 0.5, 100.0)}
    assert spark.read.parquet(out).count() == 3
