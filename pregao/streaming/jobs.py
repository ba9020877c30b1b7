"""Runnable streaming jobs over a folder of landed tables.

Each job reads one table of the folder as a stream, processes everything
that has landed (``availableNow``), and returns the table it maintains. The
store and the checkpoint live in a fresh folder under the session's shared
checkpoint folder; a caller that keeps ``store_root`` and ``checkpoint``
across calls resumes where the previous run stopped. The two belong together:
batches are numbered by the checkpoint, and the store skips known numbers, so a
store refuses any checkpoint but its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pregao.plans.valuation import CURRENT_YEAR, TARGET_PCT, barsi_ceilings
from pregao.schemas import BARS, QUOTE_PAYLOADS, RUN_LOGS
from pregao.session import materialize, scratch_path
from pregao.sources.store import TableStore
from pregao.sources.tables import read_table
from pregao.streaming import incremental as inc


def _paths(spark: SparkSession, store_root: str | None, checkpoint: str | None):
    if (store_root is None) != (checkpoint is None):
        raise ValueError("keep store_root and checkpoint together, or neither")
    base = scratch_path(spark, "stream")
    return store_root or f"{base}/store", checkpoint or f"{base}/checkpoint"


def run_stream_latest_bars(spark: SparkSession, root: str, store_root: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Latest bar per ticker, maintained from price bars read as a stream."""
    store_root, checkpoint = _paths(spark, store_root, checkpoint)
    store = TableStore(spark, store_root)
    stream = inc.landing_stream(spark, root, BARS, "price_bars.parquet")
    inc.stream_latest_bars(stream, store, checkpoint).awaitTermination()
    return store.read("latest_bars", inc.LATEST_BARS)


def run_stream_daily_closes(spark: SparkSession, root: str, store_root: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """One close per ticker and day, maintained from price bars read as a stream."""
    store_root, checkpoint = _paths(spark, store_root, checkpoint)
    store = TableStore(spark, store_root)
    stream = inc.landing_stream(spark, root, BARS, "price_bars.parquet")
    inc.stream_daily_closes(stream, store, checkpoint).awaitTermination()
    return store.read("daily_closes", inc.DAILY_CLOSES)


def run_stream_run_status(spark: SparkSession, root: str, store_root: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Pass or fail per run, maintained from log lines read as a stream."""
    store_root, checkpoint = _paths(spark, store_root, checkpoint)
    store = TableStore(spark, store_root)
    stream = inc.landing_stream(spark, root, RUN_LOGS, "run_logs.parquet")
    inc.stream_run_status(stream, store, checkpoint).awaitTermination()
    return store.read("run_status", inc.RUN_STATUS)


def run_stream_quote_refresh(spark: SparkSession, root: str, store_root: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Latest bar per ticker from the continuous price load over quote payloads."""
    store_root, checkpoint = _paths(spark, store_root, checkpoint)
    store = TableStore(spark, store_root)
    stream = inc.landing_stream(spark, root, QUOTE_PAYLOADS, "quote_payloads.parquet")
    inc.stream_quote_refresh(stream, store, checkpoint).awaitTermination()
    return inc.latest_bar_table(store)


def run_stream_ceiling_alerts(spark: SparkSession, root: str, store_root: str | None = None,
                              checkpoint: str | None = None,
                              current_year: int = CURRENT_YEAR,
                              target_pct: float = TARGET_PCT) -> DataFrame:
    """Quotes at which a stock can be bought within its ceiling price, from quote
    payloads read as a stream; dividends, prices and companies are read as stored."""
    store_root, checkpoint = _paths(spark, store_root, checkpoint)
    ceilings = materialize(barsi_ceilings(
        read_table(spark, root, "dividend_amounts"), read_table(spark, root, "price_bars"),
        read_table(spark, root, "company_metrics"), current_year, target_pct))
    stream = inc.landing_stream(spark, root, QUOTE_PAYLOADS, "quote_payloads.parquet")
    folder = f"{store_root}/ceiling_alerts"
    inc.stream_ceiling_alerts(stream, ceilings, folder, checkpoint).awaitTermination()
    return spark.read.parquet(folder)
