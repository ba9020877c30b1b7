"""Structured Streaming versions of the incremental jobs.

Rows arrive as files in a landing folder (``readStream``); every micro-batch
is merged into a table of the versioned store by ``foreachBatch``. The merge
commits by publishing a new table version tagged with the batch id, so a
batch replayed after a crash (Spark re-runs the last uncommitted batch with
the same data) is recognised and skipped: a restart neither loses nor
repeats rows. Merges keep "latest wins" results independent of arrival order
and batch boundaries: the winner is chosen by timestamp and values, never by
arrival, and no row is dropped for lateness.

Output tables stay small per batch: latest bars and run status hold one row
per key and are rewritten whole; daily closes are stored by month and only
the months a batch touches are rewritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pregao.functions.expressions import bar_order, day_of
from pregao.operators.runs import is_error_line
from pregao.plans import prices
from pregao.schemas import BAR_VALUES, BARS, QUOTE_PAYLOADS, RUN_LOGS
from pregao.session import stored
from pregao.sources import quotes
from pregao.sources.store import TableStore

LATEST_BARS = T.StructType(BARS.fields)
DAILY_CLOSES = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("ts", T.TimestampNTZType()), T.StructField("close", T.DoubleType()),
    T.StructField("bars", T.LongType())])
_CHECKPOINT = T.StructType([T.StructField("id", T.StringType())])
RUN_STATUS = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("line_count", T.LongType()),
    T.StructField("error_lines", T.LongType()), T.StructField("failed", T.BooleanType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType())])


def landing_stream(spark: SparkSession, folder: str, schema: T.StructType,
                   table_file: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, or of one table in it.

    ``table_file`` names the table, a single file or a folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # As a pattern, since a stream's path must otherwise be a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{{{table_file}}}" if table_file else folder)


def _once_per_batch(store: TableStore, table: str,
                    merge: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a merge so a replayed batch already published for ``table`` is skipped."""
    def run(batch: DataFrame, batch_id: int) -> None:
        done = store.tag(table)
        if done is not None and done >= batch_id:
            return
        merge(batch, batch_id)
    return run


def _append_once(store: TableStore, table: str, rows: DataFrame, batch_id: int) -> None:
    """Add ``rows`` to ``table``, unless this batch has added its rows before."""
    done = store.tag(table)
    if done is None or done < batch_id:
        store.append(table, rows, tag=batch_id)


def _bound(store: TableStore, name: str, checkpoint: str,
           merge: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``merge``, refused for a store that another checkpoint has filled.

    Batch numbers belong to a checkpoint: those of another one would pass for known
    batches and lose their rows. The store keeps the identity of its checkpoint.
    """
    checked = []

    def run(batch: DataFrame, batch_id: int) -> None:
        if not checked:
            own = batch.sparkSession.read.json(f"{checkpoint}/metadata").first()["id"]
            known = store.read(f"{name}_checkpoint", _CHECKPOINT).first()
            if known is None:
                store.replace(f"{name}_checkpoint", store.spark.createDataFrame([(own,)], _CHECKPOINT))
            elif known["id"] != own:
                raise ValueError(f"{name} was filled from another checkpoint than {checkpoint}")
            checked.append(own)
        merge(batch, batch_id)
    return run


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool, name: str,
           store: TableStore) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(_bound(store, name, checkpoint, fn))
              .option("checkpointLocation", checkpoint).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


# --- latest bar per ticker ------------------------------------------------

def merge_latest_bars(store: TableStore, table: str, batch: DataFrame, batch_id: int) -> None:
    """Union the table with the batch and keep each ticker's best bar."""
    best = (batch.filter(F.col("ts").isNotNull())
            .groupBy("ticker").agg(F.max(bar_order()).alias("b")))
    current = store.read(table, LATEST_BARS).groupBy("ticker").agg(F.max(bar_order()).alias("b"))
    merged = (current.unionByName(best).groupBy("ticker").agg(F.max("b").alias("b"))
              .select("ticker", *[F.col(f"b.{c}").alias(c) for c in ["ts", *BAR_VALUES]]))
    store.replace(table, merged, tag=batch_id)


def stream_latest_bars(bars: DataFrame, store: TableStore, checkpoint: str,
                       table: str = "latest_bars", available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` holding each ticker's latest bar while bars stream in."""
    fn = _once_per_batch(store, table, lambda b, i: merge_latest_bars(store, table, b, i))
    return _start(bars, fn, checkpoint, available_now, table, store)


# --- one close per ticker and day -----------------------------------------

def merge_daily_closes(store: TableStore, table: str, batch: DataFrame, batch_id: int) -> None:
    """Merge the batch's day bars into the month folders it touches."""
    month = F.date_format("day", "yyyy-MM")
    per_day = (batch.filter(F.col("ts").isNotNull()).withColumn("day", day_of("ts"))
               .groupBy("ticker", "day")
               .agg(F.max(F.struct("ts", "close")).alias("b"), F.count(F.lit(1)).alias("bars")))
    if not store.partitions(table):
        # The first load, often years of bars, meets no stored rows: it is written as it is.
        first = per_day.select("ticker", "day", "b.ts", "b.close", "bars", month.alias("month"))
        store.replace_partitions(table, first, "month", [], tag=batch_id)
        return
    per_day = per_day.cache()
    months = sorted(r[0] for r in per_day.select(month).distinct().collect())
    if not months:
        per_day.unpersist()
        return
    current = (store.read(table, DAILY_CLOSES, parts=months)
               .select("ticker", "day", F.struct("ts", "close").alias("b"), "bars"))
    merged = (current.unionByName(per_day).groupBy("ticker", "day")
              .agg(F.max("b").alias("b"), F.sum("bars").cast("long").alias("bars"))
              .select("ticker", "day", "b.ts", "b.close", "bars", month.alias("month")))
    store.replace_partitions(table, merged, "month", months, tag=batch_id)
    per_day.unpersist()


def stream_daily_closes(bars: DataFrame, store: TableStore, checkpoint: str,
                        table: str = "daily_closes", available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` holding one close per ticker and day while bars stream in."""
    fn = _once_per_batch(store, table, lambda b, i: merge_daily_closes(store, table, b, i))
    return _start(bars, fn, checkpoint, available_now, table, store)


# --- run status from log lines --------------------------------------------

def merge_run_status(store: TableStore, table: str, batch: DataFrame, batch_id: int) -> None:
    """Add the batch's (already de-duplicated) lines to each run's counters."""
    per_run = (batch.groupBy("run_id")
               .agg(F.count(F.lit(1)).cast("long").alias("line_count"),
                    F.count(F.when(is_error_line("line"), F.lit(1))).cast("long")
                    .alias("error_lines"),
                    F.min("logged_at").alias("started_at"), F.max("logged_at").alias("ended_at")))
    current = store.read(table, RUN_STATUS).drop("failed")
    merged = (current.unionByName(per_run).groupBy("run_id")
              .agg(F.sum("line_count").cast("long").alias("line_count"),
                   F.sum("error_lines").cast("long").alias("error_lines"),
                   F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"))
              .select("run_id", "line_count", "error_lines",
                      (F.col("error_lines") > 0).alias("failed"), "started_at", "ended_at"))
    store.replace(table, merged, tag=batch_id)


def stream_run_status(logs: DataFrame, store: TableStore, checkpoint: str,
                      table: str = "run_status", available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` holding pass/fail per run while log lines stream in.

    A line delivered twice (same run_id and line_no) counts once: the stream
    de-duplicates on that key with checkpointed state before merging.
    """
    unique = logs.dropDuplicates(["run_id", "line_no"])
    fn = _once_per_batch(store, table, lambda b, i: merge_run_status(store, table, b, i))
    return _start(unique, fn, checkpoint, available_now, table, store)


# --- continuous price load ------------------------------------------------

def merge_quote_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Load one batch of quote payloads.

    Every merge is idempotent (latest wins by fetched time and payload id,
    rejects and applied payloads are added once per batch, the history refresh is
    per ticker), so a partly applied batch that is replayed gives the same tables.
    Payloads are parsed once, and what a batch writes does not grow with the
    number of batches before it.
    """
    batch = stored(quotes.quote_elements(batch).drop("body"), "batch")
    bars = quotes.parse_quote_bars(batch)

    # Latest bar per ticker: greatest ts, then latest fetched_at, then payload id.
    order = F.struct("ts", "fetched_at", "payload_id", "position")
    best = (bars.groupBy("ticker")
            .agg(F.max_by(F.struct(*BARS.fieldNames(), "fetched_at", "payload_id", "position"),
                          order).alias("b")))
    current = store.read("latest_bars", _LATEST_WITH_ORDER)
    merged = (current.select("ticker", F.struct(*BARS.fieldNames(), "fetched_at", "payload_id",
                                                "position").alias("b"))
              .unionByName(best)
              .groupBy("ticker")
              .agg(F.max_by("b", F.struct("b.ts", "b.fetched_at", "b.payload_id", "b.position"))
                   .alias("b"))
              .select("b.*"))
    store.replace("latest_bars", merged, tag=batch_id)

    # Quote headers by symbol, newest fetched payload wins.
    headers = prices.quote_headers_with_time(batch)
    names = [c for c in headers.columns if c != "symbol"]
    old_headers = store.read("quotes", headers.schema) if store.exists("quotes") else None
    both = headers if old_headers is None else old_headers.unionByName(headers)
    newest = (both.groupBy("symbol")
              .agg(F.max_by(F.struct(*names), F.struct("fetched_at", "payload_id")).alias("q"))
              .select("symbol", *[F.col(f"q.{n}").alias(n) for n in names]))
    store.replace("quotes", newest, tag=batch_id)

    _append_once(store, "quote_rejects", quotes.quote_rejects(batch), batch_id)

    # Per-ticker refresh of the stored history, in the order of fetching.
    owned, spans = _owned_days(store, bars, batch_id)
    if store.exists(prices.HISTORY):
        prices.apply_batch(store, prices.one_bar_per_day(owned), scope="ticker", spans=spans)
    else:
        prices.seed_history(store, prices.one_bar_per_day(owned))


def _owned_days(store: TableStore, bars: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The bars that stand after all payloads seen so far, and the days they replace.

    A payload owns the days from its first bar up to the first bar of any payload
    of the ticker fetched later, so payloads may arrive in any order. The stored
    list of payloads (one row each) makes late ones stop where newer data starts.
    """
    key = ["ticker", "fetched_at", "payload_id"]
    seen = bars.groupBy(*key).agg(F.min(day_of("ts")).alias("first_day"))
    _append_once(store, "applied_payloads", seen, batch_id)
    later = (Window.partitionBy("ticker").orderBy(F.desc("fetched_at"), F.desc("payload_id"))
             .rowsBetween(Window.unboundedPreceding, -1))
    spans = (store.read("applied_payloads", seen.schema)
             .join(bars.select("ticker").distinct(), "ticker", "left_semi").dropDuplicates(key)
             .withColumn("until", F.min("first_day").over(later))
             .join(bars.select(*key).distinct(), key, "left_semi"))
    owned = bars.join(spans, key).filter(
        F.col("until").isNull() | (day_of("ts") < F.col("until"))).select(bars.columns)
    return owned, spans.select("ticker", "first_day", "until")


QUOTE_REJECTS = T.StructType([
    T.StructField("payload_id", T.LongType()), T.StructField("run_id", T.LongType()),
    T.StructField("ticker", T.StringType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("reason", T.StringType())])
_LATEST_WITH_ORDER = T.StructType(BARS.fields + [
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("payload_id", T.LongType()),
    T.StructField("position", T.LongType())])


def stream_quote_refresh(payloads: DataFrame, store: TableStore, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Run the price load continuously over arriving quote payloads."""
    return _start(payloads, lambda b, i: merge_quote_batch(store, b, i), checkpoint,
                  available_now, "quote_refresh", store)


def reject_table(store: TableStore) -> DataFrame:
    """Rejected payloads of ``stream_quote_refresh``, each once however often it arrived."""
    return store.read("quote_rejects", QUOTE_REJECTS).dropDuplicates(["payload_id"])


def latest_bar_table(store: TableStore) -> DataFrame:
    """The latest-bar table written by ``stream_quote_refresh`` (bar columns only)."""
    return store.read("latest_bars", _LATEST_WITH_ORDER).select(*BARS.fieldNames())


SOURCES = {"price_bars": BARS, "run_logs": RUN_LOGS, "quote_payloads": QUOTE_PAYLOADS}


def ceiling_alerts(payloads: DataFrame, ceilings: DataFrame) -> DataFrame:
    """Quotes at or below their ticker's ceiling price, from payloads at rest or as a stream.

    Columns: payload_id, ticker (as requested), fetched_at, price, ceiling, upside_pct.
    Each payload is judged by itself, so neither order nor batches matter.
    """
    price = F.col("regular_market_price")
    return (quotes.parse_quote_headers(payloads, keep=("ticker", "fetched_at"))
            .join(ceilings, "ticker")
            .filter((price > 0) & (price <= F.col("ceiling")))
            .select("payload_id", "ticker", "fetched_at", price.alias("price"), "ceiling",
                    ((F.col("ceiling") - price) / price * 100).alias("upside_pct")))


def stream_ceiling_alerts(stream: DataFrame, ceilings: DataFrame, folder: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the alerts to ``folder`` as Parquet.

    The file sink lists the files of each finished batch, so a batch that runs
    again after a stop neither loses nor repeats an alert.
    """
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return (ceiling_alerts(stream, ceilings).writeStream.format("parquet")
            .option("checkpointLocation", checkpoint).queryName("ceiling_alerts")
            .trigger(**trigger).start(folder))
