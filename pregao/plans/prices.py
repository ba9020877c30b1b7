"""Price loading: quote batches to bars, latest bars, quote headers, and the
incremental refresh of stored price history.

A refresh replaces history from a cutoff day on with a new batch, either
market-wide (the batch's earliest day cuts every ticker) or per ticker (each
batch ticker is cut at its own earliest batch day, so one failed fetch or one
old bar cannot wipe other tickers' recent history). The row logic is a pure
function of two DataFrames; the store-backed pipeline reads and rewrites
only the months on or after the earliest cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.functions.expressions import day_of
from pregao.operators.bars import BAR_COLUMNS, rows_at_latest_ts
from pregao.schemas import BARS, QUOTE_FIELDS
from pregao.sources.quotes import fetched_on, parse_quote_bars, parse_quote_headers
from pregao.sources.store import LINKED, TableStore

BATCH_DAY = dt.date(2024, 12, 30)
HISTORY = "bars"
MONTH = "month"


def batch_bars(payloads: DataFrame, day: dt.date | None = BATCH_DAY) -> DataFrame:
    """Usable bars of the payloads fetched on ``day`` (all payloads if None)."""
    chosen = payloads if day is None else fetched_on(payloads, day)
    return parse_quote_bars(chosen)


def one_bar_per_day(bars: DataFrame) -> DataFrame:
    """One bar per ticker and day: greatest ts, then latest fetched_at, then
    greatest payload_id (then later position in the payload)."""
    order = F.struct("ts", "fetched_at", "payload_id", "position")
    best = (bars.withColumn("day", day_of("ts"))
            .groupBy("ticker", "day")
            .agg(F.max_by(F.struct(*BAR_COLUMNS), order).alias("b")))
    return best.select(*[F.col(f"b.{c}").alias(c) for c in BAR_COLUMNS])


def batch_latest_bars(payloads: DataFrame, day: dt.date | None = BATCH_DAY) -> DataFrame:
    """Every batch bar at its ticker's greatest batch ts (ties and repeats kept)."""
    return latest_of_bars(batch_bars(payloads, day))


def latest_of_bars(bars: DataFrame) -> DataFrame:
    """Every parsed bar at its ticker's greatest ts (ties and repeats kept)."""
    return rows_at_latest_ts(bars.select(*BAR_COLUMNS))


def refresh_history(history: DataFrame, batch: DataFrame, scope: str = "ticker",
                    spans: DataFrame | None = None) -> DataFrame:
    """History after applying ``batch`` (one bar per ticker and day).

    ``scope="global"`` removes every stored row dated on or after the batch's
    earliest day; ``scope="ticker"`` removes, for each batch ticker, its rows
    on or after its own earliest batch day, or, with ``spans`` (ticker, first_day,
    until), those inside a span of its ticker. Rows with a NULL ts always stay;
    an empty batch changes nothing. Tickers meet by month, so a ticker with most of
    the rows is spread over its months.
    """
    hist = history.select(*BAR_COLUMNS)
    new = batch.select(*BAR_COLUMNS)
    day = day_of("ts")
    if scope == "global":
        cutoff = new.select(F.min(day_of("ts"))).scalar()
        kept = hist.filter(F.col("ts").isNull() | cutoff.isNull() | (day < cutoff))
    elif scope == "ticker":
        if spans is None:
            spans = new.groupBy("ticker").agg(day_of(F.min("ts")).alias("first_day"),
                                              F.lit(None).cast("date").alias("until"))
        last = F.coalesce("until", hist.select(day_of(F.max("ts"))).scalar())
        months = F.sequence(F.trunc("first_day", "month"),
                            F.trunc(F.greatest("first_day", last), "month"),
                            F.expr("INTERVAL 1 MONTH"))
        by_month = spans.select("ticker", "first_day", "until", F.explode(months).alias("_month"))
        kept = hist.join(by_month, (hist["ticker"] == by_month["ticker"])
                         & (F.trunc(day, "month") == by_month["_month"])
                         & (day >= by_month["first_day"])
                         & (by_month["until"].isNull() | (day < by_month["until"])), "left_anti")
    else:
        raise ValueError(f"unknown refresh scope {scope!r}")
    return kept.unionByName(new)


def _months_between(lo: dt.date, hi: dt.date) -> list[str]:
    months, y, m = [], lo.year, lo.month
    while (y, m) <= (hi.year, hi.month):
        months.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def month_of(ts: F.Column | str = "ts") -> F.Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "yyyy-MM")


# --- store-backed history -------------------------------------------------

def seed_history(store: TableStore, bars: DataFrame) -> int:
    """Publish ``bars`` as the stored history, one folder per month."""
    return store.import_partitioned(HISTORY, bars.select(*BAR_COLUMNS)
                                    .withColumn(MONTH, month_of()), MONTH)


def link_history(store: TableStore, path: str) -> int:
    """Publish the bars stored at ``path`` as the history; refreshes copy what they change."""
    return store.link(HISTORY, path)


def read_history(store: TableStore) -> DataFrame:
    return store.read(HISTORY, BARS)


def apply_batch(store: TableStore, batch: DataFrame, scope: str = "ticker",
                spans: DataFrame | None = None) -> int | None:
    """Refresh the stored history with ``batch``, rewriting only affected months.

    The batch's first and last day are brought to the Spark driver to choose the
    month folders; rows of those months are read, refreshed and staged as a
    new version. Months the refresh leaves empty drop out of the manifest. Of a
    linked history, only the rows from the first such month on are copied.
    Returns the new version, or None for an empty batch.
    """
    batch = batch.select(*BAR_COLUMNS).cache()
    span = batch.select(F.min(day_of("ts")).alias("lo"), F.max(day_of("ts")).alias("hi")).first()
    if span["lo"] is None:
        batch.unpersist()
        return None
    months = _months_between(span["lo"], span["hi"])
    affected = sorted({p for p in store.partitions(HISTORY) if p[:1].isdigit() and p >= months[0]}
                      | set(months))
    first = F.lit(f"{months[0]}-01").cast("timestamp_ntz")
    rows = store.read(HISTORY, BARS, parts=affected).unionByName(
        store.read(HISTORY, BARS, parts=[LINKED]).where(F.col("ts") >= first))
    refreshed = refresh_history(rows, batch, scope, spans).withColumn(MONTH, month_of())
    version = store.replace_partitions(HISTORY, refreshed, MONTH, affected,
                                       linked_until=("ts", f"{months[0]}-01"))
    batch.unpersist()
    return version


def quote_headers_with_time(payloads: DataFrame) -> DataFrame:
    """Quote headers with the payload's fetched_at (one pass over the payloads)."""
    return parse_quote_headers(payloads, keep=("fetched_at",))


def latest_quotes(payloads: DataFrame) -> DataFrame:
    """One header per symbol (exact text) from its newest payload with a usable bar."""
    names = [name for _, name, _ in QUOTE_FIELDS if name != "symbol"]
    h = quote_headers_with_time(payloads)
    best = (h.groupBy("symbol")
            .agg(F.max_by(F.struct("payload_id", "fetched_at", *names),
                          F.struct("fetched_at", "payload_id")).alias("q")))
    return best.select("symbol", "q.payload_id", "q.fetched_at", *[f"q.{n}" for n in names])
