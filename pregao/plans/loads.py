"""Loading pipelines: raw payloads to the published tables.

Every pipeline validates, stages and only then publishes (see
``sources.store``): a refused or failed load leaves the previous version of
each table readable. Rejected payloads are published next to the data with a
reason, and each pipeline returns the row and column counts of what it
wrote.

The ``run_*`` functions run a pipeline over the raw tables under a root
folder into a fresh store under the session's shared checkpoint folder and
return the published table, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.operators.runs import load_audit
from pregao.plans import prices
from pregao.schemas import (
    BARS, DIVIDEND_AMOUNTS, DIVIDEND_YIELDS, FUNDAMENTALS, INCOME_STATEMENTS, QUOTES,
    REFRESH_STAMP, REJECTS)
from pregao.session import materialize, scratch_path, stored
from pregao.sources import company_data, quotes, screener
from pregao.sources.csv_stage import export_csv, load_csv_folder
from pregao.sources.store import TableStore
from pregao.sources.tables import read_table, table_path

CURRENT_YEAR = 2024
DIVIDEND_TABLES = {"yield": ("dividend_yields", DIVIDEND_YIELDS),
                   "amount": ("dividend_amounts", DIVIDEND_AMOUNTS)}


def _replace_if_filled(store: TableStore, name: str, rows: DataFrame) -> None:
    """Publish ``rows``, unless there are none: then a stored table keeps its version."""
    if not store.exists(name) or not rows.isEmpty():
        store.replace(name, rows)


def _audit(store: TableStore, tables: dict[str, object]) -> DataFrame:
    return load_audit({name: store.read(name, schema) for name, schema in tables.items()})


# --- fundamentals ---------------------------------------------------------

def load_fundamentals(store: TableStore, pages: DataFrame,
                      min_records: int = screener.MIN_ACCEPTED_RECORDS) -> DataFrame:
    """Publish the newest accepted screener run as the fundamentals snapshot.

    A run is accepted with at least ``min_records`` usable records. When no
    run is accepted the snapshot and the stamp keep their previous version.
    Returns the load audit, which is also stored as ``fundamentals_audit``.
    """
    pages = materialize(screener.screener_elements(pages))
    gate = screener.screener_gate(pages, min_records)
    has_accepted = gate.filter(F.col("accepted")).limit(1).count() > 0
    rejects = screener.screener_rejects(pages)
    store.replace("screener_rejects", rejects)
    if has_accepted:
        store.replace("fundamentals", screener.newest_snapshot(pages, min_records))
        store.replace("refresh_stamp", screener.refresh_stamp(pages, min_records))
    tables = {"screener_rejects": rejects.schema}
    for name, schema in (("fundamentals", FUNDAMENTALS), ("refresh_stamp", REFRESH_STAMP)):
        if store.exists(name):
            tables[name] = schema
    audit = _audit(store, tables)
    store.replace("fundamentals_audit", audit)
    return store.read("fundamentals_audit", audit.schema)


# --- prices ---------------------------------------------------------------

def load_prices(store: TableStore, payloads: DataFrame, day: dt.date = prices.BATCH_DAY,
                scope: str = "global") -> DataFrame:
    """Load the quote run fetched on ``day``.

    Replaces the quotes table (one header per accepted payload) and the
    latest bars (batch bars at each ticker's greatest ts), refreshes the
    stored history from the batch (``scope`` as in ``refresh_history``) and
    publishes the rejected payloads. A run without a usable payload changes
    nothing but the rejects. Payloads are parsed once, for all four tables. The stored
    history must exist (``prices.seed_history`` or ``link_history``). Returns the load audit.
    """
    batch = stored(quotes.quote_elements(quotes.fetched_on(payloads, day)).drop("body"), "payloads")
    store.replace("quote_rejects", quotes.quote_rejects(batch))
    bars = quotes.parse_quote_bars(batch)
    prices.apply_batch(store, prices.one_bar_per_day(bars), scope)
    _replace_if_filled(store, "quotes",
                       quotes.parse_quote_headers(batch).drop("payload_id"))
    _replace_if_filled(store, "latest_bars", prices.latest_of_bars(bars))
    return _audit(store, {"bars": BARS, "quotes": QUOTES, "latest_bars": BARS})


def replay_quote_runs(store: TableStore, payloads: DataFrame) -> list[int]:
    """Apply every quote run (payloads grouped by fetched day) oldest first,
    each as a per-ticker refresh; every run publishes a history version.

    The list of run days is small metadata brought to the Spark driver; each run
    is a distributed refresh of the months it touches.
    """
    days = [r[0] for r in payloads.select(F.to_date("fetched_at").alias("d")).distinct()
            .orderBy("d").collect()]
    versions = []
    for day in days:
        batch = prices.one_bar_per_day(prices.batch_bars(payloads, day))
        version = prices.apply_batch(store, batch, scope="ticker")
        if version is not None:
            versions.append(version)
    return versions


# --- company data ---------------------------------------------------------

def load_income_statements(store: TableStore, payloads: DataFrame) -> DataFrame:
    """Replace the income statements with the newest payload of every ticker."""
    _replace_if_filled(store, "income_statements", company_data.parse_income_statements(payloads))
    store.replace("income_rejects", company_data.income_rejects(payloads))
    return _audit(store, {"income_statements": INCOME_STATEMENTS, "income_rejects": REJECTS})


def load_dividends(store: TableStore, payloads: DataFrame, feed: str,
                   current_year: int = CURRENT_YEAR) -> DataFrame:
    """Replace the dividend table of ``feed`` ('yield' or 'amount')."""
    table, schema = DIVIDEND_TABLES[feed]
    _replace_if_filled(store, table, company_data.parse_dividends(payloads, feed, current_year))
    store.replace(f"{table}_rejects", company_data.dividend_rejects(payloads, current_year, [feed]))
    return _audit(store, {table: schema, f"{table}_rejects": REJECTS})


# --- runners over stored raw tables ---------------------------------------

def open_store(spark: SparkSession, store_root: str | None = None) -> TableStore:
    """The store at ``store_root``, or a new one under the session's shared folder."""
    return TableStore(spark, store_root or scratch_path(spark, "store"))


def run_load_fundamentals(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load the screener pages under ``root``; return the published snapshot."""
    store = open_store(spark, store_root)
    load_fundamentals(store, read_table(spark, root, "screener_pages"))
    return store.read("fundamentals", FUNDAMENTALS)


def run_refresh_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Load the screener pages under ``root``; return the published refresh stamp."""
    store = open_store(spark)
    store.replace("refresh_stamp", screener.refresh_stamp(
        read_table(spark, root, "screener_pages")))
    return store.read("refresh_stamp", REFRESH_STAMP)


def seeded_store(spark: SparkSession, root: str, store_root: str | None = None) -> TableStore:
    """The store with a price history: its own, or at first the bars under ``root``."""
    store = open_store(spark, store_root)
    if not store.exists(prices.HISTORY):
        read_table(spark, root, "price_bars")  # refuses a table without the bar columns
        prices.link_history(store, table_path(root, "price_bars"))
    return store


def run_load_prices(spark: SparkSession, root: str, store_root: str | None = None,
                    batch_day: dt.date = prices.BATCH_DAY) -> DataFrame:
    """Refresh the stored history under ``root`` with the quote run of ``batch_day``
    (market-wide cutoff); return the refreshed history."""
    store = seeded_store(spark, root, store_root)
    load_prices(store, read_table(spark, root, "quote_payloads"), batch_day, scope="global")
    return prices.read_history(store)


def run_refresh_bars_by_ticker(spark: SparkSession, root: str, store_root: str | None = None,
                               batch_day: dt.date = prices.BATCH_DAY) -> DataFrame:
    """Refresh the stored history under ``root`` with the quote run of ``batch_day``,
    cutting each ticker at its own earliest batch day; return the history."""
    store = seeded_store(spark, root, store_root)
    bars = prices.batch_bars(read_table(spark, root, "quote_payloads"), batch_day)
    prices.apply_batch(store, prices.one_bar_per_day(bars), "ticker")
    return prices.read_history(store)


def run_replay_quote_runs(spark: SparkSession, root: str) -> DataFrame:
    """Apply every quote run under ``root`` in time order; return the final history."""
    store = seeded_store(spark, root)
    replay_quote_runs(store, read_table(spark, root, "quote_payloads"))
    return prices.read_history(store)


def run_batch_latest_bars(spark: SparkSession, root: str) -> DataFrame:
    """Publish the latest bars of the 2024-12-30 quote run under ``root``; read them back."""
    store = open_store(spark)
    store.replace("latest_bars",
                  prices.batch_latest_bars(read_table(spark, root, "quote_payloads")))
    return store.read("latest_bars", BARS)


def run_latest_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Publish the newest header per symbol over all quote runs under ``root``."""
    store = open_store(spark)
    df = prices.latest_quotes(read_table(spark, root, "quote_payloads"))
    store.replace("quotes", df)
    return store.read("quotes", df.schema)


def run_load_income_statements(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load the income payloads under ``root``; return the published table."""
    store = open_store(spark, store_root)
    load_income_statements(store, read_table(spark, root, "ticker_payloads"))
    return store.read("income_statements", INCOME_STATEMENTS)


def run_load_dividend_yields(spark: SparkSession, root: str, store_root: str | None = None,
                             current_year: int = CURRENT_YEAR) -> DataFrame:
    """Load the yield payloads under ``root``; return the published table."""
    store = open_store(spark, store_root)
    load_dividends(store, read_table(spark, root, "ticker_payloads"), "yield", current_year)
    return store.read("dividend_yields", DIVIDEND_YIELDS)


def run_load_dividend_amounts(spark: SparkSession, root: str, store_root: str | None = None,
                              current_year: int = CURRENT_YEAR) -> DataFrame:
    """Load the amount payloads under ``root``; return the published table."""
    store = open_store(spark, store_root)
    load_dividends(store, read_table(spark, root, "ticker_payloads"), "amount", current_year)
    return store.read("dividend_amounts", DIVIDEND_AMOUNTS)


def run_parse_screener(spark: SparkSession, root: str) -> DataFrame:
    """Every usable screener record under ``root``, typed."""
    return screener.parse_screener(read_table(spark, root, "screener_pages"))


def run_screener_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per-run acceptance of the screener pages under ``root``."""
    return screener.screener_gate(read_table(spark, root, "screener_pages"))


def run_screener_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected screener pages and records under ``root``."""
    return screener.screener_rejects(read_table(spark, root, "screener_pages"))


def run_parse_quote_bars(spark: SparkSession, root: str) -> DataFrame:
    """Usable bars of every quote payload under ``root``."""
    return quotes.parse_quote_bars(read_table(spark, root, "quote_payloads"))


def run_parse_quote_headers(spark: SparkSession, root: str) -> DataFrame:
    """Quote headers of every accepted quote payload under ``root``."""
    return quotes.parse_quote_headers(read_table(spark, root, "quote_payloads"))


def run_quote_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quote payloads under ``root`` without a usable bar, with the reason."""
    return quotes.quote_rejects(read_table(spark, root, "quote_payloads"))


def run_dividend_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected dividend series under ``root``, with the first reason that applies."""
    return company_data.dividend_rejects(read_table(spark, root, "ticker_payloads"),
                                         CURRENT_YEAR)


def run_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Stage the fundamentals snapshot under ``root`` as CSV, load it back by its
    declared schema and return the rows read back."""
    folder = scratch_path(spark, "csv")
    names = export_csv({"company_metrics": read_table(spark, root, "company_metrics")}, folder)
    store = open_store(spark)
    load_csv_folder(spark, folder, names, {"company_metrics": FUNDAMENTALS}, store)
    return store.read("company_metrics", FUNDAMENTALS)


def run_append_csv_load(spark: SparkSession, root: str) -> DataFrame:
    """Stage the newest screener run under ``root`` and its stamp as CSV, append both
    to the stored tables and return ``company_metrics`` after the load.

    The row and column counts are stored as ``append_audit``.
    """
    schemas = {"company_metrics": FUNDAMENTALS, "refresh_stamp": REFRESH_STAMP}
    loaded, store, folder = open_store(spark), open_store(spark), scratch_path(spark, "csv")
    load_fundamentals(loaded, read_table(spark, root, "screener_pages"))
    store.append("company_metrics", read_table(spark, root, "company_metrics"))
    names = export_csv({"company_metrics": loaded.read("fundamentals", FUNDAMENTALS),
                        "refresh_stamp": loaded.read("refresh_stamp", REFRESH_STAMP)}, folder)
    load_csv_folder(spark, folder, names, schemas, store)
    store.replace("append_audit", _audit(store, schemas))
    return store.read("company_metrics", FUNDAMENTALS)
