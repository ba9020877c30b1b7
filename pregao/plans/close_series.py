"""Close series: rounded daily closes labelled by each look-back period they fall in.

A day appears once per period holding it (up to six times). Instead of one
scan and one union branch per period, each daily close is scanned once and
``explode``-d into the labels of the periods it belongs to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.functions.expressions import round2
from pregao.functions.periods import LABEL_5D, as_date, calendar_periods, earliest_cutoff
from pregao.operators.bars import daily_closes, since, with_recency
from pregao.operators.companies import ticker_labels
from pregao.sources.tables import read_table

REPORT_DATE = dt.date(2024, 12, 31)
SESSIONS = 5
SESSION_LOOKBACK_DAYS = 15


def close_series(bars: DataFrame, fundamentals: DataFrame,
                 as_of: dt.date | str = REPORT_DATE, sessions: int = SESSIONS,
                 session_lookback_days: int = SESSION_LOOKBACK_DAYS) -> DataFrame:
    """period, ticker, day, close, label for listed tickers."""
    as_of = as_date(as_of)
    periods = calendar_periods(as_of)
    session_cutoff = as_of - dt.timedelta(days=session_lookback_days)
    first = min(earliest_cutoff(as_of), session_cutoff)
    daily = daily_closes(since(bars, first))
    numbered = with_recency(daily, session_cutoff)
    labels = [F.when(F.col("recency") <= sessions, F.lit(LABEL_5D))]
    labels += [F.when(F.col("day") >= F.lit(p.cutoff), F.lit(p.label)) for p in periods]
    series = numbered.select("ticker", "day", "close",
                             F.explode(F.array_compact(F.array(*labels))).alias("period"))
    return (series.join(ticker_labels(fundamentals), "ticker")
            .select("period", "ticker", "day", round2("close").alias("close"), "label"))


def run_close_series(spark: SparkSession, root: str,
                     as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Close series over the tables stored under ``root``."""
    return close_series(read_table(spark, root, "price_bars"),
                        read_table(spark, root, "company_metrics"), as_of)
