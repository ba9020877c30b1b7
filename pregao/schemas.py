"""Declared schemas of the stored tables.

Every table has one StructType; loaders conform parsed data to it and the CSV
staging reads it back with it, so no job depends on schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Fundamentals snapshot: one row per listed ticker, 38 columns.
FUNDAMENTALS_COLUMNS: list[tuple[str, T.DataType]] = [
    ("company_id", _L), ("company_name", _S), ("ticker", _S),
    ("price", _D), ("pe", _D), ("pb", _D), ("p_ebit", _D), ("p_assets", _D), ("ev_ebit", _D),
    ("gross_margin", _D), ("ebit_margin", _D), ("net_margin", _D),
    ("p_sales", _D), ("p_working_capital", _D), ("p_current_assets", _D), ("asset_turnover", _D),
    ("roe", _D), ("roa", _D), ("roic", _D), ("net_debt_equity", _D), ("net_debt_ebit", _D),
    ("equity_assets", _D), ("liabilities_assets", _D), ("current_ratio", _D), ("peg_ratio", _D),
    ("revenue_cagr5", _D),
    ("daily_liquidity", _D), ("bvps", _D), ("eps", _D), ("market_cap", _D),
    ("segment_id", _D), ("sector_id", _D), ("subsector_id", _D),
    ("subsector", _S), ("segment", _S), ("sector", _S),
    ("earnings_cagr5", _D), ("dividend_yield", _D),
]
FUNDAMENTALS = _struct(*FUNDAMENTALS_COLUMNS)

# Daily price bars (history and latest bars share it).
BARS = _struct(("ticker", _S), ("ts", _TS), ("open", _D), ("high", _D), ("low", _D),
               ("close", _D), ("volume", _D), ("adjusted_close", _D))
BAR_VALUES = ["open", "high", "low", "close", "volume", "adjusted_close"]

# Quote headers: the 27 provider fields, in provider order.
QUOTE_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("symbol", "symbol", _S), ("shortName", "short_name", _S), ("longName", "long_name", _S),
    ("currency", "currency", _S),
    ("regularMarketPrice", "regular_market_price", _D),
    ("regularMarketDayHigh", "regular_market_day_high", _D),
    ("regularMarketDayLow", "regular_market_day_low", _D),
    ("regularMarketDayRange", "regular_market_day_range", _S),
    ("regularMarketChange", "regular_market_change", _D),
    ("regularMarketChangePercent", "regular_market_change_percent", _D),
    ("regularMarketTime", "regular_market_time", _S),
    ("marketCap", "market_cap", _D),
    ("regularMarketVolume", "regular_market_volume", _D),
    ("regularMarketPreviousClose", "regular_market_previous_close", _D),
    ("regularMarketOpen", "regular_market_open", _D),
    ("averageDailyVolume10Day", "average_daily_volume10_day", _D),
    ("averageDailyVolume3Month", "average_daily_volume3_month", _D),
    ("fiftyTwoWeekLowChange", "fifty_two_week_low_change", _D),
    ("fiftyTwoWeekLowChangePercent", "fifty_two_week_low_change_percent", _D),
    ("fiftyTwoWeekRange", "fifty_two_week_range", _S),
    ("fiftyTwoWeekHighChange", "fifty_two_week_high_change", _D),
    ("fiftyTwoWeekHighChangePercent", "fifty_two_week_high_change_percent", _D),
    ("fiftyTwoWeekLow", "fifty_two_week_low", _D),
    ("fiftyTwoWeekHigh", "fifty_two_week_high", _D),
    ("twoHundredDayAverage", "two_hundred_day_average", _D),
    ("twoHundredDayAverageChange", "two_hundred_day_average_change", _D),
    ("twoHundredDayAverageChangePercent", "two_hundred_day_average_change_percent", _D),
]
QUOTES = _struct(*[(name, dtype) for _, name, dtype in QUOTE_FIELDS])

INCOME_STATEMENTS = _struct(
    ("ticker", _S), ("year", _L), ("quarter", _L),
    ("net_revenue", _D), ("expenses", _D), ("net_income", _D),
    ("gross_margin", _D), ("ebitda_margin", _D), ("ebit_margin", _D), ("net_margin", _D))

DIVIDEND_YIELDS = _struct(("ticker", _S), ("year", _L), ("yield_pct", _D))
DIVIDEND_AMOUNTS = _struct(("ticker", _S), ("year", _L), ("amount", _D))
REFRESH_STAMP = _struct(("refreshed_at", _TS))
REJECTS = _struct(("feed", _S), ("ticker", _S), ("payload_id", _L), ("reason", _S))

# Raw inputs as landed by the fetchers.
SCREENER_PAGES = _struct(("page_id", _L), ("run_id", _L), ("run_at", _TS), ("page_no", _I),
                         ("http_status", _I), ("body", _S))
QUOTE_PAYLOADS = _struct(("payload_id", _L), ("run_id", _L), ("ticker", _S),
                         ("fetched_at", _TS), ("http_status", _I), ("body", _S))
TICKER_PAYLOADS = _struct(("payload_id", _L), ("run_id", _L), ("feed", _S), ("ticker", _S),
                          ("fetched_at", _TS), ("http_status", _I), ("body", _S))
RUN_LOGS = _struct(("run_id", _L), ("line_no", _I), ("logged_at", _TS), ("line", _S))

# Stored table name -> declared schema.
TABLES: dict[str, T.StructType] = {
    "price_bars": BARS,
    "company_metrics": FUNDAMENTALS,
    "screener_pages": SCREENER_PAGES,
    "quote_payloads": QUOTE_PAYLOADS,
    "ticker_payloads": TICKER_PAYLOADS,
    "dividend_amounts": DIVIDEND_AMOUNTS,
    "dividend_yields": DIVIDEND_YIELDS,
    "run_logs": RUN_LOGS,
}
