"""Command line: run one report or pipeline over a folder of stored tables.

    python -m pregao price_changes --root /data/market --out /data/out/price_changes
    python -m pregao nightly_refresh --root /data/market --store /data/store \\
        --as-of 2025-01-31 --batch-day 2025-01-31 --target-pct 6

Without ``--out`` the first rows are printed. ``--list`` names every job. A job that
publishes tables keeps them in ``--store``, where its next run goes on.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pregao.plans import (
    backtest, close_series, dashboard, dividend_history, dividends, feed_checks, forecast,
    fundamentals, fundamentals_history, history, loads, operations, overview, peers, price_changes,
    risk, sectors, valuation)
from pregao.session import build_session
from pregao.streaming import jobs

JOBS = {
    "price_changes": price_changes.run_price_changes,
    "price_change_values": price_changes.run_price_change_values,
    "close_series": close_series.run_close_series,
    "graham_valuation": valuation.run_graham_valuation,
    "graham_values": valuation.run_graham_values,
    "graham_eligibility": valuation.run_graham_eligibility,
    "graham_top_by_sector": valuation.run_graham_top_by_sector,
    "barsi_valuation": valuation.run_barsi_valuation,
    "barsi_values": valuation.run_barsi_values,
    "barsi_target_sweep": valuation.run_barsi_target_sweep,
    "dividend_history": dividend_history.run_dividend_history,
    "dividend_span": dividends.run_dividend_span,
    "mean_dividend": dividends.run_mean_dividend,
    "dividend_duplicates": dividends.run_dividend_duplicates,
    "daily_closes": history.run_daily_closes,
    "latest_bars": history.run_latest_bars,
    "latest_close": history.run_latest_close,
    "ticker_bounds": history.run_ticker_bounds,
    "last_sessions": history.run_last_sessions,
    "stale_tickers": history.run_stale_tickers,
    "bar_quality": history.run_bar_quality,
    "trading_days": history.run_trading_days,
    "missing_sessions": history.run_missing_sessions,
    "trailing_price_stats": history.run_trailing_price_stats,
    "ticker_coverage": history.run_ticker_coverage,
    "run_status": operations.run_run_status,
    "load_audit": operations.run_load_audit,
    "ticker_universe": operations.run_ticker_universe,
    "fetch_failure_rates": operations.run_fetch_failure_rates,
    "price_changes_backtest": backtest.run_price_changes_backtest,
    "approx_active_tickers": overview.run_approx_active_tickers,
    "approx_return_quantiles": overview.run_approx_return_quantiles,
    "sector_overview": fundamentals.run_sector_overview,
    "annual_income": fundamentals.run_annual_income,
    "parse_screener": loads.run_parse_screener,
    "screener_gate": loads.run_screener_gate,
    "screener_rejects": loads.run_screener_rejects,
    "parse_quote_bars": loads.run_parse_quote_bars,
    "parse_quote_headers": loads.run_parse_quote_headers,
    "quote_rejects": loads.run_quote_rejects,
    "dividend_rejects": loads.run_dividend_rejects,
    "latest_quotes": loads.run_latest_quotes,
    "batch_latest_bars": loads.run_batch_latest_bars,
    "load_fundamentals": loads.run_load_fundamentals,
    "refresh_stamp": loads.run_refresh_stamp,
    "load_prices": loads.run_load_prices,
    "refresh_bars_by_ticker": loads.run_refresh_bars_by_ticker,
    "replay_quote_runs": loads.run_replay_quote_runs,
    "load_income_statements": loads.run_load_income_statements,
    "load_dividend_yields": loads.run_load_dividend_yields,
    "load_dividend_amounts": loads.run_load_dividend_amounts,
    "csv_round_trip": loads.run_csv_round_trip,
    "publish_dashboard": dashboard.run_publish_dashboard,
    "nightly_refresh": dashboard.run_nightly_refresh,
    "append_csv_load": loads.run_append_csv_load,
    "dividend_consistency": feed_checks.run_dividend_consistency,
    "quote_vs_history": feed_checks.run_quote_vs_history,
    "snapshot_changes": feed_checks.run_snapshot_changes,
    "risk_profile": risk.run_risk_profile,
    "barsi_backtest": risk.run_barsi_backtest,
    "closest_movers": peers.run_closest_movers,
    "dividend_forecast": forecast.run_dividend_forecast,
    "fundamentals_history": fundamentals_history.run_fundamentals_history,
    "refetch_list": operations.run_refetch_list,
    "sector_indices": sectors.run_sector_indices,
    "stream_latest_bars": jobs.run_stream_latest_bars,
    "stream_daily_closes": jobs.run_stream_daily_closes,
    "stream_run_status": jobs.run_stream_run_status,
    "stream_quote_refresh": jobs.run_stream_quote_refresh,
    "stream_ceiling_alerts": jobs.run_stream_ceiling_alerts,
}


def job_settings(parser: argparse.ArgumentParser, args: argparse.Namespace) -> dict:
    """The given options as arguments of the chosen job, which must take them."""
    accepted, chosen = inspect.signature(JOBS[args.job]).parameters, {}
    for option, values in {
            "--as-of": {"as_of": args.as_of, "current_year": args.as_of and args.as_of.year},
            "--batch-day": {"batch_day": args.batch_day},
            "--target-pct": {"target_pct": args.target_pct},
            "--store": {"store_root": args.store,
                        "checkpoint": args.store and f"{args.store}/_checkpoints/{args.job}"},
    }.items():
        given = {k: v for k, v in values.items() if v is not None}
        taken = {k: v for k, v in given.items() if k in accepted}
        if given and not taken:
            parser.error(f"{args.job} takes no {option}")
        chosen |= taken
    return chosen


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pregao", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="report or pipeline to run")
    parser.add_argument("--root", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--store", help="folder of the published tables (default: a new one)")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="report date, YYYY-MM-DD")
    parser.add_argument("--batch-day", type=dt.date.fromisoformat,
                        help="day of the quote run to load, YYYY-MM-DD")
    parser.add_argument("--target-pct", type=float, help="dividend yield to aim at, in percent")
    parser.add_argument("--master", help="Spark master (default: from the environment)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; use --list")
    if not args.root:
        parser.error("--root is required")
    settings = job_settings(parser, args)
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.root, **settings)
    if "rank" in result.columns and "ticker" in result.columns:
        result = valuation.in_rank_order(result)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
