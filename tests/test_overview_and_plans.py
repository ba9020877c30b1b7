"""Approximate overview figures against exact counts, replays of quote runs,
and checks on the physical plans."""

from __future__ import annotations

import contextlib
import io
import math
import re

from pyspark.sql import functions as F

from oracle import duck_rows
from pregao.plans import (
    close_series, fundamentals, loads, overview, prices)
from pregao.plans.price_changes import price_change_values
from pregao.sources.tables import read_table


def test_approx_active_tickers_within_five_percent(spark, sf_small):
    got = {r["month"]: r for r in overview.run_approx_active_tickers(spark, sf_small).collect()}
    _, exact = duck_rows(sf_small, """
        SELECT CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS rows,
               count(DISTINCT ticker) AS tickers
        FROM price_bars WHERE ts IS NOT NULL GROUP BY 1""")
    assert len(got) == len(exact)
    for month, rows, tickers in exact:
        assert got[month]["rows"] == rows
        assert abs(got[month]["active_tickers"] - tickers) <= max(1, 0.05 * tickers)


def test_approx_return_quantiles_within_one_percent_rank(spark, sf_small):
    bars = read_table(spark, sf_small, "price_bars")
    metrics = read_table(spark, sf_small, "company_metrics")
    got = {r["sector"]: r for r in overview.approx_return_quantiles(bars, metrics).collect()}
    values = (price_change_values(bars).filter((F.col("period") == "1y")
                                               & F.col("change_pct").isNotNull())
              .join(metrics.groupBy("ticker").agg(F.min("sector").alias("sector")), "ticker", "left"))
    groups = {}
    for r in values.collect():
        groups.setdefault(r["sector"], []).append(r["change_pct"])
    assert set(got) == set(groups)
    for sector, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[sector]["tickers"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            rank = max(1, math.ceil(q * n))
            allowed = vals[max(0, rank - 1 - slack): rank + slack]
            assert got[sector][col] in allowed


def test_replay_equals_applying_runs_one_by_one(spark, sf_small):
    replayed = loads.run_replay_quote_runs(spark, sf_small)
    payloads = read_table(spark, sf_small, "quote_payloads")
    days = sorted(r[0] for r in payloads.select(F.to_date("fetched_at")).distinct().collect())
    history = read_table(spark, sf_small, "price_bars")
    for day in days:
        batch = prices.one_bar_per_day(prices.batch_bars(payloads, day))
        history = prices.refresh_history(history, batch, "ticker")
    cols = ["ticker", "ts", "close"]
    assert (sorted((tuple(r[c] for c in cols) for r in replayed.collect()), key=str)
            == sorted((tuple(r[c] for c in cols) for r in history.collect()), key=str))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_close_series_pushes_the_date_filter_into_the_scan(spark, sf_small):
    plan = _formatted(close_series.run_close_series(spark, sf_small))
    assert "PushedFilters: [GreaterThanOrEqual(ts,2019-12-31T00:00)" in plan
    assert "ReadSchema: struct<ticker:string,ts:timestamp_ntz,close:double>" in plan


def test_sector_overview_against_exact_figures(spark, sf_small):
    got = {r["sector"]: r for r in fundamentals.run_sector_overview(spark, sf_small).collect()}
    _, exact = duck_rows(sf_small, """
        SELECT sector, count(DISTINCT company_id), count(DISTINCT ticker),
               list_sort(list(pe) FILTER (WHERE pe > 0)), sum(market_cap)
        FROM (SELECT DISTINCT * FROM company_metrics) t GROUP BY sector""")
    assert set(got) == {row[0] for row in exact}
    for sector, companies, tickers, pes, cap in exact:
        row = got[sector]
        assert (row["companies"], row["tickers"]) == (companies, tickers)
        assert (row["market_cap"] is None and cap is None) or abs(row["market_cap"] - cap) < 1e-3
        if pes:
            rank = max(1, math.ceil(0.5 * len(pes)))
            assert row["median_pe"] in pes[max(0, rank - 2): rank + 1]
        else:
            assert row["median_pe"] is None


def test_command_line_lists_every_job(capsys):
    from pregao.__main__ import JOBS, main
    main(["--list"])
    assert capsys.readouterr().out.split() == sorted(JOBS)
