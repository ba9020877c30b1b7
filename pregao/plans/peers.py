"""Stocks that move alike: for each ticker, the others with the most similar daily returns.

Every pair of tickers is compared, so the work is dealt in blocks: each ticker's
returns of the period are one row, and each two blocks of tickers meet in one task,
which compares them as matrices, a few hundred tickers at a time. A task returns only
the best peers it saw, never all pairs. Each row is copied once per block, so there are
at most ``MOST_BLOCKS`` of them, unless their size would pass ``BLOCK_TICKERS``.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregao.operators.bars import daily_closes, since
from pregao.plans.risk import FIRST_DAY, LAST_DAY, until
from pregao.session import stored
from pregao.sources.tables import read_table

PEERS = 5
MIN_COMMON_RETURNS = 60
BLOCK_TICKERS = 12_000
MOST_BLOCKS = 16
TILE_TICKERS = 400
# Correlations that differ by less than this share a place: it is rounding noise.
_DECIMALS = 12
_FOUND = "ticker string, peer string, common_returns long, correlation double"


def _exact(a: np.ndarray, b: np.ndarray) -> float:
    """Correlation of two short series; NaN if either is constant."""
    if np.ptp(a) == 0 or np.ptp(b) == 0:
        return np.nan
    a, b = a - a.mean(), b - b.mean()
    # Scaled first: squares of tiny steps would vanish.
    a, b = a / np.abs(a).max(), b / np.abs(b).max()
    return float(a @ b / np.sqrt((a @ a) * (b @ b)))


def correlations(left: np.ndarray, right: np.ndarray,
                 least: int = MIN_COMMON_RETURNS) -> tuple[np.ndarray, np.ndarray]:
    """Common returns and correlation of each row of ``left`` with each of ``right``.

    Columns are the same steps in time, NaN where a ticker has none. A pair with fewer
    than ``least`` common returns, or with a constant side, has the correlation NaN.
    """
    has_a, has_b = (~np.isnan(side) for side in (left, right))
    a, b = np.nan_to_num(left), np.nan_to_num(right)
    held_a, held_b = has_a.astype(float), has_b.astype(float)
    n = held_a @ held_b.T
    size = np.maximum(n, 1)
    sum_a, sum_b = a @ held_b.T, held_a @ b.T
    square_a, square_b = (a * a) @ held_b.T, held_a @ (b * b).T
    var_a, var_b = square_a - sum_a**2 / size, square_b - sum_b**2 / size
    enough = n >= max(least, 2)
    # Sums cancel where a side hardly varies; those few pairs are computed one by one.
    flat = enough & ((var_a <= 1e-6 * square_a) | (var_b <= 1e-6 * square_b))
    plain = enough & ~flat
    out = np.full(n.shape, np.nan)
    out[plain] = (a @ b.T - sum_a * sum_b / size)[plain] / np.sqrt(var_a[plain] * var_b[plain])
    for i, j in zip(*np.nonzero(flat)):
        both = has_a[i] & has_b[j]
        out[i, j] = _exact(left[i, both], right[j, both])
    return n.astype(np.int64), np.clip(out, -1, 1)


def _best(tickers: np.ndarray, peers: np.ndarray, common: np.ndarray, found: np.ndarray,
          most: int) -> pd.DataFrame:
    """Each ticker's ``most`` best peers, equal ones at the last place included."""
    if not found.size:
        return pd.DataFrame(columns=["ticker", "peer", "common_returns", "correlation"])
    score = np.where(np.isnan(found), -np.inf, found.round(_DECIMALS))
    last = np.sort(score, axis=1)[:, -min(most, score.shape[1])]
    i, j = np.nonzero((score >= last[:, None]) & np.isfinite(score))
    return pd.DataFrame({"ticker": tickers[i], "peer": peers[j], "common_returns": common[i, j],
                         "correlation": found[i, j]})


def block_count(tickers: int, block_tickers: int = BLOCK_TICKERS) -> int:
    """Into how many blocks to deal ``tickers``: each ticker's returns are copied once per block."""
    return max(-(-tickers // block_tickers), min(-(-tickers // TILE_TICKERS), MOST_BLOCKS), 1)


def _returns(series: pd.DataFrame, columns: np.ndarray) -> np.ndarray:
    """The returns of each ticker at the steps in time ``columns``, NaN where it has none."""
    spans = np.concatenate(series["spans"].to_numpy())
    at = np.minimum(np.searchsorted(columns, spans), len(columns) - 1)
    held = columns[at] == spans
    row = np.repeat(np.arange(len(series)), series["spans"].str.len())
    out = np.full((len(series), len(columns)), np.nan)
    out[row[held], at[held]] = np.concatenate(series["steps"].to_numpy())[held]
    return out


def _compare_blocks(left: pd.DataFrame, right: pd.DataFrame | None, peers: int,
                    least: int) -> pd.DataFrame:
    """Best peers between two blocks of tickers, or within one if ``right`` is None."""
    def tiles(block: pd.DataFrame) -> list[pd.DataFrame]:
        return [block.iloc[i:i + TILE_TICKERS] for i in range(0, len(block), TILE_TICKERS)]

    best = _best(np.empty(0), np.empty(0), np.empty((0, 0)), np.empty((0, 0)), peers)
    for i, a in enumerate(tiles(left)):
        columns = np.unique(np.concatenate(a["spans"].to_numpy()))
        returns, names, seen = _returns(a, columns), a["ticker"].to_numpy(), []
        for j, b in enumerate(tiles(left)[i:] if right is None else tiles(right)):
            common, found = correlations(returns, _returns(b, columns), least)
            others = b["ticker"].to_numpy()
            if right is None and j == 0:
                # One value for both directions, none for a ticker with itself.
                found = np.where(np.tri(len(a), dtype=bool), found.T, found)
                np.fill_diagonal(found, np.nan)
            else:
                seen.append(_best(others, names, common.T, found.T, peers))
            seen.append(_best(names, others, common, found, peers))
        best = pd.concat([best, *seen] if len(best) else seen)
        place = best["correlation"].round(_DECIMALS).groupby(best["ticker"].to_numpy()).rank(
            method="min", ascending=False)
        best = best[place.to_numpy() <= peers]
    return best


def closest_movers(bars: DataFrame, peers: int = PEERS, least: int = MIN_COMMON_RETURNS,
                   first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY,
                   block_tickers: int = BLOCK_TICKERS) -> DataFrame:
    """``ticker``, ``peer``, ``common_returns``, ``correlation``, ``place`` of the closest peers.

    A common return is one that both tickers have between the same two days. Equal
    correlations share a place.
    """
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ticker")
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        return _compare_blocks(rows[rows["block"] == low],
                               None if low == high else rows[rows["block"] == high], peers, least)

    by_day = Window.partitionBy("ticker").orderBy("day")
    daily = daily_closes(until(since(bars, first_day), last_day)).where("close > 0")
    day = F.unix_date("day").cast("long")
    steps = daily.select("ticker", (F.lag(day).over(by_day) * 1_000_000 + day).alias("span"),
                         (F.col("close") / F.lag("close").over(by_day) - 1).alias("step"))
    # One row per ticker, with at most one return per day of the period.
    series = stored(steps.where("step IS NOT NULL").groupBy("ticker").agg(
        F.collect_list(F.struct("span", "step")).alias("r"))
        .select("ticker", F.col("r.span").alias("spans"), F.col("r.step").alias("steps"))
        .where(F.size("steps") >= least), "returns")
    blocks = block_count(series.count(), block_tickers)
    pairs = (series.withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(blocks)))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    best = pairs.groupBy("low", "high").applyInPandas(compare, _FOUND)
    place = F.rank().over(Window.partitionBy("ticker").orderBy(
        F.round("correlation", _DECIMALS).desc()))
    return best.withColumn("place", place.cast("long")).where(F.col("place") <= peers)


def run_closest_movers(spark: SparkSession, root: str) -> DataFrame:
    """The closest peers of every ticker in the stored history under ``root``."""
    return closest_movers(read_table(spark, root, "price_bars"))
