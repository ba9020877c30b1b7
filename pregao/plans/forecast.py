"""Next year's dividend per share, with weights learned from every stock's past.

The ceiling-price method gives each of the last five years a fixed fifth. Here the
five weights are those that would have foretold past dividends best. Each ticker's
error counts relative to its own five-year mean, so large payers don't outweigh others.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.plans.loads import open_store
from pregao.session import stored
from pregao.sources.store import TableStore
from pregao.sources.tables import read_table

YEARS = 5
LEARNED_YEARS = range(2018, 2024)
LAST_YEAR = 2024


def _yearly(amounts: DataFrame, first: int, last: int) -> DataFrame:
    """``ticker`` and ``paid``: its amounts of all years from ``first`` to ``last``, 0 where none."""
    amount = [F.coalesce(F.max(F.when(F.col("year") == y, F.col("amount"))), F.lit(0.0))
              for y in range(first, last + 1)]
    return (amounts.where(F.col("year").between(first, last)).groupBy("ticker")
            .agg(F.array(*amount).alias("paid")))


def _window(first: int, year: int) -> Column:
    """Amounts of ``year`` and the four years before it, newest first."""
    return F.reverse(F.slice("paid", year - first - YEARS + 2, YEARS))


def _sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _estimate(values: str, weights: list[float]) -> Column:
    return _sum(F.zip_with(values, F.array(*map(F.lit, weights)), lambda x, w: x * w))


def learn_weights(examples: DataFrame) -> list[float]:
    """The weights of least squared error for ``past`` (five shares) and ``following``.

    Spark sums the products of all examples; only those 20 sums reach the solver.
    """
    past = [F.col("past")[k] for k in range(YEARS)]
    pairs = [(i, j) for i in range(YEARS) for j in range(i, YEARS)]
    sums = examples.agg(*[F.sum(past[i] * past[j]) for i, j in pairs],
                        *[F.sum(x * F.col("following")) for x in past]).first()
    products, targets = np.zeros((YEARS, YEARS)), np.array(sums[len(pairs):], float)
    if sums[0] is None:
        return [1 / YEARS] * YEARS
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value
    return np.linalg.lstsq(products, targets, rcond=1e-13)[0].tolist()


def dividend_forecast(amounts: DataFrame, learned_years: range = LEARNED_YEARS,
                      last_year: int = LAST_YEAR) -> tuple[DataFrame, DataFrame]:
    """Forecasts per ticker, and one row on the model behind them.

    Forecasts: ``ticker``, ``five_year_mean``, ``forecast`` for the year after ``last_year``,
    for tickers whose mean is above 0. Model: ``weights`` (newest year first), ``examples``,
    and the root mean square error of the model and of the plain mean, as shares of the mean.
    Without any example the weights are a fifth each.
    """
    first = min(learned_years[0], last_year) - YEARS + 1
    paid = stored(_yearly(amounts, first, max(learned_years[-1] + 1, last_year)), "paid")
    cases = F.array(*[F.struct(_window(first, y).alias("values"),
                               F.col("paid")[y + 1 - first].alias("next")) for y in learned_years])
    mean = _sum("values") / YEARS
    examples = stored(paid.select(F.inline(cases)).withColumn("mean", mean).where("mean > 0").select(
        F.transform("values", lambda x: x / F.col("mean")).alias("past"),
        (F.col("next") / F.col("mean")).alias("following")), "examples")
    weights = learn_weights(examples)

    def error(estimate: Column) -> Column:
        return F.sqrt(F.avg((F.col("following") - estimate) ** 2))

    model = examples.agg(F.array(*map(F.lit, weights)).alias("weights"), F.count("*").alias("examples"),
                         error(_estimate("past", weights)).alias("model_error"),
                         error(F.lit(1.0)).alias("mean_error"))
    forecasts = (paid.select("ticker", _window(first, last_year).alias("values"))
                 .select("ticker", mean.alias("five_year_mean"),
                         F.greatest(_estimate("values", weights), F.lit(0.0)).alias("forecast"))
                 .where("five_year_mean > 0"))
    return forecasts, model


def publish_forecast(store: TableStore, amounts: DataFrame) -> DataFrame:
    """Publish ``dividend_forecast`` and ``dividend_forecast_model``; return the forecasts."""
    forecasts, model = dividend_forecast(amounts)
    store.replace("dividend_forecast", forecasts)
    store.replace("dividend_forecast_model", model)
    return store.read("dividend_forecast", forecasts.schema)


def run_dividend_forecast(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Forecast the dividends of all tickers under ``root``."""
    return publish_forecast(open_store(spark, store_root), read_table(spark, root, "dividend_amounts"))
