"""Operational reports: run status from logs, load audit and the ticker universe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.operators.companies import ticker_universe
from pregao.operators.runs import load_audit, run_status
from pregao.session import stored
from pregao.sources.company_data import object_array
from pregao.sources.quotes import quote_elements
from pregao.sources.tables import read_table

FEEDS = ["quote", "income", "yield", "amount"]
AUDITED_TABLES = ["price_bars", "company_metrics", "screener_pages", "quote_payloads",
                  "ticker_payloads", "dividend_amounts", "dividend_yields", "run_logs"]


def run_run_status(spark: SparkSession, root: str) -> DataFrame:
    """Pass or fail per loading run from the logs under ``root``."""
    return run_status(read_table(spark, root, "run_logs"))


def run_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the stored tables under ``root``."""
    return load_audit({name: read_table(spark, root, name) for name in AUDITED_TABLES})


def run_ticker_universe(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tickers of the fundamentals snapshot under ``root``."""
    return ticker_universe(read_table(spark, root, "company_metrics"))


def fetch_failure_rates(quote_payloads: DataFrame, ticker_payloads: DataFrame) -> DataFrame:
    """Per loading run: payloads, unusable ones, non-200 answers and the unusable rate.

    A quote response is usable when it is an object with a non-empty
    ``results`` array; a company-data response when it is a JSON array.
    """
    results = F.json_array_length(F.get_json_object("body", "$.results"))
    quote_ok = F.coalesce(F.col("body").rlike(r"^\s*\{") & (results > 0), F.lit(False))
    data_ok = F.coalesce(F.col("body").rlike(r"^\s*\[")
                         & F.json_array_length("body").isNotNull(), F.lit(False))
    q = quote_payloads.select("run_id", F.lit("quote").alias("feed"), F.lit(True).alias("_is_quote"),
                              "fetched_at", "http_status", (~quote_ok).alias("_bad"))
    t = ticker_payloads.select("run_id", "feed", F.lit(False).alias("_is_quote"), "fetched_at",
                               "http_status", (~data_ok).alias("_bad"))
    both = q.unionByName(t)
    return (both.groupBy("run_id")
            .agg(F.max(F.col("_is_quote")).alias("_is_quote"),
                 F.min(F.when(~F.col("_is_quote"), F.col("feed"))).alias("_feed"),
                 F.count(F.lit(1)).cast("long").alias("payloads"),
                 F.count(F.when(F.col("_bad"), F.lit(1))).cast("long").alias("unusable"),
                 F.count(F.when(F.col("http_status") != 200, F.lit(1))).cast("long")
                 .alias("non_200"),
                 F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))
            .select("run_id",
                    F.when(F.col("_is_quote"), F.lit("quote")).otherwise(F.col("_feed"))
                    .alias("feed"), "payloads", "unusable", "non_200",
                    (F.col("unusable") / F.col("payloads")).alias("unusable_rate"),
                    "first_fetch", "last_fetch"))


def run_fetch_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    """Unusable-response rates per loading run under ``root``."""
    return fetch_failure_rates(read_table(spark, root, "quote_payloads"),
                               read_table(spark, root, "ticker_payloads"))


def refetch_list(fundamentals: DataFrame, quote_payloads: DataFrame,
                 ticker_payloads: DataFrame) -> DataFrame:
    """Listed tickers without a usable payload in a feed's last run, per feed.

    A feed's last run is the day of its newest payload. A quote is usable with at least
    one usable bar, other payloads if they are arrays of objects. ``attempts`` and
    ``last_status`` describe the last run, ``last_good_at`` the newest usable payload of
    any run. A feed that was never fetched lists every ticker.
    """
    common = ["ticker", "payload_id", "fetched_at", "http_status"]
    fetched = stored(
        quote_elements(quote_payloads).select(F.lit("quote").alias("feed"), *common,
                                              F.col("has_bar").alias("usable"))
        .union(ticker_payloads.select("feed", *common, object_array("body").isNotNull())), "fetched")
    last = fetched.groupBy("feed").agg(F.to_date(F.max("fetched_at")).alias("last_day"))
    in_last = F.to_date("fetched_at") == F.col("last_day")
    seen = fetched.join(last, "feed").groupBy("feed", "ticker").agg(
        F.count_if(in_last).alias("attempts"), F.count_if(in_last & F.col("usable")).alias("good"),
        F.max(F.when(in_last, F.struct("fetched_at", "payload_id", "http_status"))).alias("newest"),
        F.max(F.when(F.col("usable"), F.col("fetched_at"))).alias("last_good_at"))
    wanted = fundamentals.where("ticker IS NOT NULL").select("ticker").distinct().select(
        F.explode(F.array(*map(F.lit, FEEDS))).alias("feed"), "ticker")
    return (wanted.join(seen, ["feed", "ticker"], "left").where("coalesce(good, 0) = 0")
            .select("feed", "ticker", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
                    F.col("newest.http_status").alias("last_status"), "last_good_at"))


def run_refetch_list(spark: SparkSession, root: str) -> DataFrame:
    """What to request again after the loads of the payloads under ``root``."""
    return refetch_list(*[read_table(spark, root, name) for name in (
        "company_metrics", "quote_payloads", "ticker_payloads")])
