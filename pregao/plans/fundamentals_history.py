"""Fundamentals as dated versions, so that past valuations can be explained and tested.

A snapshot is what all accepted screener runs of one time hold. Each record has one row
for every unbroken stretch of snapshots that hold it, from the first one's time to that
of the first snapshot without it. The versions are stored with the times of all
snapshots, so a run can be added at any time, in any order, and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pregao.plans.loads import open_store
from pregao.schemas import FUNDAMENTALS_COLUMNS
from pregao.session import stored
from pregao.sources import screener
from pregao.sources.store import TableStore
from pregao.sources.tables import read_table

TABLE = "fundamentals_history"
RECORD = [name for name, _ in FUNDAMENTALS_COLUMNS]
TIMES = T.StructType([T.StructField("run_at", T.TimestampNTZType())])
VERSIONS = T.StructType([T.StructField(name, dtype) for name, dtype in FUNDAMENTALS_COLUMNS]
                        + [T.StructField("valid_from", T.TimestampNTZType()),
                           T.StructField("valid_to", T.TimestampNTZType())])


def snapshots(pages: DataFrame, min_records: int = screener.MIN_ACCEPTED_RECORDS) -> DataFrame:
    """The distinct records of every accepted run, with its ``run_at``."""
    elements = stored(screener.screener_elements(pages), "elements")
    # Adding zero makes -0 and 0 one value.
    values = [(F.col(name) + 0.0).alias(name) if isinstance(dtype, T.DoubleType) else F.col(name)
              for name, dtype in FUNDAMENTALS_COLUMNS]
    return (screener.parse_screener(elements)
            .join(screener.accepted_runs(elements, min_records), "run_id")
            .select(*values, "run_at").distinct())


def add_snapshots(versions: DataFrame, times: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``versions`` and snapshot ``times`` after adding ``new`` records (with ``run_at``).

    Versions that ended before the first new snapshot stay as they are. The others are
    laid out over the snapshots since then: for a run newer than all others, that is one
    row per current record.
    """
    new_times = new.select("run_at").distinct()
    all_times = times.union(new_times).distinct()
    first_new = new_times.agg(F.min("run_at").alias("first_new"))
    # The snapshot before the new ones, and all from there on: one row, one value a run.
    start = times.crossJoin(first_new).where("run_at < first_new").agg(F.max("run_at").alias("start"))
    recent = stored(all_times.crossJoin(start).where("start IS NULL OR run_at >= start")
                    .groupBy("start").agg(F.array_sort(F.collect_list("run_at")).alias("runs")), "runs")
    if recent.isEmpty():
        return versions, times

    dated = versions.crossJoin(recent)
    closed = F.coalesce(F.col("valid_to") <= F.col("start"), F.lit(False))
    known = times.agg(F.array_sort(F.collect_list("run_at")).alias("known"))
    held = F.filter("runs", lambda t: F.array_contains("known", t) & (t >= F.col("valid_from"))
                    & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
    laid_out = dated.where(~closed).crossJoin(known).select(
        *RECORD, "valid_from", F.explode(held).alias("run_at"))
    # Only the first snapshot of the layout can carry an earlier beginning.
    rows = (laid_out.unionByName(new.withColumn("valid_from", F.col("run_at")))
            .groupBy(*RECORD, "run_at").agg(F.min("valid_from").alias("valid_from"))
            .crossJoin(recent).withColumn("place", F.array_position("runs", F.col("run_at"))))
    by_time = Window.partitionBy(*RECORD).orderBy("run_at")
    stretches = (rows.withColumn("stretch", F.col("place") - F.row_number().over(by_time))
                 .groupBy(*RECORD, "stretch")
                 .agg(F.min(F.when(F.col("run_at") == F.col("start"), F.col("valid_from"))
                            .otherwise(F.col("run_at"))).alias("valid_from"),
                      F.max_by(F.get("runs", F.col("place").cast("int")), "place").alias("valid_to")))
    return dated.where(closed).select(VERSIONS.names).union(stretches.select(VERSIONS.names)), all_times


def keep_history(store: TableStore, pages: DataFrame) -> DataFrame:
    """Add the accepted runs of ``pages`` to the stored versions; return all versions.

    Versions and snapshot times are published together. Refused runs change nothing.
    """
    if not store.exists(TABLE):
        spark = store.spark
        store.replace_set(TABLE, {"versions": spark.createDataFrame([], VERSIONS),
                                  "times": spark.createDataFrame([], TIMES)})
    new = stored(snapshots(pages), "snapshots")
    if not new.isEmpty():
        versions, times = add_snapshots(store.read(TABLE, VERSIONS, ["versions"]),
                                        store.read(TABLE, TIMES, ["times"]), new)
        store.replace_set(TABLE, {"versions": versions, "times": times})
    return store.read(TABLE, VERSIONS, ["versions"])


def run_fundamentals_history(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Add every screener run under ``root`` to the stored versions."""
    return keep_history(open_store(spark, store_root), read_table(spark, root, "screener_pages"))
