"""Helpers shared by the corpus operations."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao.session import scratch_path

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    Later steps then start from a stored table: nothing upstream runs twice, a
    lost executor costs one task, and Spark knows the table's true size when it
    picks a join. The write's shuffle files go once it ends, before the next step
    fills the disk with its own.
    """
    path, settings = scratch_path(df.sparkSession, label), df.sparkSession.conf
    before = settings.get(_FREE_SHUFFLES, "false")
    settings.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        settings.set(_FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key() -> Column:
    """A hash of a row's text; with the doc_id, it tells apart rows that share an id or have none."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows above the lowest ``n`` (in steps of a quarter octave) that at most ``most`` reach."""
    level = F.floor(4 * F.log2("n"))
    reached, lowest = 0, math.inf
    for step, size in counts.groupBy(level).count().orderBy(F.desc(level)).collect():
        reached += size
        if reached > most:
            break
        lowest = step
    return counts.where(level >= F.lit(lowest))
