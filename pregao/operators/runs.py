"""Loading-run monitoring: pass/fail from log lines and per-table audit counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run failed when any of its lines, upper-cased, contains this text.
ERROR_MARK = "ERRO"


def is_error_line(line: F.Column | str) -> F.Column:
    line = F.col(line) if isinstance(line, str) else line
    return F.upper(line).contains(ERROR_MARK)


def run_status(logs: DataFrame) -> DataFrame:
    """run_id, line_count, error_lines, failed, started_at, ended_at."""
    return (logs.groupBy("run_id")
            .agg(F.count(F.lit(1)).cast("long").alias("line_count"),
                 F.count(F.when(is_error_line("line"), F.lit(1))).cast("long").alias("error_lines"),
                 F.min("logged_at").alias("started_at"),
                 F.max("logged_at").alias("ended_at"))
            .select("run_id", "line_count", "error_lines",
                    (F.col("error_lines") > 0).alias("failed"), "started_at", "ended_at"))


def load_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, row_count, column_count for every named table.

    The counts of all tables are computed in one job (a union of global
    aggregates), each scan reading no column.
    """
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.lit(len(df.columns)).cast("long").alias("column_count"))
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
