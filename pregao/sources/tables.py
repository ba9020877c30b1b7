"""Reading the stored tables (one Parquet dataset per table under a root folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pregao.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root``.

    Parquet carries its own schema; the declared schema only checks that the
    expected columns are there, so a scan still prunes columns and pushes
    filters down.
    """
    df = spark.read.parquet(table_path(root, name))
    declared = TABLES.get(name)
    if declared is not None:
        missing = [f.name for f in declared.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks columns {missing}")
    return df
