"""Staging tables as comma-separated files and loading them back.

Files carry a header line; fields holding commas, quotes or line breaks are
quoted with doubled quotes, and surrounding spaces are kept. Loading uses
the declared schema of the table named after each folder; schema inference
is only the fallback for a folder without a declared schema.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pregao.sources.store import TableStore

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def export_csv(tables: Mapping[str, DataFrame], folder: str) -> list[str]:
    """Write each table to ``folder/<name>/`` as CSV files with a header."""
    written = []
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        (df.write.mode("errorifexists").options(quoteAll="false", **CSV_OPTIONS)
         .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path))
        written.append(name)
    return written


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one CSV folder; a declared schema wins over detection."""
    reader = spark.read.options(**CSV_OPTIONS).option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if schema is not None:
        reader = reader.option("enforceSchema", "true").schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def load_csv_folder(spark: SparkSession, folder: str, names: list[str],
                    schemas: Mapping[str, T.StructType], store: TableStore) -> dict[str, int]:
    """Append ``folder/<name>/`` to the store table ``name``, made if missing, for every name."""
    versions = {}
    for name in names:
        df = read_csv(spark, f"{folder.rstrip('/')}/{name}", schemas.get(name))
        versions[name] = store.append(name, df)
    return versions
