"""A folder of tables published as immutable versions.

Loads must never leave a half-written table behind, and the price history
must be refreshed by rewriting only the months a batch touches. Plain
Parquet cannot delete rows or swap partitions atomically, so every table in
the store is a list of data folders named by a small manifest:

    <root>/<table>/data/<version>-<id>/[<part>=<value>/]part-*.parquet
    <root>/<table>/_log/<version>-<id>/part-*.json     one row per data folder

A write stages its rows in a new ``data/<version>`` folder first; only when
that job has committed is the manifest of the new version written, and
readers always take the highest committed manifest. Partitions that a
refresh leaves empty are simply not listed by the new manifest, and staged
or superseded folders are never deleted by a write, so a failure at any
point leaves the previous version readable.

A table can also start from files stored elsewhere (``link``), without a copy.
The manifest then names their folder and, once later rows have been rewritten,
the value from which on its rows no longer count.

Everything goes through the DataFrame reader and writer; the store needs no
file-system calls of its own and works on any Hadoop-compatible folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("part", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("written_at", T.StringType()),
    T.StructField("tag", T.LongType()),
    T.StructField("column", T.StringType()),
    T.StructField("until", T.StringType()),
])

_WHOLE = ""
# Manifest key of the partition holding rows whose partition value is NULL.
NULL_PART = "__null__"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
# Manifest key prefix of folders added by appends.
_APPENDED = "appended-"
# Manifest key of files that a table was started from.
LINKED = "linked"


class Entry(NamedTuple):
    """A data folder; its rows count while ``column`` is NULL or below ``until``."""
    path: str | None
    column: str | None = None
    until: str | None = None


class TableStore:
    """Versioned tables under ``root`` (a folder shared by the cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- layout ------------------------------------------------------------
    def _table(self, name: str) -> str:
        return f"{self.root}/{name}"

    @staticmethod
    def _folder(version: int) -> str:
        """A folder name no earlier attempt can have used, so a retried write
        never meets the leftovers of a failed one."""
        return f"{version:08d}-{uuid.uuid4().hex[:8]}"

    def _manifest(self, name: str) -> list[tuple[int, str, Entry, int | None]]:
        """Rows of the newest committed manifest: (version, part, entry, tag).

        The reader's file listing names the committed manifest folders (a
        folder still being written only holds hidden temporary files); only
        the newest one is read.
        """
        log = f"{self._table(name)}/_log"
        try:
            files = self.spark.read.schema(_MANIFEST).json(f"{log}/*").inputFiles()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return []
            raise
        folders = {}
        for f in files:
            folder = f.rstrip("/").rsplit("/", 2)[-2]
            folders.setdefault(int(folder.split("-", 1)[0]), set()).add(folder)
        if not folders:
            return []
        newest = max(folders)
        paths = [f"{log}/{folder}" for folder in sorted(folders[newest])]
        rows = self.spark.read.schema(_MANIFEST).json(paths).collect()
        return [(r["version"], r["part"], Entry(r["path"], r["column"], r["until"]), r["tag"])
                for r in rows]

    def version(self, name: str) -> int:
        entries = self._manifest(name)
        return max((v for v, _, _, _ in entries), default=0)

    def tag(self, name: str) -> int | None:
        """The tag the newest version was published with (e.g. a stream batch id)."""
        tags = [t for _, _, _, t in self._manifest(name) if t is not None]
        return max(tags) if tags else None

    def exists(self, name: str) -> bool:
        return self.version(name) > 0

    def _entries(self, name: str) -> dict[str, Entry]:
        return {part: entry for _, part, entry, _ in self._manifest(name) if entry.path}

    def partitions(self, name: str) -> dict[str, str]:
        return {part: entry.path for part, entry in self._entries(name).items()}

    # -- reading -----------------------------------------------------------
    def read(self, name: str, schema: T.StructType,
             parts: Iterable[str] | None = None) -> DataFrame:
        """The current rows of ``name`` (optionally only some partitions)."""
        current = self._entries(name)
        if parts is not None:
            wanted = set(parts)
            current = {p: entry for p, entry in current.items() if p in wanted}
        paths = [entry.path for entry in current.values() if entry.until is None]
        found = [self.spark.read.schema(schema).parquet(*paths)] if paths else []
        for path, column, until in current.values():
            if until is not None:
                limit = F.lit(until).cast(schema[column].dataType)
                found.append(self.spark.read.schema(schema).parquet(path)
                             .where(F.col(column).isNull() | (F.col(column) < limit)))
        return reduce(DataFrame.unionByName, found) if found else self.spark.createDataFrame([], schema)

    # -- writing -----------------------------------------------------------
    def _commit(self, name: str, version: int, entries: dict[str, Entry],
                tag: int | None = None) -> None:
        stamp = dt.datetime.now(dt.timezone.utc).isoformat()
        rows = [(version, part, path, stamp, tag, column, until)
                for part, (path, column, until) in sorted(entries.items())]
        if not rows:
            rows = [(version, _WHOLE, None, stamp, tag, None, None)]
        (self.spark.createDataFrame(rows, _MANIFEST).coalesce(1)
         .write.mode("errorifexists").json(f"{self._table(name)}/_log/{self._folder(version)}"))

    def replace(self, name: str, df: DataFrame, tag: int | None = None) -> int:
        """Stage ``df`` as a new version and publish it as the whole table."""
        version = self.version(name) + 1
        path = f"{self._table(name)}/data/{self._folder(version)}"
        df.write.mode("errorifexists").parquet(path)
        self._commit(name, version, {_WHOLE: Entry(path)}, tag)
        return version

    def link(self, name: str, path: str) -> int:
        """Publish the Parquet files at ``path`` as the table, without copying them.

        They are read in place, so they must stay there unchanged.
        """
        version = self.version(name) + 1
        self._commit(name, version, {LINKED: Entry(path)})
        return version

    def replace_set(self, name: str, members: dict[str, DataFrame]) -> int:
        """Stage every member, then publish all of them as one version of ``name``.

        Members may differ in their columns; ``read`` takes one by ``parts``. A
        failure on the way leaves the whole previous set readable.
        """
        version = self.version(name) + 1
        base = f"{self._table(name)}/data/{self._folder(version)}"
        for member, df in members.items():
            df.write.mode("errorifexists").parquet(f"{base}/{member}")
        self._commit(name, version, {member: Entry(f"{base}/{member}") for member in members})
        return version

    def ensure(self, name: str, schema: T.StructType) -> int:
        """Create ``name`` as an empty table of ``schema`` unless it exists."""
        current = self.version(name)
        if current:
            return current
        return self.replace(name, self.spark.createDataFrame([], schema))

    def append(self, name: str, df: DataFrame, tag: int | None = None) -> int:
        """Stage ``df`` and publish the table as its current folders plus the new one."""
        version = self.version(name) + 1
        path = f"{self._table(name)}/data/{self._folder(version)}"
        df.write.mode("errorifexists").parquet(path)
        entries = self._entries(name)
        entries[f"{_APPENDED}{version:08d}"] = Entry(path)
        self._commit(name, version, entries, tag)
        return version

    def replace_partitions(self, name: str, df: DataFrame, part_col: str,
                           affected: Sequence[str], tag: int | None = None,
                           linked_until: tuple[str, str] | None = None) -> int:
        """Rewrite the partitions listed in ``affected`` with the rows of ``df``.

        ``df`` must hold the complete new content of those partitions (and
        nothing else). Affected partitions without rows in ``df`` disappear
        from the table; all other partitions keep their current folders. Of linked
        files, rows from ``linked_until`` (column, value) on are replaced as well.
        """
        version = self.version(name) + 1
        current = self._entries(name)
        base = f"{self._table(name)}/data/{self._folder(version)}"
        # Rows meet by partition before the write, so the number of files follows the
        # data's size; a large partition still splits over several tasks.
        staged = df.withColumn(part_col, F.col(part_col).cast("string")).hint(
            "rebalance", part_col)
        staged.write.mode("errorifexists").partitionBy(part_col).parquet(base)
        entries = {p: entry for p, entry in current.items() if p not in set(affected)}
        if linked_until and LINKED in entries:
            path, _, before = entries[LINKED]
            column, until = linked_until
            entries[LINKED] = Entry(path, column, min(until, before or until))
        for folder in self._written_partitions(base, staged.schema, part_col):
            value = unquote(folder)
            key = NULL_PART if folder == _NULL_FOLDER else value
            entries[key] = Entry(f"{base}/{part_col}={folder}")
        self._commit(name, version, entries, tag)
        return version

    def _written_partitions(self, base: str, schema: T.StructType, part_col: str) -> set[str]:
        """Partition folders of a committed write, from the reader's file listing."""
        files = self.spark.read.schema(schema).parquet(base).inputFiles()
        marker = f"/{part_col}="
        return {f.split(marker, 1)[1].split("/", 1)[0] for f in files if marker in f}

    def import_partitioned(self, name: str, df: DataFrame, part_col: str) -> int:
        """Publish ``df`` as a whole new version stored by ``part_col``."""
        current = self.partitions(name)
        return self.replace_partitions(name, df, part_col, affected=list(current))
