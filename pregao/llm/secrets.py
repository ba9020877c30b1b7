"""Secret scanning with an incremental ledger of text blobs.

A text is addressed by its content (SHA-256). The ledger records which blobs
were scanned under which version of the rules, and what was found, so a run
scans only pairs it has not seen: new texts, or all texts after the rules
changed. Copies of one text are scanned once, and its findings are joined back
to every document (or historical version) that holds it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.staging import stage
from pregao.session import scratch_path
from pregao.sources.tables import read_table

# Kind: pattern, and the group and its least length that make a match a finding.
# Keywords match in either case; `(?a:` keeps case folding to ASCII letters.
RULES = {
    "assign": (r"((?ai:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
               r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
_LEDGER = "blob binary, rules string, spans array<struct<start:int,kind:string,end:int>>"


def find_secrets(text: str, rules: dict = RULES) -> list[dict]:
    """Findings in one text by start, then in the order of the rules; code-point offsets."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(rules.items()):
        for m in re.finditer(pattern, text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), order, {"start": m.start(), "kind": kind, "end": m.end()}))
    return [span for _, _, span in sorted(found, key=lambda f: f[:2])]


def blob_of(text: Column) -> Column:
    """The address of a text: its SHA-256."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def rules_version(rules: dict) -> str:
    return hashlib.sha256(repr(sorted(rules.items())).encode()).hexdigest()[:16]


def open_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``, which is created empty if it is not there yet."""
    spark.createDataFrame([], _LEDGER).write.mode("ignore").parquet(path)
    return spark.read.schema(_LEDGER).parquet(path)


def scan(docs: DataFrame, ledger_path: str, rules: dict = RULES) -> DataFrame:
    """``doc_id``, ``spans`` and ``blob`` for each row of ``docs``, scanning only unseen blobs.

    A null text counts as empty. Repeated rows each get their blob's findings.
    Other columns are ignored. Findings of newly scanned blobs join the ledger.
    """
    spark, version = docs.sparkSession, rules_version(rules)
    text = F.coalesce(F.col("text"), F.lit(""))
    blobs = docs.select("doc_id", text.alias("text"), blob_of(F.col("text")).alias("blob"))
    paths = stage(blobs.select("doc_id", "blob"), "paths")
    seen = open_ledger(spark, ledger_path).where(F.col("rules") == version)
    unseen = stage(paths.groupBy("blob").agg(F.min("doc_id").alias("first_id"))
                   .join(seen, "blob", "left_anti")
                   .select(F.col("blob").alias("new_blob"), "first_id"), "unseen")

    def scan_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"blob": batch["blob"], "rules": version,
                                "spans": [find_secrets(t, rules) for t in batch["text"]]})

    # One document stands for each blob: the one with the smallest id.
    chosen = blobs.join(unseen, F.col("doc_id").eqNullSafe(F.col("first_id"))
                        & (F.col("blob") == F.col("new_blob")), "left_semi")
    scanned = chosen.select("blob", "text").mapInPandas(scan_batches, _LEDGER)
    scanned.write.mode("append").parquet(ledger_path)

    known = (spark.read.schema(_LEDGER).parquet(ledger_path)
             .where((F.col("rules") == version) & (F.size("spans") > 0))
             .groupBy("blob").agg(F.first("spans").alias("spans")))
    return paths.join(known, "blob", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(known.schema["spans"].dataType))
        .alias("spans"), "blob")


def run_secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Scan all stored documents into a new ledger and list the findings per document."""
    found = scan(read_table(spark, root, "documents"), scratch_path(spark, "ledger"))
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in RULES], F.sha2(listed, 256).alias("base_sha256"),
                        listed.alias("spans"))
