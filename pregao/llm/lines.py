"""Removing lines and passages that repeat within or across documents, by hashing.

Each line is normalised (case and white space) and hashed, and digests are
grouped over all documents. The first occurrence in the smallest doc_id stays, all
later ones are removed. With ``min_words``, they are removed only where adjacent
repeated lines add up to so many words, which keeps greetings and headings.

A line with one changed word is another line, though most of it may be a copy. With
``passage_words``, every passage of so many words that an earlier document holds is
removed too, whether it lies inside a line or runs over several.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.passages import find_windows, repeated_windows
from pregao.llm.staging import stage
from pregao.sources.tables import read_table

PASSAGE_WORDS = 50
_SPANS = "array<struct<start:int,end:int>>"


def split_lines(text: str) -> Iterator[tuple[int, int, int, bytes]]:
    """Start, end (with its newline), words and digest of each line that has words."""
    start = 0
    for line in text.split("\n"):
        end = min(start + len(line) + 1, len(text))
        words = line.lower().split()
        if words:
            yield start, end, len(words), hashlib.blake2b(
                " ".join(words).encode("utf-8", "replace"), digest_size=16).digest()
        start = end


def repeated_spans(lines: list[dict], min_words: int) -> list[dict]:
    """Runs of adjacent repeated lines with enough words, as spans of the text."""
    runs: list[dict] = []
    for line in sorted(lines, key=lambda x: x["place"]):
        if runs and runs[-1]["place"] + 1 == line["place"]:
            runs[-1] |= {"place": line["place"], "end": line["end"],
                         "words": runs[-1]["words"] + line["words"]}
        else:
            runs.append({k: line[k] for k in ("place", "start", "end", "words")})
    return [{"start": r["start"], "end": r["end"]} for r in runs if r["words"] >= min_words]


def passage_spans(text: str, repeated: np.ndarray, size: int) -> list[dict]:
    """Spans of the words in repeated windows, with the blanks that follow in the line."""
    _, windows, anchors = next(find_windows([text], size))
    starts = np.flatnonzero(np.isin(windows, repeated) | np.isin(anchors, repeated))
    words = [m.span() for m in re.finditer(r"\S+[^\S\n]*", text)]
    cuts = np.flatnonzero(np.diff(starts) > size)
    return [{"start": words[a][0], "end": words[b + size - 1][1]}
            for a, b in zip(starts[np.r_[0, cuts + 1]], starts[np.r_[cuts, len(starts) - 1]])]


def merge_spans(spans: list[dict]) -> list[dict]:
    """Spans in order, with those that overlap or touch made one."""
    merged: list[dict] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(dict(span))
    return merged


def _digest_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(doc_id, key, place, *line)
                for doc_id, key, text in zip(batch["doc_id"], batch["text_key"], batch["text"])
                for place, line in enumerate(split_lines(text))]
        yield pd.DataFrame(rows, columns=["doc_id", "text_key", "place", "start", "end", "words",
                                          "digest"]).astype({"doc_id": "Int64"})


def remove_repeats(docs: DataFrame, min_words: int = 1,
                   passage_words: int | None = None) -> DataFrame:
    """``doc_id``, the remaining ``text`` and the ``removed`` spans for each row of ``docs``.

    Spans are code points of the original text. A null text counts as empty, a
    row without a doc_id ranks last. Exact repeats of a row rank alike, so both
    keep what either keeps. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_key"), text.alias("text"))
    lines = stage(rows.mapInPandas(
        _digest_lines, "doc_id long, text_key long, place int, start int, end int, words int,"
                       " digest binary"), "lines")
    rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key", "place")
    firsts = stage(lines.groupBy("digest").agg(F.min(rank).alias("first"), F.max(rank).alias("end"))
                   .where("first < end").select("digest", "first"), "first-lines")
    later = (lines.join(firsts, "digest").where(rank > F.col("first"))
             .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("id_key"))
             .agg(F.collect_set(F.struct("place", "start", "end", "words")).alias("lines")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, removed = [], []
            for text, lines, windows in zip(batch["text"], batch["lines"], batch["windows"]):
                spans = repeated_spans([] if lines is None else list(lines), min_words)
                if windows is not None:
                    spans = merge_spans(spans + passage_spans(text, windows, passage_words))
                edges = [0, *[x for s in spans for x in (s["start"], s["end"])], len(text)]
                texts.append("".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(spans)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text": texts,
                                "removed": removed})

    def with_found(texts: DataFrame, found: DataFrame) -> DataFrame:
        return texts.join(found, F.col("doc_id").eqNullSafe(F.col("id"))
                          & (F.col("text_key") == F.col("id_key")), "left").drop("id", "id_key")

    joined = with_found(rows, stage(later, "later-lines"))
    if passage_words is None:
        joined = joined.withColumn("windows", F.lit(None).cast("array<long>"))
    else:
        joined = with_found(joined, stage(repeated_windows(rows, passage_words), "later-windows"))
    return joined.select("doc_id", "text", "lines", "windows").mapInPandas(
        cut, f"doc_id long, text string, removed {_SPANS}")


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Remove every repeated line and every repeated long passage from all stored documents."""
    found = remove_repeats(read_table(spark, root, "documents"), passage_words=PASSAGE_WORDS)
    cut = F.aggregate("removed", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", F.size("removed").cast("long").alias("n_removed_spans"),
                        cut.cast("long").alias("n_removed_chars"), "removed", "text")
