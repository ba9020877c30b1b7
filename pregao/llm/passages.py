"""Finding passages that several documents hold, wherever they start and end.

A passage is a window of so many consecutive words, compared without case and
white space. A window's anchor is the least hash among the shorter word runs in it,
so equal windows have equal anchors, and neighbouring windows mostly share one.

1. only the anchors of each document are counted over all documents; most are held
   by one document, and their windows leave the search;
2. documents that hold the same windows at an anchor are grouped. The first one keeps
   them; in all later ones, every window of the anchor repeats;
3. only where first documents differ at an anchor are its windows grouped one by one,
   by the hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.shingles import mix, powers
from pregao.llm.staging import stage

BLOCK_WORDS = 200_000
_HASHES = "doc_id long, text_key long, hash long"


def _hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive word hashes."""
    scale, back = powers(len(words))
    totals = np.concatenate([[np.uint64(0)], np.cumsum(words * scale)])
    return mix((totals[size:] - totals[:-size]) * back[:len(words) - size + 1])


def _blocks(texts: Iterable[str]) -> Iterator[tuple[list[str], list[int]]]:
    """The words of all texts and each text's count, in blocks of whole texts."""
    words, counts = [], []
    for text in texts:
        found = text.lower().split()
        words += found
        counts.append(len(found))
        if len(words) >= BLOCK_WORDS:
            yield words, counts
            words, counts = [], []
    yield words, counts


def find_windows(texts: Iterable[str], size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, hash and anchor of each window of ``size`` words, block by block and in order."""
    first = 0
    for words, counts in _blocks(texts):
        if len(words) >= size:
            hashes = pd.util.hash_array(np.array(words, object))
            part = size // 2 + 1
            runs = _hash_runs(hashes, part)
            anchors = np.lib.stride_tricks.sliding_window_view(runs, size - part + 1).min(axis=1)
            text = np.repeat(np.arange(len(counts)), counts)
            inside = text[:len(anchors)] == text[size - 1:]
            yield (first + text[:len(anchors)][inside],
                   _hash_runs(hashes, size).view(np.int64)[inside], anchors.view(np.int64)[inside])
        first += len(counts)


def _with_ids(batch: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    """``found`` with the ids of its texts in place of their numbers."""
    rows = batch[["doc_id", "text_key"]].iloc[found["text"]].reset_index(drop=True)
    return rows.join(found.drop(columns="text").reset_index(drop=True)).astype({"doc_id": "Int64"})


def _anchored(text: np.ndarray, windows: np.ndarray, anchors: np.ndarray) -> pd.DataFrame:
    """Each anchor once per text, with the sum of its windows' hashes there."""
    starts = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(anchors, prepend=0) != 0))
    sums = np.add.reduceat(windows, starts) if len(starts) else windows
    found = pd.DataFrame({"text": text[starts], "hash": anchors[starts], "content": sums})
    return found.groupby(["text", "hash"], as_index=False, sort=False).sum()


def repeated_windows(rows: DataFrame, size: int) -> DataFrame:
    """``id``, ``id_key`` and ``windows``: which windows an earlier document holds.

    A window is listed by its own hash, or by its anchor where all windows with that
    anchor repeat. ``rows`` has ``doc_id``, ``text_key`` and ``text``. Documents rank by
    doc_id, then by key, those without a doc_id last.
    """
    def find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for found in find_windows(batch["text"], size):
                yield _with_ids(batch, _anchored(*found))

    def find_open(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # An anchor may be open in one text only, so the text's number is added to it.
            is_open = np.concatenate([a + n for n, a in enumerate(batch["hashes"])])
            for text, windows, anchors in find_windows(batch["text"], size):
                chosen = np.isin(anchors + text, is_open)
                yield _with_ids(batch, pd.DataFrame(
                    {"text": text[chosen], "hash": windows[chosen]}).drop_duplicates())

    rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")

    def per_text(found: DataFrame) -> DataFrame:
        return found.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("id_key")).agg(
            F.collect_set("hash").alias("hashes"))

    anchors = stage(rows.mapInPandas(find_anchors, f"{_HASHES}, content long"), "anchors")
    counts = stage(anchors.groupBy("hash").agg(F.count("*").alias("holders")).where("holders > 1"),
                   "shared-anchors")
    held = stage(anchors.join(counts, "hash"), "held-anchors")
    alike = stage(held.groupBy("hash", "content").agg(F.min(rank).alias("first"),
                                                      F.count("*").alias("alike")), "contents")
    is_later = rank > F.col("first")
    judged = stage(held.join(alike, ["hash", "content"])
                   .where(is_later | (F.col("alike") < F.col("holders")))
                   .select("doc_id", "text_key", "hash", is_later.alias("later")), "judged-anchors")

    texts = rows.join(stage(per_text(judged.where("not later")), "open-anchors"),
                      F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("id_key")))
    windows = stage(texts.select("doc_id", "text_key", "text", "hashes")
                    .mapInPandas(find_open, _HASHES), "windows")
    firsts = stage(windows.groupBy("hash").agg(F.min(rank).alias("first"), F.max(rank).alias("end"))
                   .where("first < end").select("hash", "first"), "shared-windows")
    later = windows.join(firsts, "hash").where(is_later).select("doc_id", "text_key", "hash")
    return per_text(later.unionByName(judged.where("later").drop("later"))).withColumnRenamed(
        "hashes", "windows")
