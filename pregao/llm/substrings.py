"""Removing every 50-byte string that an earlier document holds: exact substring dedup.

The suffixes of all documents are ordered only to the depth of the threshold,
``DEPTH`` bytes, by most-significant-digit passes; suffixes equal to that depth
are exactly the repeated strings. A pass refines the groups of the pass before,
and a group held by one document leaves the sort:

1. the first digit of a suffix is its anchor, the k-gram of least hash within the
   depth. Neighbouring suffixes share it, so a run of them sorts as one row;
2. the second digit is the anchor with ``SIDE`` more bytes, on its left or on its
   right: a suffix reaches at least one of them;
3. the third digit is the whole text under the run. Equal runs need no more;
4. where runs differ (at the edges of a repeated passage), up to ``PIECE`` neighbouring
   suffixes go by the bytes that all of them hold. Most leave the sort here: the larger
   the corpus, the more short strings its texts share;
5. each suffix that is left is sorted alone, by all its ``DEPTH`` bytes.

Digits are compared by hashes. Runs that repeat inside one block of a task are
settled there, so copies reach the shuffle once per block, not once per copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregao.llm.shingles import mix, powers
from pregao.llm.staging import stage
from pregao.sources.tables import read_table

DEPTH = 50
ANCHOR = 12
SIDE = (DEPTH - ANCHOR) // 2
BLOCK_BYTES = 2_000_000
SIDE_BITS = 22
PIECE = 8
_SPREAD = DEPTH - ANCHOR + 1
_SCALE, _BACK = powers(2 * BLOCK_BYTES)
# Packed, since every suffix of the corpus passes the first shuffle: sides is anchor, left
# and right, place is start, size and repeated. Sides only tell which runs to look at, so
# some bits of them do; runs count as equal by content, the whole hash of their text.
_RUNS = "content long, sides long, doc_id long, text_key int, place long"
_LAST = 2**63 - 1


def _totals(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``_hash`` takes the hash of any slice."""
    return np.concatenate([[np.uint64(0)],
                           np.cumsum((data + np.uint64(1)) * _SCALE[:len(data)])])


def _hash(totals: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((totals[ends] - totals[starts]) * _BACK[starts])


def blocks(texts: list[bytes], size: int = BLOCK_BYTES) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts (index, offset, bytes) in blocks of bounded bytes; long texts are cut.

    A cut part overlaps the next by ``DEPTH - 1`` bytes: no suffix is lost.
    """
    block, held = [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(len(text) - DEPTH + 1, 0), size):
            part = text[at:at + size + DEPTH - 1]
            if block and held + len(part) > size:
                yield block
                block, held = [], 0
            block.append((i, at, part))
            held += len(part)
    if block:
        yield block


def _anchors(totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all k-grams, and for each suffix the place of its anchor."""
    at = np.arange(len(totals) - ANCHOR)
    grams = _hash(totals, at, at + ANCHOR)
    # Least hash in reach of each suffix, the first place on ties: hash above, place below.
    least = (grams & ~np.uint64(0xFFFFFF)) | at.astype(np.uint64)
    width = 1
    while 2 * width <= _SPREAD:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < _SPREAD:
        least = np.minimum(least[:width - _SPREAD], least[_SPREAD - width:])
    return grams, (least & np.uint64(0xFFFFFF)).astype(np.int64)


def find_runs(parts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of suffixes with one anchor: part, start, size; hashes of anchor, text and sides."""
    totals = _totals(np.frombuffer(b"".join(parts), np.uint8))
    grams, anchors = _anchors(totals)
    sizes = np.array([len(p) for p in parts])
    ends = np.cumsum(sizes)
    part = np.repeat(np.arange(len(parts)), sizes)[:len(anchors)]
    inside = np.flatnonzero(np.arange(len(anchors)) + DEPTH <= ends[part])
    anchor = anchors[inside]
    new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(inside, prepend=-2) != 1))
    size = np.diff(np.append(new, len(inside)))
    start = inside[new]
    place, of = anchor[new], part[start]
    first = (ends - sizes)[of]
    return (of, start - first, size, grams[place], _hash(totals, start, start + size + DEPTH - 1),
            _hash(totals, np.maximum(place - SIDE, first), place + ANCHOR),
            _hash(totals, place, np.minimum(place + ANCHOR + SIDE, ends[of])))


def _pack_sides(anchor: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The upper bits of three hashes in one long: 20 of the anchor, 22 of each side."""
    cut = np.uint64(64 - SIDE_BITS)
    return (anchor >> np.uint64(2 * SIDE_BITS) << np.uint64(2 * SIDE_BITS)
            | left >> cut << np.uint64(SIDE_BITS) | right >> cut).view(np.int64)


def _block_runs(doc_ids: np.ndarray, keys: np.ndarray, block: list[tuple]) -> pd.DataFrame:
    part, start, size, anchor, content, left, right = find_runs([text for _, _, text in block])
    row = np.array([i for i, _, _ in block])[part]
    start = start + np.array([at for _, at, _ in block])[part]
    docs = doc_ids[row]
    # Settled here: the run is also in an earlier document of the block.
    order = np.lexsort((docs, content, anchor))
    new = (np.diff(anchor[order], prepend=anchor[order][:1] + np.uint64(1)) != 0) | (
        np.diff(content[order], prepend=content[order][:1]) != 0)
    first = docs[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    repeated = np.zeros(len(docs), bool)
    repeated[order] = first < docs[order]
    # Neighbouring settled runs become one; its anchor is its own, so it meets no other.
    joined = repeated & np.r_[False, repeated[:-1]] & (np.diff(row, prepend=-1) == 0)
    heads = np.flatnonzero(~joined)
    size = np.add.reduceat(size, heads)
    anchor = np.where(repeated, mix(anchor + start.astype(np.uint64) + docs.astype(np.uint64)),
                      anchor)
    place = start[heads] << 24 | size << 1 | repeated[heads]
    return pd.DataFrame({
        "content": content.view(np.int64)[heads], "sides": _pack_sides(anchor, left, right)[heads],
        "doc_id": docs[heads], "text_key": keys[row][heads], "place": place})


def _find_all_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, keys = batch["doc_id"].to_numpy(), batch["text_key"].to_numpy()
        for block in blocks([t.encode("utf-8", "replace") for t in batch["text"]]):
            yield _block_runs(ids, keys, block)


def _open_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Every suffix of the listed runs, with its place ``at`` in the prefix sums beside it."""
    for batch in batches:
        rows, parts = [], []
        for doc_id, key, text, runs in batch.itertuples(index=False):
            if runs is not None:
                data = text.encode("utf-8", "replace")
                for run in runs:
                    rows.append((doc_id, key, run["start"], run["size"]))
                    parts.append(data[run["start"]:run["start"] + run["size"] + DEPTH - 1])
        for i in range(0, len(rows), 20_000):
            doc_ids, keys, starts, sizes = map(np.array, zip(*rows[i:i + 20_000]))
            lengths = sizes + DEPTH - 1
            step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            yield pd.DataFrame({
                "doc_id": np.repeat(doc_ids, sizes), "text_key": np.repeat(keys, sizes),
                "start": np.repeat(starts, sizes) + step,
                "at": np.repeat(np.cumsum(lengths) - lengths, sizes) + step,
            }), _totals(np.frombuffer(b"".join(parts[i:i + 20_000]), np.uint8))


def _sort_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pieces of the open runs with the hash of the bytes that all suffixes of a piece hold.

    Pieces are cut by the distance to the anchor, so equal suffixes lie in like pieces.
    """
    for suffixes, totals in _open_suffixes(batches):
        at = suffixes["at"].to_numpy()
        anchor = _anchors(totals)[1][at]
        piece = (anchor - at) // PIECE
        new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(anchor, prepend=-1) != 0)
                             | (np.diff(piece, prepend=-1) != 0))
        held = anchor[new] - piece[new] * PIECE
        yield suffixes.iloc[new][["doc_id", "text_key", "start"]].assign(
            size=np.diff(np.append(new, len(at))),
            held=_hash(totals, held, held + DEPTH - PIECE + 1).view(np.int64))


def _sort_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every suffix of the open pieces with the hash of its first ``DEPTH`` bytes."""
    for suffixes, totals in _open_suffixes(batches):
        at = suffixes.pop("at").to_numpy()
        yield suffixes.assign(suffix=_hash(totals, at, at + DEPTH).view(np.int64))


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, _, text, runs in batch.itertuples(index=False):
            data, spans, kept, end = text.encode("utf-8", "replace"), [], [], 0
            for start, size in sorted((r["start"], r["size"]) for r in ([] if runs is None else runs)):
                stop = start + size + DEPTH - 1
                if spans and start <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], stop)
                else:
                    spans.append({"start": start, "end": stop})
            for span in spans:
                kept.append(data[end:span["start"]])
                end = span["end"]
            rows.append((doc_id, len(data), spans, b"".join([*kept, data[end:]])))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "removed", "kept"])


def remove_substrings(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` byte spans and ``kept`` bytes of each row.

    A null text counts as empty. A row without a doc_id ranks after all others and
    removes nothing from them; rows with one doc_id remove nothing from each other.
    Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("doc_id"),
                       F.hash(text).alias("text_key"), text.alias("text"))
    anchor, mask = F.shiftright("sides", 2 * SIDE_BITS), F.lit((1 << SIDE_BITS) - 1)
    runs = (rows.mapInPandas(_find_all_runs, _RUNS).repartition(anchor)
            .withColumns({"anchor": anchor, "left": F.shiftright("sides", SIDE_BITS).bitwiseAND(mask),
                          "right": F.col("sides").bitwiseAND(mask)}))
    # Runs of equal text agree on their left or on their right.
    for side in ("left", "right"):
        group = Window.partitionBy("anchor", side).orderBy("content").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)
        same = Window.partitionBy("anchor", side, "content")
        runs = runs.withColumns({
            f"{side}_open": (F.min("doc_id").over(group) < F.max("doc_id").over(group))
            & (F.min("content").over(group) < F.max("content").over(group)),
        }).withColumn(f"{side}_same", F.min("doc_id").over(same) < F.col("doc_id"))
    found = stage(
        runs.withColumn("repeated", (F.col("place").bitwiseAND(1) == 1)
                        | F.col("left_same") | F.col("right_same"))
        .where("repeated OR left_open OR right_open")
        .select("doc_id", "text_key", F.shiftright("place", 24).alias("start"),
                F.shiftright(F.col("place").bitwiseAND(0xFFFFFF), 1).cast("int").alias("size"),
                "repeated"), "runs")

    def per_text(parts: DataFrame) -> DataFrame:
        return parts.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
            F.collect_list(F.struct("start", "size")).alias("runs"))

    # Both joins read the texts from one shuffle: the same columns, keys and join type.
    def with_runs(parts: DataFrame) -> DataFrame:
        return rows.join(per_text(parts), (F.col("doc_id") == F.col("id"))
                         & (F.col("text_key") == F.col("key")), "left").select(
            "doc_id", "text_key", "text", "runs")

    pieces = with_runs(found.where("NOT repeated")).mapInPandas(
        _sort_pieces, "doc_id long, text_key int, start long, size int, held long")
    group = Window.partitionBy("held")
    shared = stage(pieces.withColumn(
        "open", F.min("doc_id").over(group) < F.max("doc_id").over(group))
        .where("open").select("doc_id", "text_key", "start", "size"), "pieces")
    suffixes = with_runs(shared).mapInPandas(
        _sort_suffixes, "doc_id long, text_key int, start long, suffix long")
    equal = (suffixes.withColumn("first", F.min("doc_id").over(Window.partitionBy("suffix")))
             .where("first < doc_id").select("doc_id", "text_key", "start", F.lit(1).alias("size")))
    covered = found.where("repeated").select("doc_id", "text_key", "start", "size").union(equal)
    cut = with_runs(covered).mapInPandas(
        _cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(_LAST)))


def run_substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Remove repeated strings from all stored documents; digests of what is left."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_substrings(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
