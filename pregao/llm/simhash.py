"""Near-duplicate documents by SimHash fingerprints, matched at the anchors of a covering code.

Two 64-bit fingerprints that differ in at most ``DISTANCE`` = 3 bits differ in at
most one bit of their lower or of their upper 31 bits. For each half, the code
words of the Hamming code of length 31 are the anchors: every 31-bit value lies
within one bit of an anchor (the covering radius). A fingerprint is replicated to
all anchors within radius + 1 = 2 bits, 16 a half. Of two similar fingerprints, the
first is within one bit of its nearest anchor and the second within two, so both are
there, and no similar pair is missed. Fingerprints are compared per anchor only.

An anchor with more than ``PART`` fingerprints is dealt into parts, and each two
parts meet in a group of their own, so no task holds more than two parts. Groups
return at most one link per fingerprint, however many pairs are similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.near_duplicates import components
from pregao.llm.staging import let, stage
from pregao.sources.tables import read_table

SHINGLE = 3
SEED = 42
DISTANCE = 3
CODE_BITS = 5
HALF = 2**CODE_BITS - 1
PART = 4096
_CHUNK = 100_000
_GROUP = ["anchor", "low", "high"]


def fingerprint(text: str | None) -> int:
    """The 64 bits set in over half of the hashes of a text's three-word shingles.

    Words compare without ASCII case; repeated shingles count each time. One or two
    words are one shingle; a text without words has fingerprint zero.
    """
    data = b" ".join((text or "").encode("utf-8", "replace").lower().split())
    if not data:
        return 0
    gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
    size = max(len(starts) - SHINGLE + 1, 1)
    ends = ends[-size:]
    counts = np.zeros(64, np.int64)
    for at in range(0, size, _CHUNK):
        spans = zip(starts[at:at + _CHUNK].tolist(), ends[at:at + _CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(data[a:b], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > size, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = np.array([fingerprint(t) for t in batch["text"]], np.uint64)
        yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "print": prints.view(np.int64)})


def anchors_of(fingerprint: Column) -> Column:
    """Keys of all anchors within two bits of each half of a fingerprint.

    The syndrome of a value is the number of the bit whose flip leads to its nearest
    anchor (0: none). Flipping bits i and j leads to an anchor where i xor j is that
    number, with i = 0 for no flip.
    """
    def flip(i: Column) -> Column:
        return F.when(i == 0, F.lit(0).cast("long")).otherwise(
            F.call_function("shiftleft", F.lit(1).cast("long"), i - 1))

    def near(half: int) -> Column:
        def around(value: Column) -> Column:
            syndrome = F.lit(0)
            for k in range(CODE_BITS):
                covered = sum(1 << i for i in range(HALF) if (i + 1) >> k & 1)
                syndrome += F.bit_count(value.bitwiseAND(covered)) % 2 * (1 << k)
            return let(syndrome, lambda s: F.array_distinct(F.transform(
                F.sequence(F.lit(0), F.lit(HALF)), lambda i: value.bitwiseXOR(flip(i))
                .bitwiseXOR(flip(i.bitwiseXOR(s))).bitwiseOR(half << HALF))))
        value = F.shiftrightunsigned(fingerprint, half * HALF).bitwiseAND(2**HALF - 1)
        return let(value, around)

    return F.concat(near(0), near(1))


def _joined(heads: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``heads`` (the smallest member of each element's class) after linking a to b."""
    while True:
        left, right = heads[a], heads[b]
        apart = left != right
        if not apart.any():
            return heads
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(heads, np.maximum(left, right), np.minimum(left, right))
        while (heads != heads[heads]).any():
            heads = heads[heads]


def link_groups(groups: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints that are similar to others of their group, and the head of their class.

    Equal group numbers are adjacent. Rows meet their next neighbour in the group
    first, then the one after, and so on, so memory stays proportional to the rows.
    """
    names, place = np.unique(prints, return_inverse=True)
    heads, at, step = np.arange(len(names)), np.arange(len(prints)), 0
    while len(at):
        step += 1
        at = at[at + step < len(prints)]
        at = at[groups[at] == groups[at + step]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= DISTANCE]
        heads = _joined(heads, place[near], place[near + step])
    linked = np.flatnonzero(heads != np.arange(len(names)))
    return names[linked], names[heads[linked]]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare whole groups; the last one of a batch may go on in the next."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows[_GROUP].to_numpy()
        groups = np.cumsum(np.r_[False, (keys[1:] != keys[:-1]).any(1)])
        a, b = link_groups(groups, rows["print"].to_numpy().view(np.uint64))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    rest = None
    for batch in batches:
        if len(batch):
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (rows[_GROUP] == rows[_GROUP].iloc[-1]).all(axis=1).to_numpy().argmax()
            rest = rows.iloc[last:]
            if last:
                yield links(rows.iloc[:last])
    if rest is not None:
        yield links(rest)


def similar_links(prints: DataFrame, part: int = PART) -> DataFrame:
    """Links (``a``, ``b``) that join all similar ones among distinct fingerprints (``print``)."""
    spread = prints.select("print", F.explode(anchors_of(F.col("print"))).alias("anchor"))
    crowded = stage(spread.groupBy(F.col("anchor").alias("crowded")).agg(F.count("*").alias("n"))
                    .where(F.col("n") > part)
                    .select("crowded", F.ceil(F.col("n") / part).alias("parts")), "crowded")
    own = F.pmod(F.xxhash64("print"), F.coalesce("parts", F.lit(1)))
    groups = (spread.join(crowded, F.col("anchor") == F.col("crowded"), "left")
              .select("print", "anchor", own.alias("own"), F.explode(F.sequence(
                  F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)).alias("other"))
              .select("print", "anchor", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high")))
    return groups.repartition(*_GROUP).sortWithinPartitions(*_GROUP).mapInPandas(
        _compare, "a long, b long").distinct()


def similar_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each row of ``docs``.

    Documents whose fingerprints differ in at most three bits are linked;
    ``component_id`` is the smallest doc_id that links lead to, the row's own
    included. Null and empty texts have fingerprint zero and link like any other.
    Repeated rows are copies; a component without any doc_id has none to name it.
    Other columns are ignored.
    """
    rows = stage(docs.select("doc_id", "text").mapInPandas(_fingerprints, "doc_id long, print long"),
                 "fingerprints")
    prints = stage(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "prints")
    roots = components(stage(similar_links(prints.select("print")), "similar"))
    members = prints.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    names = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stage(members.join(names, "root").select(F.col("print").alias("named"), "component_id"),
                  "components")
    return rows.join(named, F.col("print") == F.col("named")).select(
        "doc_id", F.col("print").alias("fingerprint"), "component_id")


def run_similar_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Link all stored documents by their fingerprints."""
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return similar_fingerprints(read_table(spark, root, "documents")).withColumn(
        "fingerprint", digits)
