"""Similarity join of documents on five-word shingles: a MinHash LSH forest.

Each distinct text gets one label per tree: its min-hashes in 12-bit steps, first
step first, so that a tree is a trie of labels. Texts meet where their labels agree
up to a prefix. A shorter prefix lets more texts meet, and fewer trees are then enough
for the target recall: ``LEVELS`` lists the pairs of both that reach it. Every text
starts with its longest prefixes and shortens them while few texts meet it; texts full
of common passages stop early. A pair counts if either text reaches the other.

All such pairs are compared on their whole shingle sets. A large bucket is dealt into
parts, and each two parts meet in a group of their own, so no task holds more than two
parts. Groups return one row per text, not per pair: the links it has there, and a
text of its class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.shingles import shingle_hashes
from pregao.llm.staging import stage
from pregao.sources.tables import read_table

SIMILARITY = 0.8
STEPS = 5
STEP_BITS = 12
SHORTEST = 3
TARGET_RECALL = 0.999
FEW_TEXTS = 100
PART_TEXTS = 500
PART_CHARS = 2_000_000
_COLUMNS = 4096
_GROUP = ["slot", "prefix", "low", "high"]


def trees_needed(steps: int, similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> int:
    """Trees in which a prefix of ``steps`` must be looked up for pairs of ``similarity`` to meet.

    A text picks its level after seeing who meets it. The levels share the pairs that
    may be missed, so the recall holds however it picks.
    """
    missed = (1 - recall) / (STEPS - SHORTEST + 1)
    return math.ceil(math.log(missed) / math.log(1 - similarity**steps))


LEVELS = [(steps, trees_needed(steps)) for steps in range(SHORTEST, STEPS + 1)]
TREES = max(trees for _, trees in LEVELS)
# A slot is one tree at one level.
_SLOT_LEVELS = np.repeat(np.arange(len(LEVELS)), [trees for _, trees in LEVELS])
_FACTORS = (np.random.default_rng(11).integers(0, 2**63, (TREES, STEPS), np.uint64)
            * np.uint64(2) + np.uint64(1))


def forest_labels(texts: list[str]) -> list[np.ndarray | None]:
    """Each text's label in every tree; none for a text without words."""
    hashes, sizes = shingle_hashes(texts)
    used = np.flatnonzero(sizes)
    labels = np.zeros((len(used), TREES), np.uint64)
    if len(used):
        starts = (np.cumsum(sizes) - sizes)[used]
        for tree in range(TREES):
            for factor in _FACTORS[tree]:
                least = np.minimum.reduceat(hashes * factor, starts)
                # The low bits: the high bits of a minimum are nearly always zero.
                step = (least ^ (least >> np.uint64(24))) & np.uint64((1 << STEP_BITS) - 1)
                labels[:, tree] = (labels[:, tree] << np.uint64(STEP_BITS)) | step
    out: list[np.ndarray | None] = [None] * len(texts)
    for i, row in zip(used, labels.astype(np.int64)):
        out[i] = row
    return out


def _label_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.iloc[at:at + 500]
            yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64"), "node": part["node"],
                                "n_chars": part["text"].str.len(),
                                "labels": forest_labels(list(part["text"]))})


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Each text's distinct shingles."""
    sets: list[np.ndarray] = []
    for at in range(0, len(texts), 500):
        hashes, sizes = shingle_hashes(texts[at:at + 500])
        sets += [np.unique(x) for x in np.split(hashes, np.cumsum(sizes)[:-1])]
    return sets


def overlaps(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many elements each set of ``left`` shares with each of ``right`` (places in ``sets``)."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        sizes = np.array([[len(sets[0]), both], [both, len(sets[1])]])
        return sizes[np.ix_(left, right)]
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = times > 1
    used = shared[element]
    owner, column = owner[used], (np.cumsum(shared) - 1)[element[used]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(left), len(right)))
    for at in range(0, int(shared.sum()), _COLUMNS):
        cut = slice(*np.searchsorted(column, [at, at + _COLUMNS]))
        held = np.zeros((len(sets), min(_COLUMNS, int(shared.sum()) - at)), np.float32)
        held[owner[cut], column[cut] - at] = 1
        out += held[left] @ held[right].T
    return out


def class_heads(similar: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row that links lead to."""
    heads = np.full(len(similar), -1)
    for i in range(len(similar)):
        if heads[i] < 0:
            heads[i], reached = i, np.array([i])
            while len(reached):
                reached = np.flatnonzero(similar[reached].any(0) & (heads < 0))
                heads[reached] = i
    return heads


def slot_prefixes(labels: np.ndarray) -> np.ndarray:
    """The prefix of each label row in every slot."""
    return np.concatenate([labels[:, :trees] >> ((STEPS - steps) * STEP_BITS)
                           for steps, trees in LEVELS], axis=1)


def _unmet(prefixes: np.ndarray, levels: np.ndarray, slot: int, left: np.ndarray,
           right: np.ndarray) -> np.ndarray:
    """Pairs that meet in ``slot`` and in no earlier one, so that each pair counts once."""
    def looked_up(level: int) -> np.ndarray:
        return (levels[left] == level)[:, None] | (levels[right] == level)

    unmet = looked_up(_SLOT_LEVELS[slot]) & (left[:, None] != right)
    for level in np.intersect1d(levels, _SLOT_LEVELS[:slot]):
        met = np.zeros(unmet.shape, bool)
        for earlier in np.flatnonzero(_SLOT_LEVELS[:slot] == level):
            met |= prefixes[left, earlier][:, None] == prefixes[right, earlier]
        unmet &= ~(met & looked_up(level))
    return unmet


def _compare_groups(rows: pd.DataFrame) -> pd.DataFrame:
    """Links and class heads of texts within each group of ``rows``, which are in group order."""
    keys, part = rows[_GROUP].to_numpy(), rows["part"].to_numpy()
    nodes, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
    prefixes = slot_prefixes(np.stack(rows["labels"].to_numpy()))
    levels, texts = rows["level"].to_numpy(), rows["text"].to_numpy()
    edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(rows)]
    found = []
    for start, end in zip(edges, edges[1:]):
        slot, _, low, high = keys[start]
        left, right = (np.flatnonzero(part[start:end] == p) for p in (low, high))
        unmet = _unmet(prefixes[start:end], levels[start:end], slot, left, right)
        if not unmet.any():
            continue
        sets = shingle_sets(list(texts[start:end]))
        sizes = np.array([len(s) for s in sets])
        a, b = sizes[left][:, None], sizes[right]
        unmet &= np.minimum(a, b) >= SIMILARITY * np.maximum(a, b) - 1e-6
        if not unmet.any():
            continue
        both = overlaps(sets, left, right)
        similar = np.zeros((end - start, end - start), bool)
        similar[np.ix_(left, right)] = unmet & (both / (a + b - both) >= SIMILARITY)
        similar |= similar.T
        linked = np.flatnonzero(similar.any(0))
        found.append((nodes[start:end][linked], nodes[start:end][class_heads(similar)[linked]],
                      similar[linked] @ copies[start:end]))
    columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64)] * 3
    return pd.DataFrame(dict(zip(("node", "head", "links"), columns)))


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare whole groups; the last one of a batch may go on in the next."""
    rest = None
    for batch in batches:
        if len(batch):
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (rows[_GROUP] == rows[_GROUP].iloc[-1]).all(axis=1).to_numpy().argmax()
            rest = rows.iloc[last:]
            if last:
                yield _compare_groups(rows.iloc[:last])
    if rest is not None:
        yield _compare_groups(rest)


def _prefixes(steps: int, trees: int) -> Column:
    shift = (STEPS - steps) * STEP_BITS
    return F.transform(F.slice("labels", 1, trees), lambda label: F.shiftright(label, shift))


def _level_of(slot: str) -> Column:
    return F.element_at(F.array(*[F.lit(int(level)) for level in _SLOT_LEVELS]), F.col(slot) + 1)


def meetings(texts: DataFrame) -> DataFrame:
    """Each text in every slot where others share its prefix, with the size of that bucket."""
    prefixes = F.concat(*[_prefixes(steps, trees) for steps, trees in LEVELS])
    leaves = stage(texts.select("node", "n_chars", F.posexplode(prefixes).alias("slot", "prefix")),
                   "leaves")
    buckets = leaves.groupBy("slot", "prefix").agg(
        F.count("*").alias("n"), F.sum("n_chars").alias("chars"), F.min("node").alias("first"),
        F.max("node").alias("last"), F.bit_xor("node").alias("mixed")).where("n > 1")
    return stage(leaves.drop("n_chars").join(buckets, ["slot", "prefix"])
                 .withColumn("level", _level_of("slot")), "meetings")


def prefix_levels(met: DataFrame) -> DataFrame:
    """``node`` and ``level``: the shortest prefixes at which few texts meet it, or the fewest."""
    crowds = [F.struct(F.greatest(F.sum(F.when(F.col("level") == level, F.col("n") - 1).otherwise(0)),
                                  F.lit(FEW_TEXTS)).alias("crowd"), F.lit(level).alias("level"))
              for level in range(len(LEVELS))]
    return met.groupBy("node").agg(F.array(*crowds).alias("crowds")).select(
        "node", F.array_min("crowds")["level"].alias("level"))


def comparison_groups(met: DataFrame, levels: DataFrame) -> DataFrame:
    """Each text once for every group that it is compared in."""
    looked_up = met.join(levels, ["node", "level"]).groupBy("slot", "prefix").agg(
        *[F.first(c).alias(c) for c in ("level", "n", "chars", "first", "last", "mixed")])
    # The same texts often meet in several trees; the first one is enough.
    buckets = looked_up.groupBy("level", "n", "first", "last", "mixed").agg(
        F.min(F.struct("slot", "prefix", "chars")).alias("bucket")).select("n", "bucket.*")
    parts = F.least("n", F.ceil(F.greatest(F.col("n") / PART_TEXTS, F.col("chars") / PART_CHARS)))
    buckets = stage(buckets.select("slot", "prefix", F.greatest(parts, F.lit(1)).alias("parts")),
                    "buckets")
    members = (met.select("node", "slot", "prefix").join(buckets, ["slot", "prefix"])
               .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    return members.select("node", "slot", "prefix", "part", F.least("part", "other").alias("low"),
                          F.greatest("part", "other").alias("high"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links lead to, for linked nodes.

    Each round takes the smallest root of all neighbours and then the root's own
    root, so chains shorten by half a round.
    """
    both = stage(links.select("a", "b").union(links.select("b", "a")), "links")
    roots = stage(both.groupBy(F.col("a").alias("node"))
                  .agg(F.least(F.min("a"), F.min("b")).alias("root")), "roots")
    while True:
        nearest = (both.join(roots, both["b"] == roots["node"]).groupBy("a")
                   .agg(F.min("root").alias("near")))
        lower = stage(roots.join(nearest, roots["node"] == nearest["a"])
                      .select("node", "root", F.least("root", "near").alias("low")), "lower")
        heads = lower.select(F.col("node").alias("head"), F.col("low").alias("top"))
        new = stage(lower.join(heads, lower["low"] == heads["head"])
                    .select("node", F.col("top").alias("root"),
                            (F.col("top") < F.col("root")).alias("changed")), "roots")
        roots = new.drop("changed")
        if new.where("changed").isEmpty():
            return roots


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id``, ``n_links``, ``head`` and ``text_key`` for each row of ``docs``.

    Documents linked by a similarity of ``SIMILARITY`` or more, directly or over
    others, form a class, named by its smallest doc_id. ``n_links`` counts the
    other documents that a verified link (or an equal text) joins to this one.
    ``head`` marks the row that stands for its class: of its smallest doc_id, one text.
    A text without words has no links and is a class of its own. Repeated rows
    are copies. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("node"), text.alias("text"))
    labelled = stage(rows.mapInPandas(_label_texts, "doc_id long, node long, n_chars long,"
                                     " labels array<long>"),
                     "labels")
    texts = stage(labelled.where("labels IS NOT NULL").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id"),
        F.first("n_chars").alias("n_chars"), F.first("labels").alias("labels")), "texts")
    met = meetings(texts)
    levels = stage(prefix_levels(met), "levels")
    groups = stage(comparison_groups(met, levels), "groups")
    involved = stage(groups.select("node").distinct().join(levels, "node").join(
        texts.select("node", "first_id", "copies", "labels"), "node")
        .withColumnRenamed("node", "id"), "involved")
    # Texts to compare grow with the corpus: these joins shuffle at every size.
    stored = stage(rows.join(involved.hint("merge"), (F.col("node") == F.col("id"))
                             & F.col("doc_id").eqNullSafe(F.col("first_id")))
                   .select("node", "copies", "level", "labels", "text").dropDuplicates(["node"]),
                   "compared")
    found = stage(groups.hint("merge").join(stored, "node").repartition(*_GROUP)
                  .sortWithinPartitions(*_GROUP)
                  .select(*_GROUP, "part", "node", "copies", "level", "labels", "text")
                  .mapInPandas(_compare, "node long, head long, links long"), "found")

    linked = found.groupBy("node").agg(F.sum("links").alias("others"))
    links = found.select(F.col("node").alias("a"), F.col("head").alias("b")).where("a <> b").distinct()
    members = (texts.select("node", "copies", "first_id").join(components(links), "node", "left")
               .join(linked, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    members = stage(members, "members")
    rank = F.struct(F.col("first_id").isNull().alias("last"), "first_id", "node")
    names = members.groupBy("root").agg(F.min("first_id").alias("class_id"), F.min(rank).alias("head"))
    classes = stage(members.join(names, "root").select(
        F.col("node").alias("id"), "class_id", "first_id", (F.col("head.node") == F.col("node")).alias("head"),
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links")), "classes")
    return labelled.join(classes, F.col("node") == F.col("id"), "left").select(
        "doc_id", F.when(F.col("id").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
        .alias("class_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.col("head") & F.col("doc_id").eqNullSafe(F.col("first_id")), F.lit(True))
        .alias("head"), F.col("node").alias("text_key"))


def run_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Join all stored documents on similarity."""
    return similar_documents(read_table(spark, root, "documents")).select(
        "doc_id", "class_id", "n_links")
