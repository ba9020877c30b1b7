"""Aligning the tokens of two tokenizers over the same text.

Both tokenizers cut a text's bytes into tokens. Where a token of each ends at the same
byte, the text is cut into groups; the tokens of a group cover the same bytes and are
linked, each with each. Common ends are found by a galloping intersection: the shorter
list of ends drives a search into the longer one, in doubling steps and then by halves.
Their places in both lists cut the groups, and the differences of those places say how
many tokens of each side meet in one.

Links are counted over the corpus: how many documents hold a pair of token ids linked.
The most frequent pairs, at most ``FREQUENT``, are looked up in the tasks; rarer ones
meet their counts in a join, so no pair's count leaves its task unbounded.
"""

from __future__ import annotations

import json
import math
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.staging import most_frequent, stage
from pregao.sources.tables import read_table

FREQUENT = 1_000_000
SMALL_GROUP = 4096
CACHED_WORDS = 400_000
_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string,"
            " a array<int>, b array<int>, times array<int>")
# The split pattern that the byte-level vocabulary was made with.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space is Unicode's, which has no separators from U+001C to U+001F.
_WIDE_GAP = re.compile(r" (?<=[^\S\x1c-\x1f] )")
_WORD_END = re.compile(r"(?<=[\S\x1c-\x1f])(?= )")


class ByteTokens:
    """A byte-level vocabulary whose ids rank its merges; a space goes before the text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        special = {t["content"] for t in vocabulary["added_tokens"]}
        # Printable bytes stand for themselves, the others for code points from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte_of.get, token)): i for token, i in vocabulary["model"]["vocab"].items()
                 if token not in special}
        self.bytes = dict(zip(ranks.values(), ranks))
        self._encoding = tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=ranks,
                                           special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(f" {text}") for text in texts]


class PieceTokens:
    """A vocabulary of pieces with byte fallback, which itself puts a space before the text."""

    def __init__(self, path: str):
        self._processor = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = {}
        for i in range(self._processor.get_piece_size()):
            piece = self._processor.id_to_piece(i)
            self.bytes[i] = (bytes([int(piece[3:-1], 16)]) if self._processor.is_byte(i)
                             else piece.replace("▁", " ").encode())

        self._space = self._processor.piece_to_id("▁")
        if any("▁" in self._processor.id_to_piece(i).lstrip("▁") for i in self.bytes):
            raise ValueError(f"{path} has pieces that reach over a space; words can't be encoded alone")

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [ids or [self._space] for ids in self._processor.encode(texts, num_threads=1)]


def common_values(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Places in two strictly ascending lists of the values that both hold."""
    if len(a) > len(b):
        return common_values(b, a)[::-1]
    end, low, places, others = len(b), 0, [], []
    b = [*b, math.inf]
    for place, value in enumerate(a):
        if b[low] < value:
            high, jump = low + 1, 2
            while b[high] < value:
                low, high, jump = high, min(high + jump, end), 2 * jump
            low = bisect_left(b, value, low + 1, high)
        if b[low] == value:
            places.append(place)
            others.append(low)
            low += 1
    return places, others


def group_text(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray,
               names: list[str], b_first: int) -> str:
    """Groups as text, ``a1,a2|b1;a3|b2,b3``.

    ``names`` holds each id followed by a comma, then by the end of its side; those of
    ``b`` begin at ``b_first``.
    """
    n_a, n_b = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
    order = np.empty(len(a) + len(b), np.int64)
    a_codes, b_codes = 2 * a, 2 * b + b_first
    a_codes[a_cuts - 1] += 1
    b_codes[b_cuts - 1] += 1
    order[np.arange(len(a)) + np.repeat(b_cuts - n_b, n_a)] = a_codes
    order[np.arange(len(b)) + np.repeat(a_cuts, n_b)] = b_codes
    return "".join(map(names.__getitem__, order.tolist()))[:-1]


def link_counts(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray,
                small: int = SMALL_GROUP) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked pairs (``a << 32 | b``) and how often each is linked.

    ``a_cuts`` and ``b_cuts`` are the ends of the groups. A group of over ``small``
    links counts its distinct ids first, so repeated tokens don't multiply.
    """
    n_a, n_b = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
    few = n_a * n_b <= small
    # Each token of a small group, repeated for all tokens that it meets.
    rows = np.repeat(few, n_a)
    meets = np.repeat(n_b, n_a)[rows]
    first = np.repeat(b_cuts - n_b, n_a)[rows]
    at = np.arange(meets.sum()) - np.repeat(np.cumsum(meets) - meets, meets)
    pairs = [np.repeat(a[rows], meets) << 32 | b[np.repeat(first, meets) + at]]
    times = [np.ones(len(pairs[0]), np.int64)]
    for g in np.flatnonzero(~few):
        ids, counts = np.unique(a[a_cuts[g] - n_a[g]:a_cuts[g]], return_counts=True)
        others, met = np.unique(b[b_cuts[g] - n_b[g]:b_cuts[g]], return_counts=True)
        pairs.append((ids[:, None] << 32 | others).ravel())
        times.append((counts[:, None] * met).ravel())
    keys, place = np.unique(np.concatenate(pairs), return_inverse=True)
    return keys, np.bincount(place, np.concatenate(times), len(keys)).astype(np.int64)


class WordTokens:
    """Tokens of whole texts on both sides, with each distinct word encoded once.

    A word goes on to the next space after something else than white space. No token
    of either side reaches over such a place.
    """

    def __init__(self, a_path: str, b_path: str):
        self._sides = ByteTokens(a_path), PieceTokens(b_path)
        self.names: list[str] = []
        for side, end in zip(self._sides, "|;"):
            self.b_first = len(self.names)
            self.names += [f"{i}{mark}" for i in range(max(side.bytes) + 1) for mark in (",", end)]
        self._sizes = [np.array([len(side.bytes.get(i, b"")) for i in range(max(side.bytes) + 1)])
                       for side in self._sides]
        self._forget()

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._chars = 0
        self._whole = np.zeros(0, bool)
        self._ids = [np.zeros(0, np.int64)] * 2
        self._ends = [np.zeros(1, np.int64)] * 2

    def _learn(self, words: list[str]) -> None:
        data, whole = [f" {w}".encode("utf-8", "replace") for w in words], np.ones(len(words), bool)
        for k, side in enumerate(self._sides):
            found = side.encode(words)
            whole &= [b"".join(map(side.bytes.__getitem__, x)) == d for x, d in zip(found, data)]
            self._ids[k] = np.append(self._ids[k], np.fromiter(chain.from_iterable(found), np.int64))
            ends = self._ends[k][-1] + np.cumsum([len(x) for x in found])
            self._ends[k] = np.concatenate([self._ends[k], ends])
        self._whole = np.concatenate([self._whole, whole])
        self._places.update(zip(words, range(len(self._places), len(self._places) + len(words))))
        self._chars += sum(map(len, words))

    def encode(self, texts: list[str]) -> Iterator[list[tuple[np.ndarray, np.ndarray]] | None]:
        """Ids and their ends in bytes, per side; none if a side doesn't give the text back."""
        split = [[w[1:] for w in _WORD_END.split(f" {t}")] if _WIDE_GAP.search(f" {t}") else t.split(" ")
                 for t in texts]
        if len(self._places) > CACHED_WORDS or self._chars > 20 * CACHED_WORDS:
            self._forget()
        if new := list(set().union(*split).difference(self._places)):
            self._learn(new)
        for text, words in zip(texts, split):
            at = np.fromiter(map(self._places.__getitem__, words), np.int64, len(words))
            if not text or not self._whole[at].all():
                yield None
                continue
            sides = []
            for ids, ends, sizes in zip(self._ids, self._ends, self._sizes):
                first, count = ends[at], ends[at + 1] - ends[at]
                jumps = np.repeat(first - (np.cumsum(count) - count), count)
                found = ids[jumps + np.arange(len(jumps))]
                sides.append((found, np.cumsum(sizes[found])))
            yield sides


@lru_cache(maxsize=1)
def _word_tokens(a_path: str, b_path: str) -> WordTokens:
    """One encoder for all tasks of a worker, so words learnt once stay known."""
    return WordTokens(a_path, b_path)


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Aligned tokens of each row's whole text.

    ``groups`` lists the ids of both sides, as in ``a1,a2|b1;a3|b2,b3``; ``a``, ``b`` and
    ``times`` hold the distinct linked pairs and how often each is linked. Null and empty
    texts have no tokens, nor has a text that a tokenizer does not give back byte by byte.
    Repeated rows are aligned each. Other columns are ignored.
    """
    names = [c.split()[0] for c in _ALIGNED.split(", ")]

    def align(sides: list | None, tokens: WordTokens) -> tuple:
        if sides is None:
            return 0, 0, 0, 0, "", [], [], []
        (a, a_ends), (b, b_ends) = sides
        cuts = [np.array(x) + 1 for x in common_values(a_ends.tolist(), b_ends.tolist())]
        pairs, times = link_counts(a, b, *cuts)
        return (len(a), len(b), len(cuts[0]), int(times.sum()),
                group_text(a, b, *cuts, tokens.names, tokens.b_first),
                pairs >> 32, pairs & 0xFFFFFFFF, times)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = _word_tokens(a_path, b_path)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                rows = [align(sides, tokens) for sides in tokens.encode(list(part["text"]))]
                out = pd.DataFrame(rows, columns=names[1:])
                out.insert(0, "doc_id", part["doc_id"].astype("Int64").array)
                yield out

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(run, _ALIGNED)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair``, ``n`` (documents that hold it linked) and ``best``: no pair of its ``a`` has more."""
    pairs = aligned.select(F.explode(F.arrays_zip("a", "b")).alias("p"))
    counts = stage(pairs.groupBy("p.a", "p.b").agg(F.count("*").alias("n")), "pair-counts")
    # Each token of the vocabulary has one row here.
    most = counts.groupBy(F.col("a").alias("of")).agg(F.max("n").alias("most"))
    pair = F.shiftleft(F.col("a").cast("long"), 32).bitwiseOR(F.col("b").cast("long"))
    return stage(counts.join(most, F.col("a") == F.col("of")).select(
        pair.alias("pair"), "n", (F.col("n") == F.col("most")).alias("best")), "pairs")


def score_links(aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to (stored) rows of ``align_tokens``.

    ``count_sum`` adds up the counts of all links; ``n_best`` counts the links whose
    pair is the most frequent one of its first token, ties included.
    """
    counts = count_pairs(aligned)
    top = most_frequent(counts, frequent).toArrow().sort_by("pair")
    known = aligned.sparkSession.sparkContext.broadcast(
        tuple(top[c].to_numpy() for c in ("pair", "n", "best")))
    kept = [c for c in aligned.columns if c not in ("a", "b", "times")]
    kinds = {f.name: f.dataType.simpleString() for f in aligned.schema.fields}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = known.value
        for batch in batches:
            a, b, times = (batch.column(c).flatten().to_numpy().astype(np.int64)
                           for c in ("a", "b", "times"))
            sizes = batch.column("a").value_lengths().to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            keys = a << 32 | b
            at = np.minimum(np.searchsorted(pairs, keys), max(len(pairs) - 1, 0))
            found = pairs[at] == keys if len(pairs) else np.zeros(len(keys), bool)
            sums = [np.zeros(len(sizes), np.int64) for _ in range(2)]
            for out, values in zip(sums, (counts, best)):
                np.add.at(out, row[found], times[found] * values[at[found]])
            rare = ~found
            offsets = pa.array(np.r_[0, np.cumsum(np.bincount(row[rare], minlength=len(sizes)))],
                               pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x[rare])) for x in (keys, times)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *map(pa.array, sums), *lists],
                [*kept, "known_sum", "known_best", "rare", "rare_times"])

    scored = stage(aligned.mapInArrow(run, ", ".join(
        [*(f"{c} {kinds[c]}" for c in kept), "known_sum long", "known_best long",
         "rare array<long>", "rare_times array<long>"]))
        .withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "rare_times")).alias("r"))
    rest = (rare.join(counts, F.col("r.rare") == F.col("pair")).groupBy(F.col("row").alias("of")).agg(
        F.sum(F.col("r.rare_times") * F.col("n")).alias("sum"),
        F.sum(F.when(F.col("best"), F.col("r.rare_times"))).alias("best")))
    zero = F.lit(0)
    return scored.join(rest, F.col("row") == F.col("of"), "left").select(
        *kept, (F.col("known_best") + F.coalesce("best", zero)).alias("n_best"),
        (F.col("known_sum") + F.coalesce("sum", zero)).alias("count_sum"))


def run_token_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align all stored documents; the tokenizers' folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json",
                           f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return score_links(stage(aligned.withColumn("groups", digest)
                             .withColumnRenamed("groups", "groups_sha256"), "aligned"))
