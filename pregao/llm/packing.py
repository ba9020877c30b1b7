"""Packing tokenized documents into context windows of several sizes.

A document longer than the longest window gives full windows; what is left of
it, and every shorter document, is routed to the tier of the smallest context
size that holds it. Each tier is packed into windows of its own size, long tiers
first. A window starts with a document of its tier, and the gap that stays is
filled from that tier and the shorter ones: by the longest document that fits, at
last by the start of the shortest one, whose rest goes back to its tier. So every
window is full. The few tokens left at the end of a task become sequences of the
power-of-two sizes below.

Packing is local to a task: no shuffle, and nothing grows with the corpus.
``deal_steps`` then deals the sequences of all tasks to step groups of one length and
``STEP_TOKENS`` tokens, so that all training steps cost the same.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregao.llm.staging import stage
from pregao.sources.tables import read_table

WINDOW = 2048
TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 8 * WINDOW
END_ID = 1
TASK_BITS = 36
CACHED_WORDS = 1_000_000
_MARK = "\x01"
_PIECES = ("doc_id long, start long, length long, tokens binary, doc_tokens long,"
           " sequence_id long, offset long, window long, nth long")


class WordEncoder:
    """Token ids of texts, with each distinct word encoded once.

    Holds for tokenizers that normalise by NFC and lower case only, split at white
    space and drop it. New words go to the tokenizer in long strings, a marker
    between them; lower-case ASCII words skip the normaliser, which keeps them.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers
        self._tokenizer = Tokenizer.from_file(path)
        self._without_normalizer = Tokenizer.from_file(path)
        self._without_normalizer.normalizer = normalizers.Sequence([])
        with open(path, encoding="utf-8") as file:
            self._special = [t["content"] for t in json.load(file)["added_tokens"]]
        self._mark = self._ids(_MARK)[0]
        self._forget()

    def _ids(self, text: str) -> list[int]:
        tokenizer = self._without_normalizer if text.isascii() and text.islower() else self._tokenizer
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _forget(self) -> None:
        self._places: dict[bytes, int] = {}
        self._ends = np.zeros(1, np.int64)
        self._tokens = np.zeros(0, np.uint32)

    def _learn(self, words: list[bytes]) -> None:
        joined = b" ".join(words)
        odd = {w for mark in (_MARK, *self._special) if mark.encode() in joined
               for w in words if mark.encode() in w}
        # ASCII words first, so that most strings are ASCII alone.
        plain = sorted((w for w in words if w not in odd), key=bytes.isascii, reverse=True)
        tokens, sizes = [self._tokens], []
        for at in range(0, len(plain), 100):
            text = b" \x01 ".join(plain[at:at + 100]) + b" \x01"
            ids = np.array(self._ids(text.decode("utf-8", "replace")), np.uint32)
            marks = ids == self._mark
            tokens.append(ids[~marks])
            sizes.append(np.diff(np.flatnonzero(marks), prepend=-1) - 1)
        for word in odd:
            ids = np.array(self._ids(word.decode("utf-8", "replace")), np.uint32)
            tokens.append(ids)
            sizes.append(np.array([len(ids)]))
        places = range(len(self._places), len(self._places) + len(words))
        self._places.update(zip([*plain, *odd], places))
        self._tokens = np.concatenate(tokens)
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(np.concatenate(sizes))])

    def _lowered(self, text: bytes) -> bytes:
        """ASCII lower case, unless a special token could appear by it."""
        lower = text.lower()
        return text if any(s.encode().lower() in lower for s in self._special) else lower

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, without special tokens added."""
        split = [self._lowered(t.encode("utf-8", "replace")).split() for t in texts]
        if len(self._places) > CACHED_WORDS:
            self._forget()
        new = set().union(*split).difference(self._places)
        if new:
            self._learn(list(new))
        out = []
        for words in split:
            at = np.fromiter(map(self._places.__getitem__, words), np.int64, len(words))
            first, sizes = self._ends[at], self._ends[at + 1] - self._ends[at]
            jumps = np.repeat(first - np.r_[0, np.cumsum(sizes)[:-1]][:len(at)], sizes)
            out.append(self._tokens[jumps + np.arange(len(jumps))])
        return out


class Packer:
    """Fills windows from tiers of waiting pieces (length, order, start, document)."""

    def __init__(self) -> None:
        self._tiers: dict[int, list[tuple]] = {size: [] for size in TIERS}
        self._held = dict.fromkeys(TIERS, 0)
        self._order = self._sequence = 0
        self._filled: Counter[int] = Counter()

    def _route(self, piece: tuple) -> None:
        size = next(size for size in TIERS if piece[0] <= size)
        insort(self._tiers[size], piece)
        self._held[size] += piece[0]

    def _waiting(self, window: int = WINDOW) -> int:
        """Tokens in the tiers up to that of ``window``."""
        return sum(self._held[size] for size in TIERS if size <= window)

    def _take(self, gap: int) -> tuple:
        """The longest piece that fits, else the start of the shortest one."""
        for size in reversed(TIERS):
            tier = self._tiers[size]
            if tier and tier[0][0] <= gap:
                piece = tier.pop(bisect_right(tier, (gap, float("inf"))) - 1)
                self._held[size] -= piece[0]
                return piece
        size = next(size for size in TIERS if self._tiers[size])
        length, order, start, doc = self._tiers[size].pop(0)
        self._held[size] -= length
        self._route((length - gap, order, start + gap, doc))
        return gap, order, start, doc

    def _fill(self, window: int) -> Iterator[tuple]:
        offset = 0
        while offset < window:
            length, _, start, doc = self._take(window - offset)
            yield self._placed(doc, start, length, offset, window)
            offset += length
        self._close(window)

    def _close(self, window: int) -> None:
        self._sequence += 1
        self._filled[window] += 1

    def _placed(self, doc: tuple, start: int, length: int, offset: int, window: int) -> tuple:
        doc_id, ids = doc
        return (doc_id, start, length, ids[start:start + length].tobytes(), len(ids),
                self._sequence, offset, window, self._filled[window])

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        whole = len(ids) // WINDOW * WINDOW
        for start in range(0, whole, WINDOW):
            yield self._placed((doc_id, ids), start, WINDOW, 0, WINDOW)
            self._close(WINDOW)
        if len(ids) > whole:
            self._order += 1
            self._route((len(ids) - whole, self._order, whole, (doc_id, ids)))

    def full(self) -> Iterator[tuple]:
        for window in reversed(TIERS):
            while self._tiers[window] and self._waiting(window) >= window:
                yield from self._fill(window)

    def rest(self) -> Iterator[tuple]:
        while waiting := self._waiting():
            yield from self._fill(1 << (waiting.bit_length() - 1))


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker, so words learnt once stay known."""
    return WordEncoder(path)


def pack(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pieces of all documents with their token ids (little-endian unsigned 32 bit).

    Each text is tokenized whole and closed with ``END_ID``; null and empty texts
    are that id alone. Repeated rows are packed each. Other columns are ignored.
    ``sequence_id`` is unique over all tasks. ``window`` is the sequence's length, and
    ``nth`` its place among those of that length in its task.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer_path)
        first = TaskContext.get().partitionId() << TASK_BITS
        names = [c.split()[0] for c in _PIECES.split(", ")]

        def table(pieces: list[tuple]) -> pd.DataFrame:
            out = pd.DataFrame(pieces, columns=names).astype({"doc_id": "Int64"})
            out["sequence_id"] += first
            return out

        packer = Packer()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part, pieces = batch.iloc[at:at + 1000], []
                for doc_id, ids in zip(part["doc_id"], encoder.encode(list(part["text"]))):
                    ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                    pieces += packer.add(None if pd.isna(doc_id) else int(doc_id), ids)
                yield table([*pieces, *packer.full()])
        yield table(list(packer.rest()))

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        run, _PIECES)


def deal_steps(pieces: DataFrame) -> DataFrame:
    """Add ``step_group`` to stored pieces: sequences of one length, ``STEP_TOKENS`` in all.

    The sequences of a length are numbered on from task to task, so only the last
    group of each length can be smaller. What is summed up has a row per task and length.
    """
    task = F.shiftright("sequence_id", TASK_BITS)
    earlier = Window.partitionBy("window").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    filled = (pieces.where("offset = 0").groupBy(task.alias("task"), "window").count()
              .withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count"))
    step = F.floor((F.col("before") + F.col("nth")) * F.col("window") / STEP_TOKENS)
    return (pieces.withColumn("task", task).join(filled, ["task", "window"])
            .withColumn("step_group", step * (WINDOW + 1) + F.col("window"))
            .select(*pieces.columns, "step_group"))


def run_packing(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all stored documents; the tokenizer's folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack(read_table(spark, root, "documents"), f"{folder}/word_bpe_49k.json").select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "window", "nth")
    return deal_steps(stage(packed, "packed")).drop("nth")
