"""Scoring documents with a gated recurrent language model trained on the corpus.

A small recurrent network reads the text word by word. Its state gives each next
word's probability in two factors, each a softmax: the word's class, and the word
within its class. Words with one ending (the last two letters) form a class: endings
tell languages and kinds of words apart. The most common endings have classes of
their own, the others share one; the text's end is a token with its own class. In
each class the most frequent words are known to the network one by one; the rest are
one symbol to it, shared out by smoothed counts over all training documents. At most
``FREQUENT`` word counts leave the tables; rarer words meet theirs in a join.

Each task trains a copy of the network on its documents (truncated
backpropagation in numpy, the state carried from window to window), and the
copies are averaged. Scoring runs the network over whole documents.
"""

from __future__ import annotations

import heapq
import math
import string
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.staging import most_frequent, stage
from pregao.sources.tables import read_table

FREQUENT = 250_000
CLASSES = 32
OTHER = CLASSES - 2
END = CLASSES - 1
SLOTS = 32
RARE = SLOTS - 1
END_SYMBOL = END * SLOTS
HIDDEN = 16
LANES = 256
STEPS = 32
RATE = 0.01
SUMMING_TASKS = 16
_SHAPES = {"inputs": (CLASSES * SLOTS, 2 * HIDDEN), "state": (HIDDEN, 2 * HIDDEN),
           "outputs": (HIDDEN, CLASSES), "bias": (1, CLASSES),
           "words": (CLASSES, HIDDEN, SLOTS), "word_bias": (CLASSES, SLOTS)}


def start_weights(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Small random weights whose first predictions are the symbols' shares."""
    rng = np.random.default_rng(3)
    weights = {k: rng.normal(0, 0.1, shape).astype(np.float32) for k, shape in _SHAPES.items()}
    mass = counts.sum(1, keepdims=True) + 1e-9
    weights["bias"][0] = np.log(mass / mass.sum())[:, 0]
    weights["word_bias"][:] = np.log(counts / mass + 1e-9)
    return weights


def in_lanes(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Texts one after the other in lanes of nearly equal length.

    Returns symbols by step and lane (-1 where a lane is over), whether a text
    starts there, and each text's lane and first step.
    """
    heap, places = [(0, lane) for lane in range(min(LANES, len(texts)))], [(0, 0)] * len(texts)
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        at, lane = heap[0]
        places[i] = (lane, at)
        heapq.heapreplace(heap, (at + len(texts[i]), lane))
    symbols = np.full((max(heap)[0], len(heap)), -1, np.int64)
    starts = np.zeros(symbols.shape, bool)
    for text, (lane, at) in zip(texts, places):
        symbols[at:at + len(text), lane] = text
        starts[at, lane] = True
    return symbols, starts, places


class Network:
    """One gate: the state moves towards a new value as far as the gate is open."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w = weights

    def window(self, before: np.ndarray, starts: np.ndarray, state: np.ndarray) -> tuple:
        """States of a window, given each step's previous symbol."""
        taken = self.w["inputs"][before]
        olds, gates, news, states = [np.empty((*before.shape, HIDDEN), np.float32) for _ in range(4)]
        for t in range(len(before)):
            olds[t] = state = state * ~starts[t][:, None]
            sums = taken[t] + state @ self.w["state"]
            gates[t] = 0.5 * np.tanh(0.5 * sums[:, :HIDDEN]) + 0.5
            news[t] = np.tanh(sums[:, HIDDEN:])
            states[t] = state = state + gates[t] * (news[t] - state)
        return olds, gates, news, states

    def odds(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of all classes after each state, their exponentials and the sums of those.

        States lie between -1 and 1, so scores stay far from overflow.
        """
        scores = states.reshape(-1, HIDDEN) @ self.w["outputs"] + self.w["bias"]
        odds = np.exp(scores)
        return scores, odds, odds @ np.ones(CLASSES, odds.dtype)

    def word_scores(self, states: np.ndarray, wanted: np.ndarray) -> Iterator[tuple]:
        """For each class, the rows that want a word of it and the scores of its words there."""
        classes = (wanted // SLOTS).astype(np.int16)
        order = np.argsort(classes, kind="stable")
        order = order[np.searchsorted(classes[order], 0):]
        edges = np.searchsorted(classes[order], np.arange(CLASSES + 1))
        for k in range(CLASSES):
            rows = order[edges[k]:edges[k + 1]]
            if len(rows):
                yield k, rows, states[rows] @ self.w["words"][k] + self.w["word_bias"][k]

    def windows(self, symbols: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
        before = np.vstack([np.full((1, symbols.shape[1]), END_SYMBOL), np.maximum(symbols[:-1], 0)])
        state = np.zeros((symbols.shape[1], HIDDEN), np.float32)
        for at in range(0, len(symbols), STEPS):
            cut = slice(at, at + STEPS)
            olds, gates, news, states = self.window(before[cut], starts[cut], state)
            yield cut, before[cut], olds, gates, news, states
            state = states[-1]

    def logs(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Natural log-probability of the symbol at each step and lane."""
        out = np.zeros(symbols.shape)
        for cut, _, _, _, _, states in self.windows(symbols, starts):
            wanted = symbols[cut].ravel()
            scores, _, total = self.odds(states)
            found = scores[np.arange(len(wanted)), np.maximum(wanted, 0) // SLOTS] - np.log(total)
            for _, rows, scores in self.word_scores(states.reshape(-1, HIDDEN), wanted):
                found[rows] += (scores[np.arange(len(rows)), wanted[rows] % SLOTS]
                                - np.log(np.exp(scores).sum(1)))
            out[cut] = found.reshape(out[cut].shape)
        return out

    def gradients(self, wanted: np.ndarray, starts: np.ndarray, before: np.ndarray,
                  olds: np.ndarray, gates: np.ndarray, news: np.ndarray,
                  states: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through one window."""
        flat_wanted, flat_states = wanted.ravel(), states.reshape(-1, HIDDEN)
        used = flat_wanted >= 0
        share = np.float32(1 / max(used.sum(), 1))
        _, error, total = self.odds(states)
        error /= total[:, None]
        error[np.arange(len(used)), np.maximum(flat_wanted, 0) // SLOTS] -= 1
        error *= (used * share).astype(error.dtype)[:, None]
        direct = error @ self.w["outputs"].T
        words = {k: np.zeros_like(self.w[k]) for k in ("words", "word_bias")}
        for k, rows, scores in self.word_scores(flat_states, flat_wanted):
            odds = np.exp(scores)
            odds /= odds.sum(1, keepdims=True)
            odds[np.arange(len(rows)), flat_wanted[rows] % SLOTS] -= 1
            odds *= share
            direct[rows] += odds @ self.w["words"][k].T
            words["words"][k], words["word_bias"][k] = flat_states[rows].T @ odds, odds.sum(0)
        direct = direct.reshape(states.shape)
        sums, later = np.empty((*wanted.shape, 2 * HIDDEN), np.float32), np.zeros_like(direct[0])
        for t in range(len(wanted) - 1, -1, -1):
            change = direct[t] + later
            gate, new = gates[t], news[t]
            sums[t, :, :HIDDEN] = change * (new - olds[t]) * gate * (1 - gate)
            sums[t, :, HIDDEN:] = change * gate * (1 - new * new)
            later = (change * (1 - gate) + sums[t] @ self.w["state"].T) * ~starts[t][:, None]
        flat = sums.reshape(-1, 2 * HIDDEN)
        order = np.argsort(before.astype(np.int16), axis=None, kind="stable")
        read, first = np.unique(before.ravel()[order], return_index=True)
        inputs = np.zeros_like(self.w["inputs"])
        inputs[read] = np.add.reduceat(flat[order], first)
        return {"inputs": inputs, "state": olds.reshape(-1, HIDDEN).T @ flat,
                "outputs": flat_states.T @ error, "bias": error.sum(0, keepdims=True), **words}

    def train(self, symbols: np.ndarray, starts: np.ndarray, moments: dict) -> None:
        """One pass with Adam steps; ``moments`` carries over to the next call."""
        for cut, before, *kept in self.windows(symbols, starts):
            found = self.gradients(symbols[cut], starts[cut], before, *kept)
            moments["n"] = n = moments.get("n", 0) + 1
            for k, g in found.items():
                mean, square = moments.get(k, (0, 0))
                moments[k] = mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
                self.w[k] -= (RATE * mean / (1 - 0.9**n)
                              / (np.sqrt(square / (1 - 0.99**n)) + 1e-8)).astype(np.float32)


class Vocabulary:
    """Symbols and counts of the frequent words, and the tokens behind every symbol.

    A symbol is a class and one of its ``SLOTS`` places: the most frequent words of a
    class have a place each, all others share the last one.
    """

    def __init__(self, words: list[tuple[str, int]], endings: list[tuple[str, int, int]],
                 others: tuple[int, int], ends: int):
        self.endings = {ending: k for k, (ending, _, _) in enumerate(endings)}
        mass, kinds = np.zeros((2, CLASSES))
        for k, row in enumerate([*endings, ("", *others)]):
            at = OTHER if k == len(endings) else k
            mass[at], kinds[at] = row[1:]
        self.counts = np.zeros((CLASSES, SLOTS))
        own: dict[str, int] = {}
        taken = [0] * CLASSES
        for word, n in sorted(words, key=lambda w: (-w[1], w[0])):
            k = self.class_of(word)
            if taken[k] < RARE:
                own[word] = k * SLOTS + taken[k]
                self.counts[k, taken[k]] = n
                taken[k] += 1
        rest, rest_kinds = mass - self.counts.sum(1), kinds - taken
        self.counts[:, RARE] = rest + 1
        self.counts[END] = 0
        self.counts[END, 0] = ends + 1
        self.places = {w.encode(): i for i, (w, _) in enumerate(words)}
        self.symbols = np.array([*(own.get(w, self.class_of(w) * SLOTS + RARE) for w, _ in words),
                                 END_SYMBOL])
        self.logs = np.log10(np.array([*(c for _, c in words), ends], float) + 1)
        # A rare word's share of its symbol: (count + 1) / (tokens + kinds + 1).
        self.rest_logs = np.log10(rest + rest_kinds + 1)
        self.shares = np.where(self.symbols % SLOTS == RARE,
                               self.logs - self.rest_logs[self.symbols // SLOTS], 0)

    def class_of(self, word: str) -> int:
        return self.endings.get(word.rstrip(".,")[-2:], OTHER)

    def read(self, text: str) -> tuple[np.ndarray, float, float, list[str]]:
        """A text's symbols, sums of log10(count + 1) and of shares, and the words left to look up.

        Those words add log10(count + 1) to both sums.
        """
        words = text.encode("utf-8", "replace").lower().split()
        at = np.array([*map(self.places.get, words, repeat(-1)), len(self.places)])
        symbols, rare, known = self.symbols[at], np.flatnonzero(at < 0), at[at >= 0]
        unknown = [words[i].decode() for i in rare]
        classes = np.array([self.class_of(w) for w in unknown], np.int64)
        symbols[rare] = classes * SLOTS + RARE
        shares = self.shares[known].sum() - self.rest_logs[classes].sum()
        return symbols, float(self.logs[known].sum()), float(shares), unknown


def tokens_of(text: Column) -> Column:
    """Lower-cased words of a text, then the empty string as its end."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_append(F.array_remove(F.split(folded, r"[\x20\x09-\x0D]+", -1), ""), F.lit(""))


def count_words(docs: DataFrame) -> DataFrame:
    return docs.select(F.explode(tokens_of(F.col("text"))).alias("word")).groupBy("word").agg(
        F.count("*").alias("n"))


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """The bounded part of the counts: frequent words and the most common endings."""
    words = counts.where(F.col("word") != "")
    ending = F.right(F.regexp_replace("word", "[.,]+$", ""), F.lit(2))
    endings = words.groupBy(ending.alias("ending")).agg(
        F.sum("n").alias("n"), F.count("*").alias("words"))
    top = [tuple(r) for r in endings.orderBy(F.desc("n"), "ending").limit(OTHER).collect()]
    rest = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = counts.where(F.col("word") == "").first()
    frequent = most_frequent(words, FREQUENT).select("word", "n").collect()
    return Vocabulary([tuple(r) for r in frequent], top,
                      tuple(rest[i] - sum(e[i + 1] for e in top) for i in (0, 1)),
                      ends["n"] if ends else 0)


def train(docs: DataFrame, vocabulary) -> dict[str, np.ndarray]:
    """Weights averaged over the tasks' copies, by the tokens each has seen."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = vocabulary.value
        network, moments, seen = Network(start_weights(words.counts)), {}, 0
        for batch in batches:
            if len(batch):
                symbols, starts, _ = in_lanes([words.read(t)[0] for t in batch["text"]])
                network.train(symbols, starts, moments)
                seen += int((symbols >= 0).sum())
        if seen:
            flat = np.concatenate([network.w[k].ravel() for k in _SHAPES])
            yield pd.DataFrame({"tokens": [seen], "weights": [flat]})

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, total = 0, 0.0
        for batch in batches:
            for tokens, flat in zip(batch["tokens"], batch["weights"]):
                seen, total = seen + tokens, total + tokens * flat.astype(float)
        if seen:
            yield pd.DataFrame({"tokens": [seen], "weights": [(total / seen).astype(np.float32)]})

    # One copy from each task; a fixed number of tasks averages them for the driver.
    copy = "tokens long, weights array<float>"
    rows = docs.mapInPandas(run, copy).repartition(SUMMING_TASKS).mapInPandas(add_up, copy).collect()
    weights = start_weights(vocabulary.value.counts)
    if rows:
        flat = np.average([r["weights"] for r in rows], axis=0,
                          weights=[r["tokens"] for r in rows]).astype(np.float32)
        ends = np.cumsum([math.prod(s) for s in _SHAPES.values()])
        weights = {k: part.reshape(_SHAPES[k])
                   for k, part in zip(_SHAPES, np.split(flat, ends[:-1]))}
    return weights


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of each row of ``docs``, learning from the rows that are not ``held_out``.

    Both scores are log10 probabilities of the whole text with its end: ``base_score``
    by smoothed word counts, ``score`` by the network. A null text counts as empty.
    Repeated rows are scored each. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    learning = docs.where(~held_out).select(text)
    counts = stage(count_words(learning), "word-counts")
    all_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    total, distinct = all_words["n"], all_words["v"]
    context = docs.sparkSession.sparkContext
    vocabulary = context.broadcast(read_vocabulary(counts))
    weights = context.broadcast(train(learning, vocabulary))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, network = vocabulary.value, Network(weights.value)
        for batch in batches:
            if not len(batch):
                continue
            read = [words.read(t) for t in batch["text"]]
            symbols, starts, places = in_lanes([r[0] for r in read])
            sums = np.vstack([np.zeros((1, symbols.shape[1])),
                              np.cumsum(network.logs(symbols, starts), 0)]) / math.log(10)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "held_out": batch["held_out"],
                "n_tokens": [len(r[0]) for r in read], "known_logs": [r[1] for r in read],
                "model_logs": [sums[at + len(r[0]), lane] - sums[at, lane] + r[2]
                               for r, (lane, at) in zip(read, places)],
                "rare": [r[3] for r in read]})

    read = docs.select("doc_id", held_out.alias("held_out"), text).mapInPandas(
        run, "doc_id long, held_out boolean, n_tokens long, known_logs double, model_logs double,"
             " rare array<string>")
    scored = stage(read.withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = (scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word")
            .agg(F.count("*").alias("times")).join(counts, "word", "left").groupBy("row").agg(
                F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_logs"),
                F.sum(F.when(F.col("n").isNull(), F.col("times")).otherwise(0)).alias("unknown")))
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    no_end = F.lit(0 if total else 1)
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_tokens") - F.coalesce("unknown", F.lit(0)) - no_end).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("known_logs") + rare_logs - F.col("n_tokens") * math.log10(total + distinct + 1))
        .alias("base_score"), (F.col("model_logs") + rare_logs).alias("score"))


def run_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all stored documents; about a seventh of them, by id, is held out."""
    key = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return score_documents(read_table(spark, root, "documents"), key % 7 == 2)
