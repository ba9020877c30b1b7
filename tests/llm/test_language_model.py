"""The base score against plain counts, the gradients numerically, held-out accuracy."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pregao.llm import language_model as lm
from pregao.sources.tables import read_table


def words(text):
    return (text or "").encode().lower().split() + [None]


def test_base_scores_match_plain_counts(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT", 50)
    held_out = F.coalesce(F.col("doc_id"), F.lit(0)) % 3 == 1
    rows = odd_docs.withColumn("held_out", held_out).collect()
    counts = Counter(w for r in rows if not r["held_out"] for w in words(r["text"]))
    total = sum(counts.values())
    expected = sorted((r["doc_id"] or -1, r["held_out"], len(words(r["text"])),
                       sum(counts[w] > 0 for w in words(r["text"])), total,
                       round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1))
                                 for w in words(r["text"])), 5)) for r in rows)
    got = lm.score_documents(odd_docs, held_out).collect()
    assert sorted((r["doc_id"] or -1, *r[1:5], round(r["base_score"], 5)) for r in got) == expected
    assert all(r["score"] < 0 for r in got)


def test_every_seventh_document_is_held_out(spark, sf_tiny):
    rows = read_table(spark, sf_tiny, "documents").collect()
    held = {r["doc_id"]: zlib.crc32(str(r["doc_id"]).encode()) % 7 == 2 for r in rows}
    total = sum(len(words(r["text"])) for r in rows if not held[r["doc_id"]])
    got = lm.run_model_scores(spark, sf_tiny).collect()
    assert {r["doc_id"]: r["held_out"] for r in got} == held
    assert {r["train_tokens"] for r in got} == {total}


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    texts = [np.append(rng.integers(0, 4 * lm.SLOTS, n), lm.END_SYMBOL) for n in (3, 9, 4, 6)]
    classes, starts, _ = lm.in_lanes(texts)
    network = lm.Network({k: rng.normal(0, 0.5, s) for k, s in lm._SHAPES.items()})
    ((_, before, *kept),) = network.windows(classes, starts)
    found = network.gradients(classes, starts, before, *kept)

    def loss():
        return -network.logs(classes, starts)[classes >= 0].mean()
    for name, weights in network.w.items():
        for at in [np.unravel_index(np.abs(found[name]).argmax(), weights.shape), (0,) * weights.ndim]:
            kept_value, sides = weights[at], []
            for step in (0.02, -0.02):
                weights[at] = kept_value + step
                sides.append(loss())
            weights[at] = kept_value
            assert found[name][at] == pytest.approx((sides[0] - sides[1]) / 0.04, abs=2e-3)


def test_the_network_beats_the_counts_on_held_out_texts(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    got = lm.score_documents(docs, F.col("doc_id") % 7 == 2).where("held_out").agg(
        F.sum("score"), F.sum("base_score")).first()
    assert got[0] > got[1]


def test_exchanged_words_of_one_class_change_the_score(spark):
    """Words with one ending, always in one order: another order has the same counts and classes."""
    order = ["rolen", "biren", "vosen", "taken"]
    rows = [(i, " ".join(order * 12)) for i in range(9000)]
    rows += [(10_000, " ".join(order * 12)), (20_000, " ".join([order[k] for k in (1, 0, 3, 2)] * 12))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r["doc_id"]: r for r in lm.score_documents(docs, F.col("doc_id") >= 10_000).collect()}
    assert got[10_000]["base_score"] == pytest.approx(got[20_000]["base_score"])
    assert got[10_000]["score"] > got[20_000]["score"] + 1


def test_probabilities_of_all_next_words_add_up_to_one():
    words = [(f"w{i}{e}", 50 - i) for i in range(45) for e in ("en", "er")]
    size = sum(n for w, n in words if w.endswith("en"))
    vocabulary = lm.Vocabulary(words, [("en", size, 45), ("er", size, 45)], (0, 0), 9)
    network = lm.Network(lm.start_weights(vocabulary.counts))

    def chance(text):
        """Of the first word, given nothing."""
        symbols, _, _, _ = vocabulary.read(text)
        grid, starts, _ = lm.in_lanes([symbols])
        place = vocabulary.places.get(text.encode(), -1)
        share = vocabulary.shares[place] if text else 0
        return math.exp(network.logs(grid, starts)[0, 0]) * 10**share
    total = sum(chance(w) for w, _ in words) + chance("")
    # What is left belongs to unseen words: one part of each class's rare share.
    assert 0.98 < total < 1


def test_empty_table(no_docs):
    assert lm.score_documents(no_docs, F.lit(False)).count() == 0
