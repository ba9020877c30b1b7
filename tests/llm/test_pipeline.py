"""The corpus pipeline over small odd tables, stage by stage."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from pregao.session import scratch_path


def test_each_stage_applies_its_decisions(spark, odd_docs, no_docs):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    root = scratch_path(spark, "tables")
    passage = " ".join(f"exam{i}" for i in range(30))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(
        f"{root}/benchmark.parquet")
    filler = " ".join(f"plain{i}" for i in range(60))
    # The credentials are made up for the test.
    secret = f"é {filler} password = hunter2222 token: {'ab' * 14} end"
    added = [(800, f"{filler[9:]} {passage}", "en", "a", 1, "y"), (801, secret, "en", "a", 1, "y"),
             (802, secret, "en", "a", 1, "y")]
    docs = odd_docs.union(spark.createDataFrame(added, odd_docs.schema))
    kept = {}
    for name, apply in corpus_pipeline.STAGES[:-1]:
        before = docs.columns
        docs = corpus_pipeline.stage(apply(spark, docs, root), "stage")
        assert docs.columns == before
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert 0 not in kept["quality rules"] and {3, 800, 801, 802} <= set(kept["quality rules"])
    assert 801 in kept["similar documents"] and 802 not in kept["similar documents"]
    assert 800 in kept["similar documents"] and 800 not in kept["benchmark passages"]
    assert kept["secrets"][801] == f"é {filler} [secret] [secret] end"
    assert set(kept["secrets"]) == set(kept["benchmark passages"])
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root).collect()
    assert {p["doc_id"] for p in packed} == set(kept["secrets"])
    for name, apply in corpus_pipeline.STAGES:
        assert apply(spark, no_docs, root).count() == 0


def test_rows_that_share_an_id_or_have_none_keep_their_own_decisions(spark):
    """Credentials and passages are made up for the test."""
    root = scratch_path(spark, "tables")
    passage = " ".join(f"exam{i}" for i in range(12))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(
        f"{root}/benchmark.parquet")
    filler = {k: " ".join(f"{k}{i}" for i in range(40)) for k in "abcdef"}
    rows = [(None, f"password=hunter2222 {filler['a']}"), (None, f"{filler['b']} token=abcdef123"),
            (7, f"secret: abcdefgh {filler['c']}"), (7, f"{filler['d']} nothing to hide"),
            (8, f"{filler['e']} {passage}"), (8, filler["f"])]
    docs = spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, source string")
    stages = dict(corpus_pipeline.STAGES)

    def after(name):
        return sorted(r["text"] for r in stages[name](spark, docs, root).collect())
    texts = [t for _, t in rows]
    assert after("benchmark passages") == sorted(t for t in texts if passage not in t)
    assert after("quality rules") == after("similar documents") == sorted(texts)
    assert after("secrets") == sorted([
        f"[secret] {filler['a']}", f"{filler['b']} [secret]", f"[secret] {filler['c']}", *texts[3:]])


def test_one_row_of_a_class_with_one_id_stays(spark):
    words = [f"w{i}" for i in range(100)]
    docs = spark.createDataFrame([(i, " ".join([*words, end])) for i, end in (
        (3, "x"), (3, "y"), (None, "z"), (5, "x"))], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert [r["doc_id"] for r in kept] == [3]
