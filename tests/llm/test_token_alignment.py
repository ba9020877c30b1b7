"""Token alignment against plain loops over the tokenizers' own output."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, strategies as st
from tokenizers import Tokenizer

from pregao.llm import token_alignment
from pregao.llm.staging import stage
from pregao.sources.tables import read_table

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
PATHS = (f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model")


def plain_alignment(rows: list[tuple]) -> Counter:
    """Contents of the registered result, from token ends found by sets and nested loops."""
    first, second = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(
        model_file=PATHS[1])
    first.encode_special_tokens = True
    plain = [b for b in range(256) if chr(b).isprintable() and b not in (32, 173)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    docs, held = [], Counter()
    for doc_id, text in rows:
        data = b" " + (text or "").encode()
        a = first.encode(data.decode(), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, pieces)]
        if b"".join(a_bytes) != data or b"".join(b_bytes) != data:
            docs.append((doc_id, 0, 0, [], []))
            continue
        a_ends, b_ends = ([sum(map(len, x[:i + 1])) for i in range(len(x))] if len(x) < 3000
                          else np.cumsum([len(t) for t in x]).tolist() for x in (a_bytes, b_bytes))
        groups, i, j = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            k, m = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
            groups.append((a[i:k], b[j:m]))
            i, j = k, m
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        held.update(set(links))
        docs.append((doc_id, len(a), len(b), groups, links))
    best = {}
    for (x, _), n in held.items():
        best[x] = max(best.get(x, 0), n)
    out = Counter()
    for doc_id, n_a, n_b, groups, links in docs:
        text = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        out[doc_id, n_a, n_b, len(groups), len(links),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
            sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links)] += 1
    return out


def test_registered_query_matches_plain_loops(spark, sf_tiny):
    docs = read_table(spark, sf_tiny, "documents").collect()
    got = token_alignment.run_token_alignment(spark, sf_tiny)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best",
                           "count_sum"]
    assert Counter(map(tuple, got.collect())) == plain_alignment(
        [(r["doc_id"], r["text"]) for r in docs])


@pytest.mark.parametrize("frequent", [10**6, 50, 0])
def test_odd_rows_and_rare_pairs(spark, odd_docs, frequent):
    """Pairs beyond the frequent ones are joined, with the same result."""
    odd = spark.createDataFrame(
        [(900, "<|endoftext|> </s> <s>", None, None, 0, None), (901, "a▁b", None, None, 0, None),
         (902, "a" * 3000 + "　\U0001F600 ́\r\n\n  x", None, None, 0, None)], odd_docs.schema)
    docs = odd_docs.unionByName(odd)
    aligned = stage(token_alignment.align_tokens(docs, *PATHS), "aligned")
    got = token_alignment.score_links(aligned, frequent).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest() if text else ""
    assert Counter((*r[:5], digest(r["groups"]), *r[6:]) for r in got) == plain_alignment(
        [(r["doc_id"], r["text"]) for r in docs.collect()])


@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 60)))
def test_galloping_finds_all_common_values(a, b):
    a, b = sorted(a), sorted(b)
    places, others = token_alignment.common_values(a, b)
    assert [a[i] for i in places] == [b[j] for j in others] == sorted(set(a) & set(b))


def test_large_groups_count_like_small_ones():
    rng = random.Random(5)
    a, b = (np.array([rng.randrange(9) for _ in range(n)]) for n in (200, 150))
    cuts = np.array([3, 120, 200]), np.array([1, 149, 150])
    small, large = (token_alignment.link_counts(a, b, *cuts, small=s) for s in (10**9, 10))
    assert all((x == y).all() for x, y in zip(small, large))


def test_empty_table(no_docs):
    aligned = stage(token_alignment.align_tokens(no_docs, *PATHS), "aligned")
    assert token_alignment.score_links(aligned).count() == 0
