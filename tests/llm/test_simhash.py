"""Fingerprints and their components against a plain version that compares all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from pregao.llm import simhash
from pregao.sources.tables import read_table


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles if s]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(rows: list[tuple]) -> Counter:
    """Rows of (doc_id, fingerprint) with the smallest doc_id that links of three bits reach."""
    heads = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j in range(i):
            if (a ^ rows[j][1]).bit_count() <= 3 and heads[i] != heads[j]:
                heads = [heads[i] if h == heads[j] else h for h in heads]
    names = {}
    for (doc_id, _), head in zip(rows, heads):
        if doc_id is not None:
            names[head] = min(names.get(head, doc_id), doc_id)
    return Counter((*row, names.get(head)) for row, head in zip(rows, heads))


def found(df) -> Counter:
    return Counter((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in df.collect())


@pytest.mark.parametrize("stored", [False, True])
def test_components_match_all_pairs(request, spark, odd_docs, stored):
    docs = read_table(spark, request.getfixturevalue("sf_tiny"), "documents") if stored else odd_docs
    rows = [(r["doc_id"], plain_fingerprint(r["text"])) for r in docs.collect()]
    assert found(simhash.similar_fingerprints(docs)) == plain_components(rows)


def fingerprints_in_groups(seed: int) -> list[int]:
    """Made-up fingerprints: random ones, chains of small steps and one crowded spot."""
    rng, out = random.Random(seed), [0, 2**64 - 1]
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 5)):
            out.append(value)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                value ^= 1 << bit
    centre = rng.getrandbits(64)
    out += [centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(150)]
    return sorted(set(out))


@pytest.mark.parametrize("part", [4096, 7])
def test_no_link_is_lost(spark, part):
    """Whole anchors and anchors dealt into parts lead to the components of all pairs."""
    values = fingerprints_in_groups(part)
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    links = simhash.similar_links(spark.createDataFrame(signed, "print long"), part).collect()
    assert all(((a ^ b) % 2**64).bit_count() or a == b for a, b in links)
    heads = {v: v for v in values}
    for a, b in links:
        a, b = heads[a % 2**64], heads[b % 2**64]
        heads = {v: b if h == a else h for v, h in heads.items()}
    got = {frozenset(v for v in values if heads[v] == h) for h in heads.values()}
    names = plain_components([(i, v) for i, v in enumerate(values)])
    expected = {}
    for i, value, name in names:
        expected.setdefault(name, set()).add(value)
    assert got == set(map(frozenset, expected.values()))


def test_every_anchor_within_two_bits_and_no_other(spark):
    """The code has an anchor within one bit of every value, and each lists those within two."""
    rng = random.Random(2)
    values = [rng.getrandbits(62) for _ in range(40)]
    rows = spark.createDataFrame([(v,) for v in values], "v long").select(
        "v", simhash.anchors_of(F.col("v")))
    for value, anchors in rows.collect():
        for half in (0, 1):
            own = value >> 31 * half & 2**31 - 1
            distances = [(own ^ a & 2**31 - 1).bit_count() for a in anchors if a >> 31 == half]
            assert min(distances) <= 1 and max(distances) <= 2
            assert len(distances) == (1 if min(distances) == 0 else 16)


def test_empty_table(no_docs):
    assert simhash.similar_fingerprints(no_docs).count() == 0
