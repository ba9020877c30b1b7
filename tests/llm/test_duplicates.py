"""Substring removal and the similarity join against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from pregao.llm import near_duplicates, substrings
from pregao.sources.tables import read_table


@pytest.fixture(params=["odd", "stored"])
def docs(request, spark, odd_docs):
    if request.param == "odd":
        return odd_docs
    return read_table(spark, request.getfixturevalue("sf_tiny"), "documents")


def brute_cut(rows):
    """Spans and kept bytes of each row, from the first document of every 50-byte string."""
    rows = [(2**63 if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for doc_id, data in rows:
        for at in range(len(data) - 49):
            key = data[at:at + 50]
            first[key] = min(first.get(key, doc_id), doc_id)
    out = Counter()
    for doc_id, data in rows:
        cut = bytearray(len(data))
        for at in range(len(data) - 49):
            if first[data[at:at + 50]] < doc_id:
                cut[at:at + 50] = b"\1" * 50
        spans = (b"\0" + bytes(cut)).count(b"\0\1")
        out[doc_id, len(data), sum(cut), spans,
            bytes(b for b, c in zip(data, cut) if not c)] += 1
    return out


def test_substrings_match_brute_force(docs):
    got = Counter((2**63 if r["doc_id"] is None else r["doc_id"], r["n_bytes"],
                   sum(s["end"] - s["start"] for s in r["removed"]), len(r["removed"]), bytes(r["kept"]))
                  for r in substrings.remove_substrings(docs).collect())
    assert got == brute_cut([(r["doc_id"], r["text"]) for r in docs.collect()])


def test_digests_of_what_is_left(spark, sf_tiny):
    rows = [(r["doc_id"], r["text"]) for r in read_table(spark, sf_tiny, "documents").collect()]
    expected = Counter({(*key, hashlib.sha256(kept).hexdigest()): n
                        for (*key, kept), n in brute_cut(rows).items()})
    got = substrings.run_substring_dedup(spark, sf_tiny).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert Counter(map(tuple, got)) == expected


def test_long_texts_are_cut_into_blocks_without_loss():
    texts = [b"a" * 49, bytes(range(256)) * 5, b"", b"b" * 50, b"c" * 333]
    seen = {(i, at + k, part[k:k + 50]) for block in substrings.blocks(texts, 100)
            for i, at, part in block for k in range(len(part) - 49)}
    assert seen == {(i, k, t[k:k + 50]) for i, t in enumerate(texts) for k in range(len(t) - 49)}


def test_runs_that_agree_in_half_their_hash_stay(spark):
    """Different ends of a shared passage, chosen so that the upper hash halves are equal."""
    passage, seen, found = b"one passage that many documents share here ", {}, []
    for first in range(0, 280_000, 70_000):
        texts = [passage + b"%07d" % i for i in range(first, first + 70_000)]
        part, _, _, anchor, content, left, _ = substrings.find_runs(texts)
        for key in zip(anchor.tolist(), left.tolist(), (content >> np.uint64(32)).tolist(),
                       part.tolist()):
            text = texts[key[3]].decode()
            if seen.setdefault(key[:3], text) != text:
                found.append((seen[key[:3]], text))
    assert found
    docs = spark.createDataFrame(list(enumerate(found[0])), "doc_id long, text string")
    assert [r["removed"] for r in substrings.remove_substrings(docs).collect()] == [[], []]


def test_short_shared_strings_leave_before_single_suffixes(spark, monkeypatch):
    """Texts that share 40 bytes, less than the threshold, and one pair that shares 52."""
    rng, kept, stage = random.Random(3), {}, substrings.stage

    def letters(n):
        return "".join(rng.choices("abcdefghijklmnop", k=n))

    def spy(df, label):
        kept[label] = stage(df, label)
        return kept[label]

    monkeypatch.setattr(substrings, "stage", spy)
    shared, longer = letters(40), letters(52)
    texts = [letters(60) + shared + letters(60) for _ in range(50)]
    texts += [letters(60) + longer + letters(60) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    removed = {r["doc_id"]: [tuple(s) for s in r["removed"]]
               for r in substrings.remove_substrings(docs).collect() if r["removed"]}
    assert removed == {51: [(60, 112)]}
    assert kept["runs"].count() >= 50
    assert {r["doc_id"] for r in kept["pieces"].collect()} == {50, 51}


def brute_links(rows):
    """Links of each row and the classes they make, comparing all pairs."""
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links, root = Counter(), list(range(len(rows)))

    def top(i):
        return i if root[i] == i else top(root[i])
    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.8 * len(a | sets[j]) > 0:
                links[i] += 1
                links[j] += 1
                root[top(i)] = top(j)
    groups = defaultdict(list)
    for i in range(len(rows)):
        groups[top(i)].append(i)
    return links, groups


def test_similarity_join_matches_all_pairs(docs):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    links, groups = brute_links(rows)
    expected = Counter()
    for members in groups.values():
        name = min((rows[i][0] for i in members if rows[i][0] is not None), default=None)
        for i in members:
            expected[rows[i][0], name if links[i] else rows[i][0], links[i]] += 1
    assert Counter(tuple(r)[:3] for r in near_duplicates.similar_documents(docs).collect()) == expected


def test_large_groups_and_chains_stay_one_class(spark):
    """A group of near copies beyond any bucket's neighbours, and a chain of small edits."""
    words = [f"w{i}" for i in range(200)]
    group = [" ".join([*words[:i], "edit", *words[i + 1:]]) for i in range(60)]
    chain = [" ".join(f"c{i}" for i in range(8 * k, 8 * k + 200)) for k in range(30)]
    docs = spark.createDataFrame(list(enumerate(group + chain)), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.similar_documents(docs).collect()}
    assert got == {i: 0 if i < 60 else 60 for i in range(90)}


@pytest.mark.parametrize("part_texts", [500, 70])
def test_independent_edits_of_one_text_are_one_class(spark, monkeypatch, part_texts):
    """Each edited copy is similar to the original alone, in one part of a bucket or in several."""
    monkeypatch.setattr(near_duplicates, "PART_TEXTS", part_texts)
    rng = random.Random(4)
    original = [f"w{i}" for i in range(1000)]
    texts = [" ".join(original)]
    for copy in range(300):
        words = list(original)
        for at in rng.sample(range(0, 1000, 5), 16):
            words[at] = f"edit{copy}"
        texts.append(" ".join(words))
    links, groups = brute_links(list(enumerate(texts)))
    assert len(groups) == 1 and links[0] == 300
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {tuple(r)[:3] for r in near_duplicates.similar_documents(docs).collect()}
    assert got == {(i, 0, links[i]) for i in range(301)}


def test_every_level_of_the_forest_reaches_the_recall():
    """Pairs of made-up texts at the threshold share a prefix in some tree, at each level."""
    rng, texts = random.Random(3), []
    for pair in range(3000):
        words = [f"{pair}w{i}" for i in range(184)]
        texts.append(" ".join(words))
        for at in rng.sample(range(2, 180, 6), 4):
            words[at] = "edit"
        texts.append(" ".join(words))
    sets = near_duplicates.shingle_sets(texts[:2])
    assert 0.8 <= len(np.intersect1d(*sets)) / len(np.union1d(*sets)) < 0.81
    same = near_duplicates.slot_prefixes(np.stack(near_duplicates.forest_labels(texts)))
    same, at = same[::2] == same[1::2], 0
    for _, trees in near_duplicates.LEVELS:
        assert same[:, at:at + trees].any(1).mean() >= near_duplicates.TARGET_RECALL
        at += trees


def test_texts_stop_at_different_prefixes(spark, monkeypatch):
    """Texts full of one common passage keep longer prefixes; similar texts are found at all."""
    monkeypatch.setattr(near_duplicates, "FEW_TEXTS", 5)
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(140)]
    crowd = [[*passage, *(f"own{n}x{i}" for i in range(100))] for n in range(80)]
    crowd += [[*words[:-2], "edit", "end"] for words in crowd[:20]]
    rare = [[f"r{n}x{i}" for i in range(100)] for n in range(20)]
    rare += [[*words[:-2], "edit", "end"] for words in rare]
    rng.shuffle(crowd)
    rows = list(enumerate(" ".join(words) for words in crowd + rare))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    chosen, choose = [], near_duplicates.prefix_levels
    monkeypatch.setattr(near_duplicates, "prefix_levels", lambda met: chosen.append(choose(met)) or chosen[-1])
    got = {r["doc_id"]: r["n_links"] for r in near_duplicates.similar_documents(docs).collect()}
    links, _ = brute_links(rows)
    assert got == {i: links[i] for i, _ in rows}
    assert len({r["level"] for r in chosen[0].collect()}) > 1


def test_empty_tables(no_docs):
    assert substrings.remove_substrings(no_docs).count() == 0
    assert near_duplicates.similar_documents(no_docs).count() == 0
