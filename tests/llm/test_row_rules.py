"""Quality, secret and benchmark searches against plain loops over each text."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from pregao.llm import decontaminate, quality, secrets
from pregao.session import scratch_path
from pregao.sources.tables import read_table

SPACE = r"[^\x20\x09-\x0D]+"


def measures(text):
    text = text or ""
    words = re.findall(SPACE, text)
    grams = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    hit = {i + k for i in range(len(words) - 7) if grams[tuple(words[i:i + 8])] > 1
           for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(SPACE, x)]
    failed = len(words) < 20 or 100 * len(hit) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(hit), failed)


@pytest.fixture(params=["odd", "stored"])
def docs(request, spark, odd_docs):
    if request.param == "odd":
        return odd_docs
    return read_table(spark, request.getfixturevalue("sf_small"), "documents")


def same(found, docs, key, expected):
    """The rows of ``found`` are ``expected(text)`` for every row of ``docs``."""
    got = Counter((r["doc_id"], key(r)) for r in found.collect())
    assert got == Counter((r["doc_id"], expected(r["text"])) for r in docs.collect())


def test_measures_match_a_plain_count(docs):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = quality.judge(docs)
    same(judged, docs, lambda r: tuple(r[n] for n in names), measures)
    assert not judged.where("base_failed AND kept").count()


def test_host_verdicts(spark):
    """Soft failures count on ordinary and bad hosts, and are forgiven on trusted ones."""
    clean = " ".join(f"word{i}" for i in range(40))
    some, few = clean + " #" * 6, clean + " #" * 3
    rows = [(i, clean, "good") for i in range(2000)] + [(5000, some, "good")]
    rows += [(6000 + i, some, "bad") for i in range(200)] + [(7000, few, "bad"), (7001, clean, "bad")]
    rows += [(8000 + i, clean if i % 10 else some, "mixed") for i in range(200)] + [(9000, few, "mixed")]
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept[5000] and not kept[6000] and not kept[7000] and kept[7001]
    assert not kept[8000] and kept[8001] and kept[9000]


def base_spans(text):
    text, found = text or "", []
    rules = [("assign", re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*"
                                   r"[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A), 2, 6),
             ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    for order, (kind, rule, group, least) in enumerate(rules):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in rule.finditer(text)
                  if len(m[group]) >= least]
    return ",".join(x for _, _, x in sorted(found))


def spans(row):
    return ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in row["spans"])


def test_secrets_match_plain_patterns(spark, docs):
    same(secrets.scan(docs, scratch_path(spark, "ledger")), docs, spans, base_spans)


# The credentials below are made up for the test.
FAKE = ["é token: abc Token = 'abcdef.12' secret=token=abc", "AKIAAKIA" + "Z9" * 8 + " AKIA12",
        "PASSWORD=\"hunter22\" paſſword=hunter22", "ab" * 12 + " " + "ab" * 11, "api_key:token=12345678"]


def test_ledger_scans_each_blob_once_per_version(spark, monkeypatch):
    ledger = scratch_path(spark, "ledger")
    rows = [(i, t) for i, t in enumerate(FAKE * 2)]
    first = spark.createDataFrame(rows, "doc_id long, text string")
    for docs, blobs in ((first, 5), (first, 5), (first.union(spark.createDataFrame([(99, "new")])), 6)):
        same(secrets.scan(docs, ledger), docs, spans, base_spans)
        assert spark.read.parquet(ledger).count() == blobs
    changed = secrets.RULES | {"pin": (r"pin=\d+", 0, 5)}
    secrets.scan(first, ledger, changed).collect()
    assert spark.read.parquet(ledger).count() == 11


def benchmark_hits(items):
    def words(text):
        fold = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold)

    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)

    def search(text):
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(w[i:i + size])]
        return len(w), len(hit), tuple(sorted(str(x) for x in found if x is not None))
    return search


def test_contamination_matches_a_plain_search(spark, docs, request):
    texts = [r["text"] for r in docs.where("length(text) > 400").limit(4).collect()]
    items = [(1, texts[0][50:350]), (2, None), (3, "..."), (4, texts[1][:40]), (5, texts[1]),
             (5, texts[1]), (10, texts[2][100:300].upper()), (None, texts[3][:200])]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contamination(docs, table)
    same(got, docs, lambda r: (r["n_words"], r["n_hit"], tuple(r["items"])), benchmark_hits(items))


def test_only_whole_benchmark_passages_are_shuffled(spark, monkeypatch):
    """Made-up texts that share single words with the benchmark, and texts that hold a passage
    of ten words or three, on every place around the ends of the parts that are searched."""
    kept, stage = {}, decontaminate.stage

    def spy(df, label):
        kept[label] = stage(df, label)
        return kept[label]

    monkeypatch.setattr(decontaminate, "stage", spy)
    ten, three = [f"t{i}" for i in range(10)], ["x", "y", "z"]
    own = [f"own{i}" for i in range(230)]
    mixed = [w for pair in zip(ten + three, own) for w in pair]
    rows = [(i, " ".join(mixed + own[:i])) for i in range(20)]
    rows += [(1000 + at, " ".join(own[:at] + passage + own[at:end]))
             for at in (0, 88, 91, 99, 100, 101, 191, 200, 230) for end in (at, 230)
             for passage in (ten, three)]
    rows += [(7, " ".join(ten)), (7, " ".join(ten)), (None, " ".join(three)), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = [(1, " ".join(ten)), (2, " ".join(three))]
    got = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    same(got, docs, lambda r: (r["n_words"], r["n_hit"], tuple(r["items"])), benchmark_hits(items))
    # Of the first twenty texts, none has a place.
    assert {r["id"] for r in kept["places"].collect()} == {i for i, _ in rows[20:]}


def test_empty_tables(spark, no_docs, odd_docs):
    items = spark.createDataFrame([], "item_id long, text string")
    assert quality.judge(no_docs).count() == 0
    assert secrets.scan(no_docs, scratch_path(spark, "ledger")).count() == 0
    assert decontaminate.contamination(no_docs, items).count() == 0
    assert not decontaminate.contamination(odd_docs, items).where("n_hit > 0").count()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_results_over_the_stored_tables(spark, sf_tiny):
    """Every column of the three reports, with its digests."""
    docs = read_table(spark, sf_tiny, "documents")
    judged = quality.run_host_quality(spark, sf_tiny)
    same(judged, docs, lambda r: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"],
                                  r["n_repeat_words"], r["base_failed"]), measures)
    assert judged.where("base_failed AND kept").isEmpty()

    def secret_columns(text):
        found = base_spans(text)
        kinds = Counter(span.split(":")[0] for span in found.split(",") if span)
        return kinds["assign"], kinds["access"], kinds["hex"], sha256(found), found
    same(secrets.run_secret_scan(spark, sf_tiny), docs, lambda r: (
        r["n_assign"], r["n_access"], r["n_hex"], r["base_sha256"], r["spans"]), secret_columns)

    search = benchmark_hits([(r["item_id"], r["text"]) for r in
                             read_table(spark, sf_tiny, "benchmark").collect()])

    def hit_columns(text):
        n_words, n_hit, items = search(text)
        return n_words, n_hit, len(items), sha256(",".join(items)), n_hit > 0
    same(decontaminate.run_contamination(spark, sf_tiny), docs, lambda r: (
        r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]), hit_columns)
