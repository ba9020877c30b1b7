"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pytest

from pregao.llm import conversation_repair

TURNS = "conv_id long, turn long, role string, text string, cost string"


def made_up_turns() -> list[tuple]:
    """Made-up chat turns with gaps, blanks, repeats, cut ends, odd roles and null keys."""
    rng, rows = random.Random(12), []
    texts = ["Hello.", "Yes?", "cut off", "", " \n", "Fine! ", "no end", "Good.\t", None, "é."]
    for conv in range(120):
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", ["user", "assistant"][turn % 2],
                               ["user", "assistant"][turn % 2], "system", "tool", None])
            text = rng.choice(texts)
            text = text if rng.random() < 0.4 or not text else f"{turn} {text}"
            rows += [(conv or None, turn if rng.random() < 0.95 else None, role, text, "x")
                     ] * rng.choice([1, 1, 1, 1, 2])
    return rows


def plain_repair(rows: list[tuple]) -> tuple:
    """Gaps, faults, illegal neighbours, cost, audit and digest of one conversation."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for _, t, r, x, _ in rows))
    seen, faults = set(), []
    for *_, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen
                      else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    said = [r[:1] for *_, r, _ in rows]

    @lru_cache(maxsize=None)
    def best(i: int, before: str, inserted: int) -> tuple:
        """Cost, audit and lines of the rest, given what was said last (all before the first pair)."""
        ways = []
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", before):
            ways.append((0, "", ()))

        def go(cost: int, letter: str, line: tuple | None, i: int, inserted: int) -> None:
            now = before + (line[0][:1] if line else "")
            if line is None or re.fullmatch("s?(ua)*u?", now):
                rest = best(i, re.sub("^s?(ua)+(?=ua|u?$)", "ua", now), inserted)
                ways.append((cost + rest[0], letter + rest[1], ((line,) if line else ()) + rest[2]))

        if inserted < 3:
            for role in ("user", "assistant"):
                go(5, "I", (role, ""), i, inserted + 1)
        if i < len(rows):
            *_, role, text = rows[i]
            go(2, "D", None, i + 1, 0)
            if faults[i] not in ("blank", "duplicate"):
                more = 5 * (faults[i] == "truncated")
                if role:
                    go(more, "K", (role, text), i + 1, 0)
                for other in ("user", "assistant"):
                    go(1 + more, "R", (other, text), i + 1, 0)
        return min(ways, default=(10**6, "", ()))

    cost, audit, lines = best(0, "", 0)
    turns = [t for known, t, *_ in rows if known]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(said, said[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest())


def test_repairs_match_a_search_over_all_edits(spark):
    rows = made_up_turns()
    got = {r[0]: tuple(r)[1:] for r in conversation_repair.report_repairs(
        spark.createDataFrame(rows, TURNS).repartition(4)).collect()}
    expected = {c: plain_repair([r for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert got == expected


@pytest.mark.parametrize("kind", ["mixed", "truncated", "repeated"])
def test_chunks_lead_to_the_edits_of_the_whole(spark, kind):
    """One long conversation, cut into chunks of 16 rows, some of which never forget their start."""
    rng = random.Random(3)
    ends = {"mixed": [".", ".", "?", ""], "truncated": [""], "repeated": ["."]}[kind]
    rows = [(1, i, rng.choice(["user", "assistant"]),
             ("same" if kind == "repeated" and i > 5 else f"text {i}") + rng.choice(ends), "x")
            for i in range(300)]
    turns = spark.createDataFrame(rows, TURNS)
    whole, chunked = (conversation_repair.repair(turns, bits)[1].collect() for bits in (16, 4))
    assert whole == chunked and len(whole[0]["audit"]) >= 300


def test_mended_turns_alternate(spark):
    mended, _ = conversation_repair.repair(spark.createDataFrame(made_up_turns(), TURNS))
    said = {}
    for row in sorted(mended.collect(), key=lambda r: r["place"]):
        said.setdefault(row["conv_id"], []).extend(t["role"][0] for t in row["said"])
    assert all(re.fullmatch("(s?(ua)+)?", "".join(x)) for x in said.values())


def test_empty_table(spark):
    assert conversation_repair.report_repairs(spark.createDataFrame([], TURNS)).count() == 0
