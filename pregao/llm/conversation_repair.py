"""Repairing the turn order of conversations with the fewest edits.

A sound conversation is an optional system turn and then user and assistant turns
in alternation. The cheapest edits (keep, rerole, delete, insert a turn) are found
by a Viterbi search over what was said last, run from the end to the start: a
vector holds, for each state, the cost of mending the rest. It runs in parallel by
rank convergence:

1. rows are sorted over all tasks and cut into chunks, so the longest conversation
   is spread as well. Every chunk starts from a speculative vector, that of an ended
   conversation;
2. a chunk whose successor found another vector reruns from that one. Vectors that
   differ only by a constant lead to the same edits, so they are kept less their
   minimum, and most chunks forget where they started: passes end when no vector
   changes. A chunk that must be deleted whole hands its successor's vector on;
3. with the costs of all chunks stitched together, the edits are traced forwards; of
   equally cheap ones, those whose initials come first in ASCII order win.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.llm.staging import stage

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
CHUNK_BITS = 16
# States are what was said last: nothing, the system, the user, the assistant.
_AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_LEGAL = {"su", "ua", "au"}
_ENDINGS = ("", "ua", "a", "")
ENDED = tuple(INSERT * len(turns) for turns in _ENDINGS)
_ROLES = {"u": "user", "a": "assistant"}
_SPACE = r"\x20\x09-\x0D"
_CHUNK = ("conv_id string, chunk long, first long, last boolean, roles string, faults string,"
          " start array<int>, costs array<int>")
_TRACED = ("conv_id string, chunk long, first long, edits array<string>, audit string, cost long,"
           " illegal long, blank long, duplicate long, truncated long")


@lru_cache(maxsize=None)
def step(after: tuple[int, ...], role: str, fault: str) -> tuple[tuple[int, ...], tuple]:
    """One row: the costs before it, less their minimum, and each state's edits.

    Edits are (text, next state, cost); their text has one letter an edit: D and K,
    U or A for a row given that role, u or a for an inserted turn.
    """
    stay = TRUNCATED if fault == "t" else 0

    def ends(state: int) -> list[tuple[int, str, int, str, int]]:
        """Ways to pass the row: whole cost, initial, next state, letter, own cost."""
        ways = [("D", state, "D", DELETE)]
        if fault not in ("b", "d"):
            if (state, role) in _AFTER:
                ways.append(("K", _AFTER[state, role], "K", stay))
            ways += [("R", _AFTER[state, r], r.upper(), REROLE + stay) for r in _ROLES
                     if (state, r) in _AFTER]
        return [(cost + after[to], initial, to, letter, cost) for initial, to, letter, cost in ways]

    passing = [ends(state) for state in range(4)]
    inserts = [[(r, _AFTER[state, r]) for r in _ROLES if (state, r) in _AFTER] for state in range(4)]
    before = [min(w[0] for w in ways) for ways in passing]
    for _ in range(3):
        before = [min([before[s], *(INSERT + before[to] for _, to in inserts[s])]) for s in range(4)]

    def cheapest(state: int) -> tuple[str, int, int]:
        text, spent = "", 0
        while True:
            ways = [w[1:] for w in passing[state] if w[0] == before[state]]
            ways += [("I", to, r, INSERT) for r, to in inserts[state]
                     if INSERT + before[to] == before[state]]
            initial, state, letter, cost = min(ways)
            text, spent = text + letter, spent + cost
            if initial != "I":
                return text, state, spent

    return tuple(c - min(before) for c in before), tuple(cheapest(s) for s in range(4))


def _run_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Costs before each chunk, given those after it; none for rows that all must go."""
    for batch in batches:
        found = []
        for roles, faults, start in zip(batch["roles"], batch["faults"], batch["start"]):
            costs = tuple(start.tolist())
            for role, fault in zip(reversed(roles), reversed(faults)):
                if fault not in "bd":
                    costs = step(costs, role, fault)[0]
            found.append(None if set(faults) <= {"b", "d"} else costs)
        yield batch.assign(costs=found)


def settle(chunks: DataFrame) -> DataFrame:
    """``chunks`` with the true costs after each one in ``start``."""
    later = Window.partitionBy("conv_id").orderBy(F.desc("chunk")).rowsBetween(
        Window.unboundedPreceding, -1)
    ended = F.array(*map(F.lit, ENDED))
    chunks = chunks.select("*", F.lit(None).cast("array<int>").alias("costs"))
    changed, done = chunks, None
    while True:
        run = changed.mapInPandas(_run_chunks, _CHUNK)
        run = stage(run if done is None else run.union(done), "chunks")
        wanted = run.withColumn("wanted", F.coalesce(
            F.last("costs", ignorenulls=True).over(later), ended))
        if done is None:  # most conversations are one chunk, which starts from the truth
            wanted = wanted.withColumn("alone", F.count("*").over(Window.partitionBy("conv_id")) == 1)
            single = wanted.where("alone").drop("wanted", "alone")
            wanted = wanted.where("NOT alone").drop("alone")
        wanted = stage(wanted, "wanted")
        open_ = wanted.where("wanted <> start")
        if open_.isEmpty():
            return single.union(wanted.drop("wanted"))
        changed = open_.withColumn("start", F.col("wanted")).drop("wanted")
        done = wanted.where("wanted = start").drop("wanted")


def _trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edits of every chunk; conversations are whole and in order, the state carries over."""
    of, state, before = None, 0, ""
    for batch in batches:
        rows = []
        for conv_id, chunk, first, last, roles, faults, start, _ in batch.itertuples(index=False):
            if of is None or conv_id != of[0]:
                of, state, before = (conv_id,), 0, ""
            costs, moves = tuple(start.tolist()), []
            for role, fault in zip(reversed(roles), reversed(faults)):
                costs, move = step(costs, role, fault)
                moves.append(move)
            edits, spent = [], 0
            for move in reversed(moves):
                text, state, cost = move[state]
                edits.append(text)
                spent += cost
            if last:
                edits[-1] += _ENDINGS[state]
                spent += ENDED[state]
            said = before + roles
            illegal = sum(said[i:i + 2] not in _LEGAL for i in range(len(said) - 1))
            before = roles[-1]
            audit = "".join(edits).translate(str.maketrans("UAua", "RRII"))
            rows.append((conv_id, chunk, first, edits, audit, spent, illegal,
                         *(faults.count(f) for f in "bdt")))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in _TRACED.split(", ")])


def _faults(rows: DataFrame) -> DataFrame:
    """Add each row's first fault: b(lank), d(uplicate), t(runcated) or -."""
    said = F.sha2(F.concat_ws(":", "conv_id", F.length("role"), "role", "text"), 256)
    rows = rows.withColumn("said", F.unhex(said))
    repeated = rows.groupBy(F.col("said").alias("again")).agg(
        F.min("place").alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(repeated, F.col("said") == F.col("again"), "left").withColumn(
        "fault", F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "b")
        .when(F.col("place") > F.col("earliest"), "d")
        .when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), "t").otherwise("-")
    ).drop("said", "again", "earliest")


def repair(turns: DataFrame, chunk_bits: int = CHUNK_BITS) -> tuple[DataFrame, DataFrame]:
    """Mended turns, and an audit of each conversation.

    The first result has a row for each row of ``turns``: ``conv_id``, ``place`` (its
    order), ``turn``, ``role``, ``text``, ``fault`` and ``said``, the turns (role, text)
    that stand in its place. The second has ``conv_id``, ``cost``, ``audit`` (initials of
    all edits in order), ``illegal`` neighbours and the number of rows by first fault.

    Turns are ordered by ``turn``, then role and text, nulls first. Null texts are
    blank, null roles are none of the three. Repeated rows are duplicates. Rows
    without a conv_id are one conversation. Other columns are ignored.
    """
    order = ["conv_id", "turn", "role"]
    id_type = turns.schema["conv_id"].dataType
    rows = turns.select(F.col("conv_id").cast("string"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = stage(rows.repartitionByRange(*order, F.left("text", F.lit(32)))
                 .sortWithinPartitions(*order, "text")
                 .withColumn("place", F.monotonically_increasing_id()), "turns")
    rows = stage(_faults(rows), "faults")
    initial = F.left("role", F.lit(1))
    kind = F.struct("place", F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
                    .alias("role"), "fault")

    def joined(name: str) -> Column:
        return F.array_join(F.transform("rows", lambda r: r[name]), "").alias(f"{name}s")

    later = Window.partitionBy("conv_id").orderBy("chunk")
    chunks = (rows.groupBy("conv_id", F.shiftright("place", chunk_bits).alias("chunk"))
              .agg(F.sort_array(F.collect_list(kind)).alias("rows"))
              .select("conv_id", "chunk", F.get("rows", F.lit(0))["place"].alias("first"),
                      F.lead("chunk").over(later).isNull().alias("last"),
                      joined("role"), joined("fault"),
                      F.array(*map(F.lit, ENDED)).alias("start")))
    traced = stage(settle(chunks).repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
                   .mapInPandas(_trace, _TRACED), "traced")
    edits = traced.select("first", F.posexplode("edits").alias("i", "edits")).select(
        (F.col("first") + F.col("i")).alias("edited"), "edits")

    def turn(letter: Column) -> Column:
        role = F.when(F.lower(letter) == "u", "user").otherwise("assistant")
        return F.struct(F.when(letter == "K", F.col("role")).otherwise(role).alias("role"),
                        F.when(letter.isin("u", "a"), "").otherwise(F.col("text")).alias("text"))

    letters = F.filter(F.split("edits", ""), lambda x: ~x.isin("D", ""))
    mended = rows.join(edits, F.col("place") == F.col("edited")).select(
        *rows.columns, F.transform(letters, turn).alias("said"))
    audits = traced.groupBy("conv_id").agg(
        F.sum("cost").alias("cost"), F.array_join(F.transform(F.sort_array(F.collect_list(
            F.struct("chunk", "audit"))), lambda c: c["audit"]), "").alias("audit"),
        *[F.sum(c).alias(c) for c in ("illegal", "blank", "duplicate", "truncated")])
    return tuple(x.withColumn("conv_id", F.col("conv_id").cast(id_type)) for x in (mended, audits))


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of each conversation's lines, which come whole and in order."""
    of, digest = None, None
    for batch in batches:
        rows = []
        for conv_id, lines in zip(batch["conv_id"], batch["lines"]):
            if of is None or conv_id != of[0]:
                if of is not None:
                    rows.append((*of, digest.hexdigest()))
                of, digest, between = (conv_id,), hashlib.sha256(), b""
            digest.update(between + lines.encode("utf-8", "replace"))
            between = b"\n"
        yield pd.DataFrame(rows, columns=["digest_id", "repaired_sha256"])
    if of is not None:
        yield pd.DataFrame([(*of, digest.hexdigest())], columns=["digest_id", "repaired_sha256"])


def report_repairs(turns: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired text for each conversation of ``turns``."""
    mended, audits = repair(turns)
    lines = F.array_join(F.transform("said", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    # A digest reads its conversation in order, so one task streams all of it.
    digests = (mended.where(F.size("said") > 0).select("conv_id", "place", lines.alias("lines"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "place")
               .select(F.col("conv_id").cast("string"), "lines")
               .mapInPandas(_digest, "digest_id string, repaired_sha256 string"))
    gaps = turns.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    return (gaps.join(audits.withColumnRenamed("conv_id", "audit_id"),
                      F.col("conv_id").eqNullSafe(F.col("audit_id")))
            .join(digests, F.col("conv_id").cast("string").eqNullSafe(F.col("digest_id")), "left")
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                    F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256))
                    .alias("repaired_sha256")))
