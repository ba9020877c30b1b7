"""Document quality rules whose soft failures are judged by the document's host.

Every document is measured with DataFrame expressions alone. Two base rules
reject a document outright: too few words, or too much text inside repeated
eight-word windows. Two soft rules (symbols per word, share of repeated lines)
are weak evidence by themselves: tables and code fail them too. Their failures
are counted per host, each host's rate is shrunk towards all hosts' rate with
an empirical beta prior, and the host's verdict decides how a soft failure of
one of its documents counts:

* trusted host (shrunken rate below ``TRUSTED_RATE``): forgiven;
* ordinary host: the document is rejected;
* bad host (rate above ``BAD_RATE``): half the limit is enough to be rejected.

A document that passes the rules is kept whatever its host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.staging import let, stage, text_key
from pregao.sources.tables import read_table

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SOFT_LIMITS = {"symbols": 0.1, "lines": 0.3}
TRUSTED_RATE = 0.01
BAD_RATE = 0.3

_SPACE = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]"
_SYMBOL = "[#*$%&|<>]"


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window found twice or more."""
    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(ordered: Column) -> Column:
        def again(w: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(ordered, i - 1)["gram"] == w["gram"])
            after = F.get(ordered, i + 1)["gram"] == w["gram"]
            return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, again), lambda w: w["place"]))

    def count(grams: Column) -> Column:
        ordered = F.sort_array(F.transform(
            grams, lambda g, i: F.struct(g.alias("gram"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0)).otherwise(
            let(let(ordered, repeats), covered))

    grams = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
                        lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(let(grams, count))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the measures of each row's whole text (null: none)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(_WORD))
    by_words = let(F.array_remove(F.split(text, _SPACE, -1), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _repeated_words(words).cast("long").alias("n_repeat_words")))
    found = docs.select(
        "doc_id", text_key().alias("text_key"), "source", by_words.alias("w"),
        (F.length(text) - F.length(F.regexp_replace(text, _SYMBOL, ""))).cast("long")
        .alias("n_symbols"),
        let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
        .alias("l"))
    return found.select("doc_id", "text_key", "source", "w.*", "n_symbols", "l.*")


def _soft_values() -> dict[str, Column]:
    return {"symbols": F.col("n_symbols") / F.greatest(F.col("n_words"), F.lit(1)),
            "lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))}


def host_rates(measured: DataFrame) -> DataFrame:
    """Each host's documents and its shrunken failure rate for each soft rule.

    The prior of a rule is the beta distribution with the mean of all documents
    and the spread between hosts that sampling does not explain.
    """
    fails = {k: v > SOFT_LIMITS[k] for k, v in _soft_values().items()}
    hosts = stage(measured.groupBy("source").agg(
        F.count("*").alias("n"),
        *[F.sum(v.cast("long")).alias(f"{k}_failed") for k, v in fails.items()]), "hosts")
    means = hosts.agg(F.sum("n").alias("n"), F.count("*").alias("hosts"),
                      *[(F.sum(f"{k}_failed") / F.sum("n")).alias(k) for k in fails]).first()
    if not means["n"]:
        return hosts.select("source", "n", *[F.lit(0.0).alias(f"{k}_rate") for k in fails])
    spread = hosts.agg(*[
        (F.sum(F.col("n") * F.pow(F.col(f"{k}_failed") / F.col("n") - means[k], 2))
         / means["n"]).alias(k) for k in fails]).first()
    rates = []
    for k in fails:
        mean = means[k]
        noise = mean * (1 - mean)
        between = spread[k] - noise * means["hosts"] / means["n"]
        weight = min(max(noise / between - 1, 1.0), 1e6) if between > 0 else 1e6
        rates.append(((F.col(f"{k}_failed") + mean * weight) / (F.col("n") + weight))
                     .alias(f"{k}_rate"))
    return hosts.select("source", "n", *rates)


def judge(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its measures, ``base_failed`` and ``kept``.

    A null text has no words and fails. A null source is a host of its own.
    Repeated rows are judged each. Other columns of ``docs`` are ignored.
    """
    measured = stage(measure(docs), "quality")
    hosts = host_rates(measured).withColumnRenamed("source", "host").drop("n")
    joined = measured.join(hosts, F.col("source").eqNullSafe(F.col("host")), "left")
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    rejected = F.lit(False)
    for k, value in _soft_values().items():
        rate = F.col(f"{k}_rate")
        limit = F.when(rate < TRUSTED_RATE, F.lit(float("inf"))).when(
            rate > BAD_RATE, F.lit(SOFT_LIMITS[k] / 2)).otherwise(F.lit(SOFT_LIMITS[k]))
        rejected = rejected | (value > limit)
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & ~rejected).alias("kept"),
        "source", "symbols_rate", "lines_rate", "text_key")


def run_host_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every stored document."""
    return judge(read_table(spark, root, "documents"))
