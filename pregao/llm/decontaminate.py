"""Finding benchmark passages in documents, with DataFrame expressions alone.

A benchmark item is cut into windows of ten consecutive words (a shorter item
is one window). A document is contaminated where a whole window occurs in it.
The search is a prefix-filtered set join:

1. the words of each window are ordered by rarity over all documents, and only
   the rarest one, which any occurrence must contain, joins the documents' words;
2. a joined word fixes where the window would lie; places that would run over
   either end of the document are dropped;
3. the remaining places are compared word by word with the window.

Words travel with the part of the document around them, so places are compared where
the document is read, and only true ones are shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.staging import let, stage, text_key
from pregao.sources.tables import read_table

WINDOW = 10
PART = 100
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-cased words: runs of ASCII letters, digits and non-ASCII characters."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase,
                         string.ascii_lowercase)
    return F.array_remove(F.split(folded, _BETWEEN, -1), "")


def item_windows(items: DataFrame) -> DataFrame:
    """``window`` (its words) and ``items``, the ids of the items that hold it."""
    words = items.select("item_id", words_of(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(1)))
    return (words.where(F.size("words") > 0)
            .select("item_id", "words", F.explode(starts).alias("start"))
            .groupBy(F.slice("words", F.col("start"), WINDOW).alias("window"))
            .agg(F.collect_set("item_id").alias("items")))


def with_prefix(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add to each window its rarest word over all documents and that word's place."""
    vocabulary = stage(windows.select(F.explode("window").alias("word")).distinct(), "vocabulary")
    counts = (docs.select(F.explode(words_of(F.col("text"))).alias("word"))
              .join(vocabulary, "word", "left_semi").groupBy("word").count())
    placed = windows.select("window", "items", F.posexplode("window").alias("place", "word"))
    rank = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "place")
    return (placed.join(counts, "word", "left").groupBy("window")
            .agg(F.min(rank).alias("prefix"), F.first("items").alias("items"))
            .select("prefix.word", "prefix.place", "window", "items"))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per row of ``docs``: words, words inside benchmark windows, items found.

    Null and empty texts have no words and are clean; repeated rows are judged
    each; items without words match nothing; an item without an id marks words
    but is not listed. Other columns are ignored.
    """
    windows = stage(with_prefix(stage(item_windows(items), "windows"), docs), "prefixes")
    # Each window that begins within a part ends within it too.
    parts = let(words_of(F.col("text")), lambda words: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(PART)),
        lambda first: F.slice(words, first, PART + WINDOW - 1)))
    # One word per benchmark window, however many documents there are. Without the
    # broadcast, every word of the documents would be shuffled along with its part.
    rare = F.broadcast(windows.select("word"))
    places = (docs.select("doc_id", text_key().alias("text_key"),
                          F.posexplode(parts).alias("k", "part"))
              .select("doc_id", "text_key", "k", "part", F.posexplode("part").alias("at", "word"))
              .join(rare, "word", "left_semi")
              .join(windows, "word")
              .withColumn("start", F.col("at") - F.col("place"))
              .where((F.col("start") >= 0) & (F.col("start") < PART))
              .where(F.slice("part", F.col("start") + 1, F.size("window")) == F.col("window")))
    found = stage(
        places.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("id_key"))
        .agg(F.collect_list(F.struct(
            (F.col("k") * PART + F.col("start")).alias("start"), F.size("window").alias("size"),
            "items")).alias("places")), "places")

    spots = F.array_distinct(F.flatten(F.transform(
        "places", lambda p: F.sequence(p["start"], p["start"] + p["size"] - 1))))
    ids = F.sort_array(F.array_distinct(F.flatten(F.transform(
        "places", lambda p: F.transform(p["items"], lambda i: i.cast("string"))))))
    hits = found.select("id", "id_key", F.size(spots).cast("long").alias("n_hit"), ids.alias("items"))
    # Null-safe, since a row without a doc_id has its places under the null key.
    return (docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"),
                        text_key().alias("text_key"))
            .join(hits, F.col("doc_id").eqNullSafe(F.col("id"))
                  & (F.col("text_key") == F.col("id_key")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"), "text_key"))


def run_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Search all stored documents for the stored benchmark items."""
    found = contamination(read_table(spark, root, "documents"),
                          read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
