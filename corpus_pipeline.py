"""From raw documents to packed training windows, stage by stage.

Each stage reads the documents that the stage before kept, and applies its
decisions: rejected, repeated, contaminated and leaky text goes, the rest is
packed. ``run`` stores every stage's result in the session's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm import decontaminate, near_duplicates, packing, quality, secrets
from pregao.llm.staging import stage, text_key
from pregao.session import scratch_path
from pregao.sources.tables import read_table

MASK = "[secret]"


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of ``docs`` that ``chosen`` holds, by doc_id (null counts as one) and text."""
    chosen = chosen.select(F.col("doc_id").alias("chosen_id"), F.col("text_key").alias("chosen_key"))
    return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["chosen_id"])
                     & (text_key() == chosen["chosen_key"]), "left_semi")


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return _only(docs, quality.judge(docs).where("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of similar ones."""
    heads = near_duplicates.similar_documents(docs).where("head")
    return _only(docs, heads).dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontaminate.contamination(docs, read_table(spark, root, "benchmark"))
    return _only(docs, found.where("n_hit = 0"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace every secret by a mask; all documents stay."""
    found = secrets.scan(docs, scratch_path(spark, "ledger")).where(F.size("spans") > 0)
    found = found.select(F.col("doc_id").alias("secret_id"), F.col("spans").alias("secret_spans"),
                         F.col("blob").alias("secret_blob")).dropDuplicates(["secret_id", "secret_blob"])
    text = docs["text"]

    def cut(done: Column, span: Column) -> Column:
        """Copy up to the span and mask it; a span inside the last one adds nothing."""
        gap = F.substring(text, done["end"] + 1, span["start"] - done["end"])
        return F.when(span["start"] < done["end"], F.struct(
            done["text"].alias("text"), F.greatest(done["end"], span["end"]).alias("end"))
        ).otherwise(F.struct(F.concat(done["text"], gap, F.lit(MASK)).alias("text"),
                             span["end"].alias("end")))

    begin = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    masked = F.aggregate(found["secret_spans"], begin, cut, lambda done: F.concat(
        done["text"], F.substring(text, done["end"] + 1, F.length(text))))
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["secret_id"])
                       & (secrets.blob_of(text) == found["secret_blob"]), "left")
    out = joined.select([F.coalesce(masked, text).alias("text") if c == "text" else docs[c]
                         for c in docs.columns])
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in out.columns else out


def pack_windows(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize and pack what is left; the tokenizer's folder is ``TOKENIZER_DIR``."""
    return packing.pack(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("quality rules", keep_good_documents),
    ("similar documents", keep_one_of_each_group),
    ("benchmark passages", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, root, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, root), name.replace(" ", "-"))
    return docs
