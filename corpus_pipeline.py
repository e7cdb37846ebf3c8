"""Prepare a documents table for training: filter, deduplicate, redact, mix and encode.

Each stage is a function (spark, docs, root) -> DataFrame over what the stage
before it kept. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import secrets
from fleetlens.llm.bpe import round_trip
from fleetlens.llm.mixing import mix_documents
from fleetlens.llm.near_duplicates import near_duplicates
from fleetlens.llm.quality import judge_quality
from fleetlens.llm.queries import tokenizer_file
from fleetlens.llm.storage import documents, written


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts do not."""
    return judge_quality(docs).where("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near-duplicates, the one with the smallest id; repeated rows once."""
    kept = near_duplicates(docs).where("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")).distinct()
    rows = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"),
                       F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    one = rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("key") == F.col("kept_key")), "left_semi")
    return one.dropDuplicates(["id", "key"]).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark; null and empty texts and repeated rows stay."""
    clean = docs.withColumn("text", secrets.redact_secrets(F.col("text")))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_targets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A sample whose tokens are spread more evenly over sources, languages and topics.

    Rows are drawn one by one, repeated ones too; an empty table stays empty.
    """
    return mix_documents(docs).where("sampled").select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again; a null text has none."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"),
                        round_trip(F.col("text"), ranks).alias("coded"))
    return coded.select("doc_id", "lang", "source", F.size("coded.ids").cast("long").alias("n_tokens"), "coded.ids",
                        (F.col("coded.decoded") == F.col("text").cast("binary")).alias("restored"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("secret scan", redact_secrets),
    ("mixing", mix_to_targets),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; each one's result is written and read again."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
