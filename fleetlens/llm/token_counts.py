"""Token counts through a cache keyed by content and tokenizer digests.

Counting tokens is slow and corpora repeat themselves, within one table and
from one run to the next. Counts are therefore stored under the digest of the
normalised text and the digest of the tokenizer file; only texts that no stored
count matches are encoded, each distinct one once, and appended to the cache.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens bigint"


@lru_cache(maxsize=2)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def encoded_length(text: Column, model: bytes) -> Column:
    """Number of ids that the sentencepiece model gives for a text, without begin and end tokens."""

    @F.arrow_udf("bigint")
    def length(texts: pa.Array) -> pa.Array:
        encode = _processor(model).encode
        return pa.array([len(encode(t.as_py() or "", num_threads=1)) for t in texts], type=pa.int64())

    return length(text)


def normalised(text: Column) -> Column:
    """Texts that are equal after this have the same count; null is the empty text."""
    return F.coalesce(text.cast("string"), F.lit(""))


def count_tokens(docs: DataFrame, model: bytes, cache: str, text: str = "text") -> DataFrame:
    """Count the tokens of every text of ``docs``.

    Returns ``row`` (the columns of docs without the text) and ``n_tokens``,
    one row for each row of docs, repeated rows included. ``cache`` is the
    folder of a Parquet table of counts, made if missing; its rows are read, and
    missing counts appended. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    tokenizer = hashlib.sha256(model).hexdigest()
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)

    def stored() -> DataFrame:
        table = spark.read.schema(CACHE_SCHEMA).parquet(cache)
        return (table.where(F.col("tokenizer") == tokenizer)
                .groupBy("content").agg(F.min("n_tokens").alias("n_tokens")))

    content = normalised(docs[text])
    digest = F.unhex(F.sha2(content, 256))
    distinct = docs.select(digest.alias("content"), content.alias("text")).groupBy("content").agg(
        F.first("text").alias("text"))
    misses = distinct.join(stored(), "content", "left_anti")
    (misses.select("content", F.lit(tokenizer).alias("tokenizer"), encoded_length(F.col("text"), model).alias("n_tokens"))
     .write.mode("append").parquet(cache))
    rows = docs.select(digest.alias("content"), F.struct(*[docs[c] for c in docs.columns if c != text]).alias("row"))
    return rows.join(stored(), "content").select("row", "n_tokens")
