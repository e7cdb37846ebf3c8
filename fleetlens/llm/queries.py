"""The corpus operators applied to a whole ``documents`` table: f(spark, root) -> DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import bpe, pieces
from fleetlens.llm.divergence import divergence
from fleetlens.llm.markov import score_texts
from fleetlens.llm.merkle import LEVELS, manifest, row_digest
from fleetlens.llm.mixing import mix_documents
from fleetlens.llm.near_duplicates import near_duplicates
from fleetlens.llm.order_minhash import as_text, fingerprint, likeness, with_next
from fleetlens.llm.quality import judge_quality
from fleetlens.llm.repeats import remove_repeats
from fleetlens.llm.secrets import secret_spans
from fleetlens.llm.sharding import reshard
from fleetlens.llm.storage import documents, new_folder
from fleetlens.llm.token_counts import count_tokens

LONGEST_CONTEXT = 4096


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file; the folder defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def token_counts(spark: SparkSession, root: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4096 tokens.

    ``cache`` keeps counts between runs; by default each run starts a new one.
    """
    docs = documents(spark, root)
    docs = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = count_tokens(docs, tokenizer_file("piece_bpe_32k.model"), cache or new_folder(spark, "token-counts"))
    return counted.select("row.doc_id", "row.n_bytes", "n_tokens",
                          (F.col("n_tokens") > LONGEST_CONTEXT).alias("over_limit"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of each document: counts and a digest of the known forms, and all spans."""
    found = documents(spark, root).select("doc_id", secret_spans(F.col("text")).alias("found"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"), number("entropy"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of each document and the verdict of the adaptive rules."""
    judged = judge_quality(documents(spark, root).select("doc_id", "text", "lang", "source"))
    return judged.select("row.doc_id", *[F.col("counts")[c].alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        F.col("failed").alias("base_failed"), "kept")


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE ids of each document and what they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return _digests(documents(spark, root).select("doc_id", bpe.round_trip(F.col("text"), ranks).alias("coded")))


def _digests(coded: DataFrame) -> DataFrame:
    """Number of ids, and digests of the ids and of what they decode to."""
    return coded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of each document, an end id last, and what they decode to, as digests."""
    model = tokenizer_file("piece_bpe_32k.model")
    return _digests(documents(spark, root).select("doc_id", pieces.round_trip(F.col("text"), model).alias("coded")))


def dataset_manifest(spark: SparkSession, root: str, levels: int = LEVELS) -> DataFrame:
    """Merkle manifest of the documents by language, and a check of rows against its root.

    To show that changes are found, one document in seven, by the checksum of
    its id, is presented with a character count that is off by one.
    """
    docs = documents(spark, root)

    def digest(n_chars):
        return row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")])

    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, digest(F.col("n_chars") + 1))
    leaves = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), changed.alias("presented"))
    return manifest(leaves, "doc_id", "lang", levels).select(
        "doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language are apart, and the 50 terms that mark each source most."""
    return divergence(documents(spark, root))


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Order MinHash of each document and of an edited text, and how alike they are.

    The edited text replaces the second half of a document by the beginning of
    the next document by id.
    """
    docs = documents(spark, root).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    paired = with_next(docs, "doc_id", ["text", "signatures"], ranges,
                       {"signatures": fingerprint(F.col("text"))})
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next.text", F.lit(1), half))
    paired = paired.select("doc_id", n.cast("long").alias("n_chars"), "signatures",
                           F.col("next.signatures").alias("following"), edited.alias("edited"))
    paired = paired.withColumn("changed", fingerprint(F.col("edited")))
    return paired.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("signatures")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"), likeness(F.col("signatures"), F.col("changed")).alias("near_edited"),
        likeness(F.col("signatures"), F.col("following")).alias("near_next"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each document under a hidden Markov model and under word frequencies alone.

    One document in seven, by the checksum of its id, is held out of training.
    """
    docs = documents(spark, root)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_texts(docs.select("doc_id", "text", (~held_out).alias("training")))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles; the smallest id of each is kept."""
    return near_duplicates(documents(spark, root), shingle=3, percent=85).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Sampling weight of each document for more even shares of source, language and topic, and the sample."""
    docs = documents(spark, root).select("doc_id", "text", "source", "lang")
    return mix_documents(docs).select("row.doc_id", "source", "lang", "topic", "n_tokens", "weight", "probability", "sampled")


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document covered by 200-byte strings that recur, and a digest of the rest."""
    return remove_repeats(documents(spark, root)).select(
        "doc_id", "n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Sixteen shards of near equal bytes, reached with the fewest bytes moved; written below ``target``."""
    dealt = reshard(spark, f"{root.rstrip('/')}/documents.parquet", target or new_folder(spark, "shards"), 16)
    text = F.coalesce("row.text", F.lit(""))
    return dealt.select("row.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                        F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                        F.lit(None).cast("int").alias("grown_shard"))
