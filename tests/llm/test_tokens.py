"""Byte-pair ids and token counts against the tokenizer libraries, and the cache's behaviour."""

from __future__ import annotations

import os
import random
from pathlib import Path

import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from fleetlens.llm.bpe import SPLIT_PATTERN, decode, encode, merge_pairs, parse_ranks

FOLDER = Path(os.environ["TOKENIZER_DIR"])
RANKS = (FOLDER / "byte_bpe_50k.tiktoken").read_bytes()
MODEL = (FOLDER / "piece_bpe_32k.model").read_bytes()
LIBRARY = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(RANKS), special_tokens={})


def test_blanks_outside_ascii_join_the_blanks_around_them(spark):
    rng = random.Random(4)
    texts = ["a \u00a0 \u00a0 b", "\u00a0", "a\u00a0", "\u3000 ", "x\u2028 \u2028 y"]
    texts += ["".join(rng.choice("a1.é  \n\u00a0\u3000\u2028\u2003\u0085") for _ in range(n)) for n in range(200)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", encode(F.col("text"), RANKS).alias("ids"))
    for r in rows.collect():
        assert r["ids"] == LIBRARY.encode_ordinary(r["text"])


def test_very_long_piece():
    piece = "xyz" + "ab" * 20000
    assert merge_pairs(piece.encode(), parse_ranks(RANKS)) == LIBRARY.encode_ordinary(piece)
