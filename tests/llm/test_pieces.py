"""SentencePiece ids and decoded texts against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from fleetlens.llm import queries
from fleetlens.llm.pieces import PieceModel, decode, decode_ids, encode, encode_texts, round_trip

MODEL = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
LIBRARY = sentencepiece.SentencePieceProcessor(model_proto=MODEL)


def small_model(rng: random.Random) -> bytes:
    """A made-up vocabulary over three letters whose scores follow no order and often tie."""
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 2, True
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces = "identity", False
    words = {"".join(rng.choice("abc") for _ in range(rng.randint(2, 4))) for _ in range(25)}
    pieces = [("<unk>", 2), ("<s>", 3), ("</s>", 3), *[(f"<0x{i:02X}>", 6) for i in range(256)],
              *[(w, 1) for w in sorted(words | set("abc▁"))]]
    for text, kind in pieces:
        model.pieces.add(piece=text, type=kind, score=-rng.randint(1, 15) if len(text) > 1 and kind == 1 else -99)
    return model.SerializeToString()


def test_any_order_of_scores_merges_as_the_library_does():
    rng = random.Random(6)
    for _ in range(60):
        proto = small_model(rng)
        library = sentencepiece.SentencePieceProcessor(model_proto=proto)
        texts = ["".join(rng.choice("aaabbc ") for _ in range(rng.randint(1, 60))) for _ in range(40)]
        ids, = encode_texts(pa.array(texts), PieceModel(proto))
        assert ids.to_pylist() == library.encode(texts)


def test_text_longer_than_a_slice_and_long_word():
    rng = random.Random(7)
    texts = ["short", "the end of a line " * 300_000, "".join(rng.choice("etaoinETAOIN0123+/") for _ in range(200_000)), "x"]
    model = PieceModel(MODEL)
    ids = pa.concat_arrays(encode_texts(pa.array(texts), model))
    assert ids.to_pylist() == LIBRARY.encode(texts)
    assert [t.decode() for part in decode_ids(ids, model) for t in part.to_pylist()] == texts


def test_other_normalisers_are_refused():
    model = sentencepiece_model_pb2.ModelProto.FromString(MODEL)
    model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError):
        PieceModel(model.SerializeToString())
