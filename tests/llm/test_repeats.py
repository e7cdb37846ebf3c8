"""Removal of repeated strings against brute force."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from fleetlens.llm.repeats import LENGTH, remove_repeats, repeated_spans


def brute(texts):
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i:i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        inside = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if times[d[i:i + LENGTH]] > 1:
                inside[i:i + LENGTH] = b"\1" * LENGTH
        out.append((bytes(b for b, cut in zip(d, inside, strict=True) if not cut), sum(inside),
                    len([x for x in inside.split(b"\0") if x])))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(11)

    def text(n):
        return "".join(rng.choice("abcdefgh é") for _ in range(n))

    passage, edited = text(700), text(900)
    texts = ["", None, "short", text(500), text(500) + passage + text(90), passage[100:420] + text(300), passage,
             text(30) + passage[:199] + text(30), "ab" * 300, "z" * 450, text(300) * 3]
    texts += [edited[:i] + "#" + edited[i:] for i in range(0, 900, 130)] + [texts[3]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    found = {r["doc_id"]: r for r in remove_repeats(docs).collect()}
    for i, (kept, removed, spans) in enumerate(brute(texts)):
        assert (bytes(found[i]["cut"]["kept"]), found[i]["cut"]["n_removed"], found[i]["cut"]["n_spans"]) == (kept, removed, spans)


def test_copies_of_a_text_share_one_set_of_spans(spark):
    rng = random.Random(12)
    text = "".join(rng.choice("abcdefgh é") for _ in range(3000))
    docs = spark.createDataFrame([(text,)] * 40, "text string").repartition(3)
    keyed = docs.select(F.xxhash64("text").alias("key_a"), F.lit(0).cast("bigint").alias("key_b"), "text")
    spans = [tuple(s) for r in repeated_spans(keyed).collect() for s in r["spans"]]
    assert spans and len(spans) == len(set(spans))
    assert {i for a, b in spans for i in range(a, b)} == set(range(len(text.encode())))
