"""Order MinHash: equal texts agree, edits and moves lower the likeness, neighbours follow the order."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fleetlens.llm.order_minhash import fingerprint, likeness, with_next


def test_likeness_follows_edits_and_order(spark):
    rng = random.Random(5)
    words = [f"w{rng.randrange(5000)}" for _ in range(2000)]
    edited = [f"new{i}" if i % 40 == 0 else w for i, w in enumerate(words)]
    blocks = [words[i:i + 20] for i in range(0, 2000, 20)]
    rng.shuffle(blocks)
    other = [f"w{rng.randrange(5000)}" for _ in range(2000)]
    base = " ".join(words)
    rows = [(name, base, " ".join(t)) for name, t in (
        ("same", words), ("edited", edited), ("moved", sum(blocks, [])), ("other", other))]
    near = {r[0]: r[1] for r in spark.createDataFrame(rows, "name string, a string, b string").select(
        "name", likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()}
    assert near["same"] == 1.0
    assert near["edited"] > near["moved"] > near["other"]
    assert near["other"] < 0.1


def test_repeats_are_numbered(spark):
    rows = [("a b c " * 10, "a b c " * 10), ("a b c " * 10, "a b c " * 400)]
    same, longer = (r[0] for r in spark.createDataFrame(rows, "a string, b string").select(
        likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect())
    assert same == 1.0
    assert longer < 0.5


def test_every_row_meets_the_next_one(spark):
    for n in (1, 2, 37):
        rows = spark.createDataFrame([(i * i, f"t{i}") for i in range(n)], "doc_id bigint, text string").repartition(3)
        pairs = {r["text"]: r["next"]["text"] for r in with_next(rows, "doc_id", ["text"], 5).collect()}
        assert pairs == {f"t{i}": f"t{(i + 1) % n}" for i in range(n)}
