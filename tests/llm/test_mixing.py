"""Raking meets its targets, and the sample follows the fitted weights."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fleetlens.llm.mixing import mix_documents, rake


def test_fitted_shares_meet_all_targets(spark):
    rng = random.Random(1)
    cells = spark.createDataFrame(
        [(s, la, t, rng.randrange(1, 10**6)) for s in "abc" for la in "xy" for t in "pqr"],
        "source string, lang string, topic string, mass bigint")
    targets = {"source": {"a": 0.5, "b": 0.3, "c": 0.2}, "lang": {"x": 0.6, "y": 0.4}, "topic": {"p": 0.2, "q": 0.2, "r": 0.6}}
    fitted = rake(cells, targets)
    for margin, shares in targets.items():
        got = {r[0]: r[1] for r in fitted.groupBy(margin).agg(F.sum("fitted")).collect()}
        assert all(abs(got[v] - share) < 0.002 * share for v, share in shares.items())


def test_sample_has_the_wanted_shares(spark):
    rows = [(i, f"w{i} " * 20, "big" if i % 10 else "small", "en") for i in range(20000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    mixed = mix_documents(docs, {"source": {"big": 0.5, "small": 0.5}}).where("sampled")
    tokens = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum("n_tokens")).collect()}
    assert abs(tokens["big"] / (tokens["big"] + tokens["small"]) - 0.5) < 0.03


def test_one_rare_row_leaves_the_sample_as_large(spark):
    rows = [(i, f"w{i} " * 60, f"s{i % 7 % 4}", "en" if i % 3 else "de") for i in range(6000)]
    rare = [(-1, "word " * 60, None, None)]

    def kept(rows):
        docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
        return mix_documents(docs).agg(F.avg("probability")).first()[0]

    alone = kept(rows)
    assert alone > 0.8
    assert abs(kept(rows + rare) - alone) < 0.01
