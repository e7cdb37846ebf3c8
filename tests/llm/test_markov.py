"""The hidden Markov model: exact likelihoods, held-out gain and odd rows."""

from __future__ import annotations

import math
import random
from itertools import product

import numpy as np

from fleetlens.llm.markov import Model, log_likelihood, score_texts


def test_likelihood_equals_the_sum_over_all_state_paths():
    rng = np.random.default_rng(2)

    def shares(*shape):
        table = rng.random(shape)
        return table / table.sum(axis=-1, keepdims=True)

    model = Model(shares(3), shares(3, 3), shares(3, 5).T)
    sequences = [np.array([0, 4, 2, 2]), np.array([1]), np.array([3, 0, 1])]
    first = np.cumsum([0] + [len(s) for s in sequences])
    for found, s in zip(log_likelihood(np.concatenate(sequences), first, model), sequences, strict=True):
        total = sum(model.start[p[0]] * model.emit[s[0], p[0]] * math.prod(
            model.move[a, b] * model.emit[w, b] for a, b, w in zip(p[:-1], p[1:], s[1:], strict=True))
            for p in product(range(3), repeat=len(s)))
        assert math.isclose(found, math.log(total))


def test_states_learn_languages_and_help_on_held_out_texts(spark):
    rng = random.Random(4)
    languages = [[f"{name}{i}" for i in range(40)] for name in ("an", "bo", "cu")]
    texts = [" ".join(rng.choice(languages[i % 3]) for _ in range(60)) for i in range(150)]
    rows = [(i, t, i % 5 > 0) for i, t in enumerate(texts)]
    scored = score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, training boolean")).collect()
    assert len(scored) == 150
    assert {r["train_tokens"] for r in scored} == {120 * 61}
    held_out = [r for r in scored if not r["training"]]
    words = sum(r["n_tokens"] for r in held_out)
    assert sum(r["score"] - r["base_score"] for r in held_out) / words > 0.3
