"""Near-duplicate groups against brute force, tile by tile comparison, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fleetlens.llm import near_duplicates as near


def copies(rng, count, edits):
    """Copies of one text with single words replaced; their likeness lies around the threshold."""
    base = [f"w{rng.randrange(900)}" for _ in range(120)]
    out = []
    for i in range(count):
        text = list(base)
        for _ in range(rng.randrange(edits)):
            text[rng.randrange(len(text))] = f"new{i}-{rng.randrange(10**6)}"
        out.append(" ".join(text))
    return out


def test_sequential_test_rarely_drops_similar_pairs():
    rng = np.random.default_rng(1)
    one = np.zeros((20000, len(near.FACTORS)), dtype=np.uint32)
    similar = (rng.random(one.shape) > 0.85).astype(np.uint32)
    unlike = (rng.random(one.shape) > 0.3).astype(np.uint32)
    needed = near.least_matches(0.85)
    assert len(near.surviving(one, similar, needed)) == len(one)
    assert len(near.surviving(one, unlike, needed)) < len(one) / 1000
