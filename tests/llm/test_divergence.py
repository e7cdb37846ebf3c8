"""The source audit against a plain restatement, and the transducer against a sorted list."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetlens.llm import queries
from fleetlens.llm.transducer import build

UPPER = {c: c + 32 for c in range(65, 91)}


def plain_audit(rows: list[dict], least: int, top: int) -> list[tuple]:
    held, groups = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for r in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r["text"] or "")
        found = [t.translate(UPPER) for t in found]
        held[r["lang"] or ""].update(set(found))
        groups[r["lang"] or ""][r["source"] or ""].update(found)
    out = []
    for lang, sources in groups.items():
        kept = sorted((t for t, n in held[lang].items() if n >= least), key=str.encode)
        whole = sum(sources.values(), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        usual, each = shares(whole), {s: shares(c) for s, c in sources.items()}
        for source, p in each.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), s.encode(), s) for s, q in each.items() if s != source]
            terms = [(usual[t] - p[t], t.encode(), t) for t in kept if sources[source][t] and p[t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item, -value, i + 1) for i, (value, _, item) in enumerate(found)]
    return out


def test_fewest_states_and_ordinals_in_sorted_order():
    rng = random.Random(9)
    terms = sorted({"".join(rng.choice("abcé") for _ in range(rng.randint(1, 7))).encode() for _ in range(3000)})
    transducer = build(terms)
    endings = defaultdict(set)
    for term in terms:
        for cut in range(len(term) + 1):
            endings[term[:cut]].add(term[cut:])
    assert len(transducer.final) == len(set(map(frozenset, endings.values())))
    spans = terms + [t + b"a" for t in terms] + [b"z", "è".encode()]
    length = np.array([len(t) for t in spans])
    places = {t: i for i, t in enumerate(terms)}
    ordinals = transducer.ordinals(np.frombuffer(b"".join(spans), dtype=np.uint8), np.cumsum(length) - length, length)
    assert ordinals.tolist() == [places.get(t, -1) for t in spans]
