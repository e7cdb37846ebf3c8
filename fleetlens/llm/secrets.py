"""Secret scan: known credential forms, and unusual randomness in candidate strings.

Known forms are assignments to names such as ``password``, access key ids and
long hexadecimal strings. Other secrets are found by entropy: over every long
string of one character class a window slides by one character at a time, its
character counts and Shannon entropy are updated in constant time. One window
above the limit of the class makes the whole string a secret, so that no part of
it stays in the text. An allow list suppresses harmless strings of that second
kind only.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Known forms in the order in which spans of one start are listed:
# (kind, pattern, group whose length counts, least length).
KNOWN_FORMS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)


class CharacterClass(NamedTuple):
    """Strings of one alphabet, and the entropy from which a window of them is suspicious."""

    pattern: re.Pattern[str]
    window: int
    bits: float


# About 98 of 100 random strings of 20 characters reach these limits, and nearly
# all longer ones. Words run together often do too; the allow list knows them by
# their form.
CHARACTER_CLASSES = (
    CharacterClass(re.compile(r"[0-9A-Fa-f]{20,}"), 20, 2.9),
    CharacterClass(re.compile(r"[0-9a-z]{20,}"), 20, 3.4),
    CharacterClass(re.compile(r"[0-9A-Z]{20,}"), 20, 3.3),
    CharacterClass(re.compile(r"[0-9A-Za-z]{20,}"), 20, 3.6),
    CharacterClass(re.compile(r"[0-9A-Za-z+/_=-]{20,}"), 20, 3.7),
)

UUID = r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
# Words with numbers only at their ends, as in paths and names: /2019/05/SomeTitle_part2.
WORDS = (rf"(?:[+/_=-]++|{UUID}(?![0-9A-Za-z])|\d++(?![A-Za-z])|[A-Z]*+[a-z]{{2,}}+|[A-Z]{{2,}}+(?![a-z])"
         r"|[A-Za-z](?![0-9A-Za-z]))*+")
# Strings that look random and are not secret: plain numbers, UUIDs, documented
# example keys, strings without any digit, and words.
ALLOWED = (r"\d+", UUID, r".*EXAMPLE.*", r"[^0-9]*", WORDS)

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
SPANS = "array<struct<kind:string,start:int,end:int>>"


def random_stretches(string: str, window: int, bits: float) -> Iterator[tuple[int, int]]:
    """Joined windows of ``string`` whose Shannon entropy is at least ``bits``."""
    weight = [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    most = window * (math.log2(window) - bits) + 1e-9
    counts: Counter[str] = Counter()
    total, begin, end = 0.0, -1, -1
    for i, new in enumerate(string):
        n = counts[new]
        total += weight[n + 1] - weight[n]
        counts[new] = n + 1
        if i + 1 < window:
            continue
        if total <= most:
            if begin >= 0 and i + 1 - window > end:
                yield begin, end
                begin = -1
            begin, end = (i + 1 - window if begin < 0 else begin), i + 1
        old = string[i + 1 - window]
        n = counts[old]
        total -= weight[n] - weight[n - 1]
        counts[old] = n - 1
    if begin >= 0:
        yield begin, end


def find_secrets(text: str, allowed: re.Pattern[str],
                 classes: Sequence[CharacterClass] = CHARACTER_CLASSES) -> list[tuple[int, int, int]]:
    """Spans (start, rank of the kind, end) of one text in code points."""
    spans = [(m.start(), rank, m.end()) for rank, (_, pattern, group, least) in enumerate(KNOWN_FORMS)
             for m in pattern.finditer(text) if len(m[group]) >= least]
    known, found = list(spans), []
    for kind in classes:
        for m in kind.pattern.finditer(text):
            if not allowed.fullmatch(m[0]) and any(random_stretches(m[0], kind.window, kind.bits)):
                found.append(m.span())
    spans += [(begin, len(KNOWN_FORMS), end) for begin, end in _joined(found)
              if not any(a <= begin and end <= b for a, _, b in known)]
    return sorted(spans)


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping spans joined."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((begin, end))
    return out


def secret_spans(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """Secrets of a text column as an array of (kind, start, end).

    Kinds are ``assign``, ``access``, ``hex`` and ``entropy``; positions are
    code points, the end exclusive; spans are ordered by start, then kind. A
    null or empty text has none. An entropy span inside a known one is left out.
    """
    kinds = [kind for kind, *_ in KNOWN_FORMS] + ["entropy"]
    allow = "|".join(f"(?:{p})" for p in allowed) or r"(?!)"

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        pattern = re.compile(allow, re.DOTALL)
        return pa.array(([{"kind": kinds[rank], "start": begin, "end": end}
                          for begin, rank, end in find_secrets(t.as_py() or "", pattern)] for t in texts),
                        type=pa.list_(SPAN))

    return scan(text)


def without_spans(text: str, spans: list[tuple[int, int]], mark: str) -> str:
    """The text with every span replaced by ``mark``; overlapping spans become one mark."""
    parts, at = [], 0
    for begin, end in _joined(spans):
        parts += [text[at:begin], mark]
        at = end
    return "".join([*parts, text[at:]])


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one mark.

    A text without spans, null included, is returned as it is.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), found.to_pylist(), strict=True)
        return pa.array([without_spans(t, [(s["start"], s["end"]) for s in spans], mark) if t and spans else t
                         for t, spans in rows], type=pa.string())

    return cut(text, spans)


def redact_secrets(text: Column, allowed: Sequence[str] = ALLOWED, mark: str = "[secret]") -> Column:
    """``redact`` of a text's own ``secret_spans``, found and replaced in one go."""
    allow = "|".join(f"(?:{p})" for p in allowed) or r"(?!)"

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        pattern, out = re.compile(allow, re.DOTALL), []
        for text in texts:
            text = text.as_py()
            spans = [(begin, end) for begin, _, end in find_secrets(text or "", pattern)]
            out.append(without_spans(text, spans, mark) if spans else text)
        return pa.array(out, type=pa.string())

    return clean(text)
