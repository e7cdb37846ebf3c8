"""Secret spans against the plain rules, and the entropy window against its definition."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from fleetlens.llm.secrets import random_stretches, redact, secret_spans

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def known(text):
    text = text or ""
    found = [("assign", m.start(), m.end()) for m in re.finditer(ASSIGN, text, re.ASCII) if len(m[1]) >= 6]
    found += [("access", m.start(), m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return found + [("hex", m.start(), m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]


def test_short_assignment_hides_what_it_consumed(spark):
    # Made-up text: the first match is too short and covers the second name.
    row = spark.createDataFrame([("secret=token:abcdefgh",)], "text string").select(secret_spans(F.col("text"))).first()
    assert row[0] == []


def test_entropy_windows_equal_their_definition():
    string, window, bits = "aaaaaaaabcdefgh1234567zzzzzzzzzz0918273645kjhgfd", 12, 3.2

    def entropy(part):
        return -sum(n / window * math.log2(n / window) for n in Counter(part).values())

    covered = {j for i in range(len(string) - window + 1) if entropy(string[i:i + window]) >= bits - 1e-12
               for j in range(i, i + window)}
    assert {j for a, b in random_stretches(string, window, bits) for j in range(a, b)} == covered


def test_random_string_is_found_allowed_string_is_not(spark):
    # Made-up strings: a random one, a UUID and a run of words.
    texts = ["see Zx9Qw7Er5Ty3Ui1Op0Lk8Jh6 now", "see 0b1c2d3e-4f5a-6b7c-8d9e-0f1a2b3c4d5e now", "see thequickbrownfoxjumpsover now"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", secret_spans(F.col("text")).alias("s")).select("*", redact(F.col("text"), F.col("s")).alias("clean"))
    clean = {r["text"]: r["clean"] for r in rows.collect()}
    assert [clean[t] for t in texts] == ["see [secret] now", *texts[1:]]


def test_random_strings_are_covered_whole(spark):
    # Made-up credentials: random strings of several alphabets and lengths.
    rng = random.Random(9)
    small, large, digits = string.ascii_lowercase, string.ascii_uppercase, string.digits
    alphabets = [small + digits, large + digits, large + "234567", small + large + digits, small + large + digits + "+/"]
    rows = [(a, n, "see " + "".join(rng.choice(alphabet) for _ in range(n)) + " now")
            for a, alphabet in enumerate(alphabets) for n in (20, 32, 40) for _ in range(400)]
    clean = redact(F.col("text"), secret_spans(F.col("text")))
    found = spark.createDataFrame(rows, "alphabet int, length int, text string").groupBy("alphabet", "length").agg(
        F.avg((clean == "see [secret] now").cast("int")).alias("whole")).collect()
    assert len(found) == 15
    assert all(r["whole"] >= (0.9 if r["length"] == 20 else 0.98) for r in found), found


def test_words_with_numbers_are_not_secret(spark):
    texts = ["/2019/05/the-quick-brown-fox-jumps", "thequickbrownfoxjumps2019", "QuickBrownFoxJumpsOver7",
             "/item/0b1c2d3e-4f5a-6b7c-8d9e-0f1a2b3c4d5e/view_2"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(secret_spans(F.col("text")).alias("s")).collect()
    assert [r["s"] for r in rows] == [[]] * len(texts)


def test_empty_table(no_documents):
    assert no_documents.select(secret_spans(F.col("text"))).count() == 0
