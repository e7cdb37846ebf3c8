"""Quality counts against plain loops, and verdicts that follow each group's own habits."""

from __future__ import annotations

import random

from fleetlens.llm.quality import count_text, judge_quality, usual_ranges

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_texts_without_words_are_rejected_among_others(spark):
    texts = ["", None, " \n\t", " ".join(map(str, range(40)))]
    docs = spark.createDataFrame([(i, text, "en", "web") for i, text in enumerate(texts)], "doc_id bigint, text string, lang string, source string")
    verdicts = judge_quality(docs).select("row.doc_id", "failed", "kept").collect()
    assert {tuple(r) for r in verdicts} == {(0, True, False), (1, True, False), (2, True, False), (3, False, True)}


def test_thresholds_adapt_to_the_source(spark):
    # Source "code" always has many symbols; in source "prose" the same text is unusual.
    rng = random.Random(7)

    def text(symbols):
        words = [rng.choice(["alpha", "beta", "gamma", "delta", "omega"]) + str(rng.randrange(99)) for _ in range(60)]
        return " ".join(w + "|" * (i < symbols) for i, w in enumerate(words))

    rows = [(i, text(rng.randrange(30, 40)), "en", "code") for i in range(300)]
    rows += [(1000 + i, text(rng.randrange(2)), "en", "prose") for i in range(300)]
    rows += [(5000, text(35), "en", "prose"), (5001, text(35), "en", "code")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(docs).select("row.doc_id", "kept").collect()}
    assert not kept.pop(5000)
    assert all(kept.values())


def test_one_text_less_does_not_change_the_verdicts_of_a_source(spark):
    def text(i, sign):
        return " ".join(f"word{i * j % 97}{sign}" for j in range(1, 41))

    prose = [(i, text(i, ""), "en", "prose") for i in range(1000)]
    for size in (19, 20):
        rows = prose + [(5000 + i, text(i, "|"), "en", "tables") for i in range(1, size + 1)]
        docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
        judged = judge_quality(docs, least_texts=20).where("row.source = 'tables' and not failed")
        assert judged.count() > 15 and judged.where("not kept").count() == 0


def test_ranges_are_the_same_in_every_run_and_order(spark):
    rng = random.Random(9)
    rows = [(i, " ".join("w" * rng.randint(1, 12) for _ in range(rng.randint(20, 60))), "en", f"s{i % 3}") for i in range(2000)]
    verdicts = []
    for parts in (1, 7):
        rng.shuffle(rows)
        docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").repartition(parts)
        counted = docs.select("lang", "source", count_text(docs["text"]).alias("counts"))
        verdicts.append(sorted(map(repr, usual_ranges(counted).collect())))
    assert len(verdicts[0]) == 3 and verdicts[0] == verdicts[1]
