"""Quality rules whose thresholds adapt to each language and source.

Counts per text come from a vectorized scan. Rates made of them are summarized
per language and source in quantile sketches, which count texts in logarithmic
bins: they merge by addition and give the same result in every run. A text is
rejected when a rate lies far outside what is usual for its own group. The fewer
texts a group has, the more the merged sketches of its language count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import written
from fleetlens.llm.words import Words, find_words, hash_runs, hash_spans, mix, sums_by_document, text_slices

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
WINDOW = 8
BINS = 200  # bins for each factor of e, so rates are told apart to half a percent

# Rates that are judged: the expression, whether low values are suspicious too,
# and the least distance from the median that may count as unusual. A text without
# words has no rates; Spark may compute them for it all the same.
RATES = {
    "word_length": (lambda c: F.try_divide(c["word_chars"], c["n_words"]), True, 3.0),
    "symbols": (lambda c: F.try_divide(c["n_symbols"], c["n_words"]), False, 0.3),
    "repeated_lines": (lambda c: F.try_divide(c["n_dup_lines"], c["n_lines"]), False, 0.5),
    "repeated_words": (lambda c: F.try_divide(c["n_repeat_words"], c["n_words"]), False, 0.2),
}


def repeated_words(words: Words, hashes: np.ndarray, n: int = WINDOW) -> np.ndarray:
    """Flags of the words inside ``n``-word windows that their own text holds twice or more."""
    doc = words.doc
    window = hash_runs(hashes, n)
    whole = doc[:len(window)] == doc[n - 1:n - 1 + len(window)]
    key = mix(window ^ mix(doc[:len(window)].astype(np.uint64) + np.uint64(1)))
    ordered = np.sort(key[whole])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    change = np.zeros(len(hashes) + 1, dtype=np.int32)
    if len(twice):
        at = np.minimum(np.searchsorted(twice, key), len(twice) - 1)
        begin = np.flatnonzero((twice[at] == key) & whole)
        change[begin] += 1
        change[begin + n] -= 1
    return np.cumsum(change[:-1]) > 0


def repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines that hold a word, and those of them equal to an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def count_text(text: Column) -> Column:
    """Counts of a text column as one struct; all are 0 for a null or empty text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_lines`` (with a word), ``n_dup_lines`` (equal to an
    earlier line), ``n_repeat_words`` (inside repeated eight-word windows).
    """

    @F.arrow_udf(f"struct<{','.join(f'{c}:bigint' for c in COUNTS)}>")
    def counts(texts: pa.Array) -> pa.Array:
        parts = [np.zeros((0, len(COUNTS)), dtype=np.int64)]
        for _, _, data, offsets in text_slices(texts):
            words = find_words(data, offsets)
            edge = np.concatenate([words.start, [len(data)]])
            letters = np.zeros(len(data) + 1, dtype=np.int32)
            np.cumsum((data & 0xC0) != 0x80, out=letters[1:])
            per_word = letters[words.start + words.length] - letters[words.start]
            raw = data[:-8].tobytes()
            lines = np.array([repeated_lines(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
            repeated = repeated_words(words, hash_spans(data, words.start, words.length))
            parts.append(np.column_stack([
                np.diff(words.first), _sums(per_word, words.first), sums_by_document(SYMBOLS[data], offsets),
                lines, sums_by_document(repeated, words.first)]))
        return pa.StructArray.from_arrays(list(map(pa.array, np.concatenate(parts).T)), names=list(COUNTS))

    # Not to be repeated: Spark would count again for a filter on the verdict, in a second Python worker.
    return counts.asNondeterministic()(text)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def failed_basics(counts: Column) -> Column:
    """Texts of under 20 words, or with over 30 % of their words in repeated windows."""
    return (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])


def percentiles(sketches: DataFrame, group: list[str], name: str) -> DataFrame:
    """Texts and 5th, 50th and 95th percentile of every rate of each group, as struct ``name``."""
    rate = Window.partitionBy(*group, "rate")
    bins = sketches.groupBy(*group, "rate", "bin").agg(F.sum("n").alias("n")).withColumns({
        "below": F.sum("n").over(rate.orderBy("bin")), "texts": F.sum("n").over(rate)})
    found = bins.groupBy(*group, "rate").agg(F.first("texts").alias("texts"), F.struct(*[
        F.expm1(F.min(F.when(F.col("below") >= q * F.col("texts"), F.col("bin"))) / BINS).alias(side)
        for side, q in (("low", 0.05), ("middle", 0.5), ("high", 0.95))]).alias("at"))
    return found.groupBy(*group).agg(F.struct(F.max("texts").alias("texts"), *[
        F.max(F.when(F.col("rate") == r, F.col("at"))).alias(r) for r in RATES]).alias(name))


def usual_ranges(counted: DataFrame, reach: float = 3.0, least_texts: int = 200) -> DataFrame:
    """Accepted range of every rate per ``lang`` and ``source``.

    ``counted`` has the columns ``lang``, ``source`` (strings without nulls) and
    ``counts``. A range reaches from the median to ``reach`` times the distance
    of the 5th and 95th percentile, and at least the rate's own tolerance. The
    percentiles of a group under ``least_texts`` texts are a mean of its own and
    its language's; its own weigh as much as it has of that number.
    """
    rates = F.array(*[F.struct(F.lit(name).alias("rate"), F.round(F.log1p(rate(F.col("counts"))) * BINS).cast("int").alias("bin"))
                      for name, (rate, _, _) in RATES.items()])
    texts = counted.where(~failed_basics(F.col("counts"))).select("lang", "source", F.inline(rates))
    sketches = written(texts.groupBy("lang", "source", "rate", "bin").agg(F.count("*").alias("n")), "quality-sketches")
    joined = percentiles(sketches, ["lang", "source"], "own").join(percentiles(sketches, ["lang"], "all"), "lang")
    weight = F.least(F.col("own.texts") / F.lit(max(least_texts, 1)), F.lit(1.0))

    def limits(name: str) -> Column:
        _, both_sides, tolerance = RATES[name]
        low, middle, high = (weight * F.col(f"own.{name}.{at}") + (1 - weight) * F.col(f"all.{name}.{at}") for at in ("low", "middle", "high"))
        down = middle - F.greatest(reach * (middle - low), F.lit(tolerance)) if both_sides else F.lit(float("-inf"))
        up = middle + F.greatest(reach * (high - middle), F.lit(tolerance))
        return F.struct(down.alias("low"), up.alias("high")).alias(name)

    return written(joined.select("lang", "source", *map(limits, RATES)), "quality-ranges")


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  reach: float = 3.0, least_texts: int = 200) -> DataFrame:
    """Judge every row of ``docs``: columns ``row`` (all columns of docs), ``counts``, ``failed`` and ``kept``.

    ``failed`` marks texts that break the basic rules (null and empty texts do);
    ``kept`` is false for them and for texts outside the usual ranges of their
    language and source. Rows without language or source form groups of their
    own. Repeated rows are judged alike; an empty table gives an empty result.
    """
    counted = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"), count_text(docs[text].cast("string")).alias("counts"),
        *[F.coalesce(docs[c].cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"))])
    ranges = usual_ranges(counted.select("lang", "source", "counts"), reach, least_texts)
    usual = F.lit(True)
    for name, (rate, _, _) in RATES.items():
        value = rate(F.col("counts"))
        usual &= F.coalesce((value >= F.col(name)["low"]) & (value <= F.col(name)["high"]), F.lit(True))
    failed = failed_basics(F.col("counts"))
    return counted.join(ranges, ["lang", "source"], "left").select(
        "row", "counts", failed.alias("failed"), (~failed & usual).alias("kept"))
