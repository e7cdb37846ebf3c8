"""Find and remove long strings that a corpus holds more than once.

This is the part of a suffix array that duplicate removal needs: suffixes are
ranked by growing prefixes, each length from the ranks of the one before, until
a suffix is unique or its prefix is as long as the threshold. Ranks are hashes,
so equal prefixes meet in a shuffle and no global order is kept.

The first round ranks 50-byte prefixes at sampled positions only. Every 200-byte
string has one sample, chosen by its content (the position of its smallest
50-byte hash), so equal strings have it at the same place. Strings whose sample
is unique are unique. Runs of strings around one sample that recur as a whole
are repeats. What is left are the edges of repeated passages: their samples are
ranked again with the 50 bytes after and before them, which leaves the positions
that may still recur, and those are ranked at the full 200 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import temporary, written
from fleetlens.llm.words import mix, text_buffers, text_slices

LENGTH = 200
SAMPLE = 50
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
KEY = ["key_a", "key_b"]
RUN = {"first": "int", "count": "int", "behind": "int", "sample": "bigint", "after": "int", "before": "int", "whole": "bigint"}


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for factor in (BASE, np.uint64(pow(int(BASE), -1, 1 << 64))):
        powers = np.full(1 << bits, factor)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


class Hashes:
    """Hashes of any substrings of some bytes."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(max(len(data).bit_length(), 22))
        self.total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * up[:len(data)], dtype=np.uint64, out=self.total[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self.total[start + length] - self.total[start]) * self.down[start])


def sampled_runs(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """Runs of positions whose ``length``-byte strings share a sample.

    Returns columns: the text, the first position in it and the number of
    positions of each run, how far behind the first its sample is, and the names
    of the sample, of the bytes after and before it, and of the whole run.
    """
    size = np.diff(offsets)
    starts = np.maximum(size - length + 1, 0)
    text = np.repeat(np.arange(len(size)), starts)
    if not len(text):
        return dict.fromkeys(("text", *RUN), text)
    position = np.arange(len(text)) + (offsets[:-1] - np.cumsum(starts) + starts)[text]
    hashes = Hashes(data)
    place_bits = np.uint64(len(data).bit_length())
    place = np.arange(len(data) - sample + 1, dtype=np.uint64)
    least = ((hashes.total[sample:] - hashes.total[:-sample]) * hashes.down[:len(place)])
    least = (mix(least) >> place_bits << place_bits) | place
    window, width = length - sample + 1, 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (window - width)], least[window - width:])
    chosen = (least[position] & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])]))
    count = np.diff(np.concatenate([first, [len(text)]]))
    begin, at = position[first], chosen[first]
    whole = mix(hashes.of(begin, count + length - 1) + mix(count.astype(np.uint64) << np.uint64(20) | (at - begin).astype(np.uint64)))
    text = text[first]
    after = hashes.of(at, np.minimum(2 * sample, offsets[text + 1] - at))
    before = hashes.of(np.maximum(at - sample, offsets[text]), at - np.maximum(at - sample, offsets[text]))
    return {"text": text, "first": begin - offsets[text], "count": count, "behind": at - begin, "sample": hashes.of(at, sample),
            "after": after >> np.uint64(32), "before": before >> np.uint64(32), "whole": whole}


def find_runs(keyed: DataFrame) -> DataFrame:
    """Runs of all texts: their text's key, place and names."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(k).to_numpy() for k in KEY]
            for begin, end, data, offsets in text_slices(batch.column("text")):
                runs = sampled_runs(data[:-8], offsets)
                text = runs.pop("text")
                yield pa.RecordBatch.from_pydict({
                    "key_a": keys[0][begin:end][text], "key_b": keys[1][begin:end][text],
                    **{name: runs[name].astype(np.int32 if kind == "int" else np.int64) for name, kind in RUN.items()}})

    return keyed.mapInArrow(scan, "key_a bigint, key_b bigint, " + ", ".join(f"{n} {t}" for n, t in RUN.items()))


def ranked_positions(texts: DataFrame) -> DataFrame:
    """Every position of the ``runs`` of ``texts`` with the rank of its 200 bytes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("runs")
            for row, data in enumerate(_each_text(batch.column("text"))):
                own = runs[row].values
                first, count = own.field("first").to_numpy().astype(np.int64), own.field("count").to_numpy()
                place = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                hashes = Hashes(data)
                yield pa.RecordBatch.from_pydict({
                    "key_a": np.full(len(place), batch.column("key_a")[row].as_py()),
                    "key_b": np.full(len(place), batch.column("key_b")[row].as_py()),
                    "place": place.astype(np.int32), "settled": np.repeat(own.field("settled").to_numpy(zero_copy_only=False), count),
                    "rank": hashes.of(place, LENGTH).view(np.int64)})

    return texts.mapInArrow(scan, "key_a bigint, key_b bigint, place int, settled boolean, rank bigint")


def _each_text(texts: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of one text after the other."""
    data, offsets = text_buffers(texts)
    return (data[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True))


def open_edges(blocks: DataFrame) -> DataFrame:
    """Positions that may recur although their run does not, from the distinct runs of every sample.

    A string holds its sample and 150 bytes more. If the sample with its next 50
    bytes is unique, only strings with over 100 bytes before it are left; if it
    is unique with the 50 bytes before it, only those with under 50.
    """
    several = blocks.groupBy("sample").agg(F.count("*").alias("kinds")).where("kinds > 1").select("sample")
    edges = blocks.join(several, "sample", "left_semi")
    for side in ("after", "before"):
        shared = edges.groupBy("sample", side).agg((F.count("*") > 1).alias(f"{side}_recurs"))
        edges = edges.join(shared, ["sample", side])
    at = F.col("first") + F.col("behind")
    low = F.when(F.col("before_recurs"), F.col("first")).otherwise(F.greatest("first", at - SAMPLE + 1))
    last = F.col("first") + F.col("count") - 1
    high = F.when(F.col("after_recurs"), last).otherwise(F.least(last, at - (LENGTH - 2 * SAMPLE) - 1))
    return edges.select(*KEY, low.alias("first"), (high - low + 1).alias("count"),
                        (F.col("times") > 1).alias("settled")).where("count > 0")


def repeated_spans(keyed: DataFrame) -> DataFrame:
    """Spans of bytes covered by repeated strings, as an array ``spans`` for each text key that has some."""
    with temporary(find_runs(keyed), "repeats-runs") as found:
        recurring = written(found.groupBy("sample").agg(F.count("*").alias("n")).where("n > 1").select("sample"), "repeats-samples")
        runs = written(found.join(recurring, "sample", "left_semi"), "repeats-open-runs")
    blocks = written(runs.groupBy("sample", "whole").agg(  # all columns come from the same run
        F.count("*").alias("times"), *[F.first(c).alias(c) for c in (*KEY, "first", "count", "behind", "after", "before")]),
        "repeats-blocks")
    again = runs.join(blocks.where("times > 1").select("sample", "whole"), ["sample", "whole"], "left_semi")
    settled = written(again.select(  # copies of a text share its key, and so one set of spans
        *KEY, F.col("first").alias("start"), (F.col("first") + F.col("count") + LENGTH - 1).alias("end")).distinct(),
        "repeats-settled")
    edges = written(open_edges(blocks).groupBy(*KEY).agg(F.collect_list(F.struct("first", "count", "settled")).alias("runs")),
                    "repeats-edges")
    with temporary(ranked_positions(keyed.join(edges, KEY)), "repeats-positions") as positions:
        ranks = written(positions.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank"), "repeats-ranks")
        single = written(positions.where("not settled").join(ranks, "rank", "left_semi").select(
            *KEY, F.col("place").alias("start"), (F.col("place") + LENGTH).alias("end")), "repeats-single")
    return settled.union(single).groupBy(*KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))


def cut_spans(text: Column, spans: Column) -> Column:
    """A text's bytes without the given spans: struct of ``kept``, ``n_removed`` and ``n_spans`` (joined spans)."""

    @F.arrow_udf("struct<kept:binary,n_removed:bigint,n_spans:bigint>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        kept, removed, runs = [], [], []
        for row, data in enumerate(_each_text(texts)):
            change = np.zeros(len(data) + 1, dtype=np.int64)
            if found[row].is_valid:
                np.add.at(change, found[row].values.field("start").to_numpy(), 1)
                np.add.at(change, found[row].values.field("end").to_numpy(), -1)
            inside = np.cumsum(change[:-1]) > 0
            kept.append(data[~inside].tobytes())
            removed.append(int(inside.sum()))
            runs.append(int(inside[:1].sum() + (inside[1:] & ~inside[:-1]).sum()))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
            names=["kept", "n_removed", "n_spans"])

    return cut(text, spans)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove from every text the bytes that repeated 200-byte strings cover, all copies alike.

    ``docs`` has ``doc_id`` and ``text``. Strings do not cross texts, may overlap
    and may recur in their own text. Per row: ``doc_id``, ``n_bytes`` and
    ``cut`` (see ``cut_spans``). A null text is empty; a repeated row repeats its
    whole text; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("key_a"), F.xxhash64(F.lit(1), text).alias("key_b"))
    spans = written(repeated_spans(keyed.select(*KEY, "text")), "repeats-spans")
    return keyed.join(spans, KEY, "left").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), cut_spans(F.col("text"), F.col("spans")).alias("cut"))
