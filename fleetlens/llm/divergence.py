"""How the sources of each language differ in the words they use.

Terms are runs of letters; everything outside ASCII counts as a letter. A
language keeps the terms that enough of its documents hold. The kept terms are
built into transducers, all texts are streamed through them to count every term
in every source, and sources are compared by their smoothed shares of terms.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.numbering import numbered
from fleetlens.llm.storage import written
from fleetlens.llm.transducer import build
from fleetlens.llm.words import LOWER, Words, find_words, text_slices

# Bytes as they enter a term; those that part terms become a space.
TERM_BYTES = np.where((LOWER >= 128) | ((LOWER >= ord("a")) & (LOWER <= ord("z"))), LOWER, ord(" ")).astype(np.uint8)
SEGMENT_TERMS = 200_000      # terms of one transducer
BROADCAST_BYTES = 256 << 20  # transducers sent to all tasks at a time
BLOCK_TERMS = 4096           # terms compared in one group
TILE_SOURCES = 256           # sources compared in one group with as many others
PENDING = 2_000_000
PARTS = 1_000_000_000


def _terms(batch: pa.RecordBatch) -> Iterator[tuple[Words, list[tuple[str, str]], np.ndarray]]:
    """Terms of some documents, the distinct (lang, source) pairs and the pair of each term."""
    for begin, end, data, offsets in text_slices(batch["text"]):
        words = find_words(TERM_BYTES[data], offsets)
        pairs = list(zip(batch["lang"][begin:end].to_pylist(), batch["source"][begin:end].to_pylist(), strict=True))
        number = {pair: i for i, pair in enumerate(dict.fromkeys(pairs))}
        yield words, list(number), np.array([number[p] for p in pairs], dtype=np.int64)[words.doc]


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language and term of a slice of texts, the number of documents that hold it."""
    for batch in batches:
        for words, pairs, pair in _terms(batch):
            edges = np.append(0, np.cumsum(words.length))
            letters = words.data[:-8][words.data[:-8] != ord(" ")]
            terms = pa.Array.from_buffers(pa.large_binary(), len(words.start), [None, pa.py_buffer(edges), pa.py_buffer(letters)])
            terms = terms.dictionary_encode()
            code, size = terms.indices.to_numpy(), max(len(terms.dictionary), 1)
            langs = {lang: i for i, lang in enumerate(dict.fromkeys(lang for lang, _ in pairs))}
            lang = np.array([langs[lang] for lang, _ in pairs], dtype=np.int64)[pair]
            once = np.unique(words.doc * size + code, return_index=True)[1]
            key, n = np.unique(lang[once] * size + code[once], return_counts=True)
            yield pa.record_batch({
                "lang": pa.array(list(langs), type=pa.string()).take(pa.array(key // size)),
                "term": terms.dictionary.take(pa.array(key % size)).cast(pa.binary()).cast(pa.string()),
                "n": pa.array(n, type=pa.int64())})


def vocabulary(docs: DataFrame, least_documents: int) -> DataFrame:
    """Terms that at least so many documents of a language hold, with ``place`` in UTF-8 order and ``group_size``."""
    counts = docs.select("text", "lang", "source").mapInArrow(_document_counts, "lang string, term string, n bigint")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least_documents)
    return written(numbered(kept.select("lang", "term"), "lang", ["term"], "terms").drop("group_no"), "vocabulary")


def _transducers(terms: DataFrame, segment_terms: int) -> DataFrame:
    """Transducers of the vocabulary, each of a stretch of one language's terms."""

    def pack(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by("place")
        built = build([t.encode() for t in segment["term"].to_pylist()])
        return pa.table({"lang": segment["lang"][:1], "first": segment["place"][:1],
                         "packed": pa.array([pickle.dumps(built)], type=pa.binary())})

    segments = terms.withColumn("segment", F.floor(F.col("place") / segment_terms))
    return written(segments.groupBy("lang", "segment").applyInArrow(pack, "lang string, first bigint, packed binary"), "transducers")


def _loads(sizes: list[tuple[str, int, int]], limit: int) -> Iterator[list[tuple[str, int]]]:
    """Group transducers (language, first place, bytes) so that each group stays within the limit."""
    load, total = [], 0
    for lang, first, size in sizes:
        if load and total + size > limit:
            yield load
            load, total = [], 0
        load.append((lang, first))
        total += size
    if load:
        yield load


def count_terms(docs: DataFrame, terms: DataFrame, segment_terms: int = SEGMENT_TERMS, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Occurrences ``n`` of each vocabulary term (by ``place``) in each language and source; no row for none.

    Transducers of up to ``limit`` bytes in all are broadcast at a time; a larger
    vocabulary takes another pass over the texts for each further load.
    """
    spark, packed = docs.sparkSession, _transducers(terms, segment_terms)
    schema = "lang string, source string, place bigint, n bigint"
    counts = spark.createDataFrame([], schema)
    sizes = [tuple(r) for r in packed.select("lang", "first", F.octet_length("packed")).orderBy("lang", "first").collect()]
    for load in _loads(sizes, limit):
        chosen = packed.join(F.broadcast(spark.createDataFrame(load, "lang string, first bigint")), ["lang", "first"])
        by_lang: dict[str, list[tuple[int, bytes]]] = {}
        for r in chosen.collect():
            by_lang.setdefault(r["lang"], []).append((r["first"], bytes(r["packed"])))
        sent = spark.sparkContext.broadcast(by_lang)

        def count(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            loaded = {lang: [(first, pickle.loads(p)) for first, p in parts] for lang, parts in sent.value.items()}
            found: dict[tuple[str, str], list[np.ndarray]] = {}
            pending = 0

            def rows() -> Iterator[pa.RecordBatch]:
                for (lang, source), places in found.items():
                    place, n = np.unique(np.concatenate(places), return_counts=True)
                    yield pa.record_batch({
                        "lang": pa.array([lang] * len(place), type=pa.string()),
                        "source": pa.array([source] * len(place), type=pa.string()), "place": place, "n": n})

            for batch in batches:
                for words, pairs, pair in _terms(batch):
                    place = np.full(len(words.start), -1, dtype=np.int64)
                    for lang in dict.fromkeys(lang for lang, _ in pairs):
                        own = np.flatnonzero(np.array([p[0] == lang for p in pairs])[pair])
                        for first, transducer in loaded.get(lang, []):
                            ordinal = transducer.ordinals(words.data, words.start[own], words.length[own])
                            place[own[ordinal >= 0]] = first + ordinal[ordinal >= 0]
                    order = np.argsort(pair, kind="stable")
                    for name, places in zip(pairs, np.split(place[order], np.cumsum(np.bincount(pair, minlength=len(pairs)))[:-1]), strict=True):
                        found.setdefault(name, []).append(places[places >= 0])
                    pending += len(place)
                    if pending > PENDING:
                        yield from rows()
                        found, pending = {}, 0
            yield from rows()

        counts = counts.unionByName(docs.select("text", "lang", "source").mapInArrow(count, schema))
    return counts.groupBy("lang", "source", "place").agg(F.sum("n").alias("n"))


def _share(n: Column, total: Column, size: Column) -> Column:
    """Smoothed share of a term in whole billionths, exact for counts of any size, and at least 1."""
    whole = F.lit(PARTS).cast("decimal(10,0)") * (n + 5).cast("decimal(20,0)")
    return F.call_function("div", whole, (total + 5 * size).cast("decimal(20,0)")) + 1


def _compare(rows: pa.Table) -> pa.Table:
    """Summed differences of the shares of two tiles of sources over one block of terms."""
    lang, size, block, low, high = (rows[c][0].as_py() for c in ("lang", "size", "block", "low", "high"))
    place = rows["place"].to_numpy()
    absent, seen = rows.filter(pa.array(place < 0)), rows.filter(pa.array(place >= 0))
    names, tiles = absent["source"].to_pylist(), absent["tile"].to_numpy()
    width = max(0, min(BLOCK_TERMS, size - block * BLOCK_TERMS))
    shares = np.repeat(absent["share"].to_numpy()[:, None], width, axis=1)
    number = {name: i for i, name in enumerate(names)}
    shares[[number[s] for s in seen["source"].to_pylist()],
           seen["place"].to_numpy() - block * BLOCK_TERMS] = seen["share"].to_numpy()
    out = []
    for i, name in enumerate(names):
        if tiles[i] == low:
            others = np.flatnonzero((tiles == high) & ((low != high) | (np.arange(len(names)) > i)))
            out += [(name, names[j], int(v)) for j, v in zip(others, np.abs(shares[others] - shares[i]).sum(axis=1))]
    one, other, value = zip(*out) if out else ([], [], [])
    return pa.table({"lang": pa.array([lang] * len(out), type=pa.string()), "source": pa.array(one, type=pa.string()),
                     "item": pa.array(other, type=pa.string()), "value": pa.array(value, type=pa.int64())})


def divergence(docs: DataFrame, least_documents: int = 30, top: int = 50, segment_terms: int = SEGMENT_TERMS,
               limit: int = BROADCAST_BYTES) -> DataFrame:
    """Compare each source of a language with the other sources and with the whole language.

    Part ``pair`` gives every other source with the summed difference of the
    shares of all kept terms; part ``term`` gives the ``top`` terms that the source
    uses more than its language does. Shares are in billionths, counts are smoothed
    by 5. ``rank`` counts from 1 by descending value, then by item in UTF-8 order.
    A null text, language or source is an empty one. A source without kept terms
    still takes part; an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    terms = vocabulary(docs, least_documents)
    counts = written(count_terms(docs, terms, segment_terms, limit), "term-counts")
    sizes = terms.select("lang", F.col("group_size").alias("size")).distinct()
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0)
    tile = F.floor((F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1) / TILE_SOURCES)
    sources = written(sources.withColumn("tile", tile), "sources")
    shares = counts.join(sources, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("size")))

    usual = (counts.groupBy("lang", "place").agg(F.sum("n").alias("n")).join(sizes, "lang")
             .join(counts.groupBy("lang").agg(F.sum("n").alias("total")), "lang")
             .select("lang", "place", _share(F.col("n"), F.col("total"), F.col("size")).alias("usual")))
    by_excess = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "place")
    own = (shares.join(usual, ["lang", "place"]).where(F.col("share") > F.col("usual"))
           .select("lang", "source", "place", (F.col("share") - F.col("usual")).alias("value"))
           .withColumn("rank", F.row_number().over(by_excess)).where(F.col("rank") <= top)
           .join(terms.select("lang", "place", F.col("term").alias("item")), ["lang", "place"]))

    # A source's share of a term it lacks is the same for all such terms, so one row for each block tells it.
    blocks = F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("size") / BLOCK_TERMS) - 1, F.lit(0)).cast("int")))
    absent = sources.where("size > 0").withColumn("share", _share(F.lit(0), F.col("total"), F.col("size"))).unionByName(
        sources.where("size = 0").withColumn("share", F.lit(1).cast("long")))
    columns = ["lang", "source", "tile", "size", "share"]
    rows = absent.select(*columns, F.lit(-1).cast("long").alias("place"), blocks.alias("block")).unionByName(
        shares.select(*columns, "place", F.floor(F.col("place") / BLOCK_TERMS).cast("int").alias("block")))
    tiles = sources.groupBy("lang").agg(F.max("tile").alias("last_tile"))
    rows = rows.join(tiles, "lang").withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), "last_tile"))).select(
        *columns, "place", "block", F.least("tile", "partner").alias("low"), F.greatest("tile", "partner").alias("high"))
    compared = (rows.groupBy("lang", "block", "low", "high").applyInArrow(_compare, "lang string, source string, item string, value bigint")
                .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = compared.unionByName(compared.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = both.withColumn("rank", F.row_number().over(by_value))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank").unionByName(
        own.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))
