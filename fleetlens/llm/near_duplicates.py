"""Near-duplicate documents by banded MinHash and sequential Bayesian verification.

Documents whose signatures share a band are candidates. Their signatures are
then compared batch by batch: as soon as the posterior probability that the
similarity reaches the threshold falls under the chosen miss probability, the
pair is dropped. Pairs that survive all batches are verified on the full
shingle sets. Links join documents to groups.

Groups of copies can be very large, so a bucket's members are not paired all with
all. First each bucket has one leader, whom all members meet; that joins most
groups. Buckets that still hold several groups are cut into tiles, and a task
compares two tiles, leaves out pairs of one group and returns only links that
join groups. No linked pair of different groups is passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.storage import written
from fleetlens.llm.words import find_words, hash_runs, hash_spans, mix, text_slices

ROWS, BANDS, BATCH = 4, 25, 20
MISS = 1e-9
FACTORS = np.random.default_rng(20250101).integers(0, 1 << 63, ROWS * BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BLOCK = 4096
TILE = 192
FILTER_BITS = 26


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a set of hashed shingles."""
    least = np.full(len(FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(shingles), BLOCK):
        product = (FACTORS[:, None] * shingles[None, i:i + BLOCK]) >> np.uint64(32)
        np.minimum(least, product.min(axis=1).astype(np.uint32), out=least)
    return least


def shingle_sets(data: np.ndarray, offsets: np.ndarray, shingle: int) -> Iterator[np.ndarray]:
    """Distinct hashed shingles of one text after the other; none for texts without words."""
    words = find_words(data, offsets, lower=True)
    hashes = hash_spans(words.data, words.start, words.length)
    runs = hash_runs(hashes, shingle)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= shingle:
            yield np.unique(runs[a:b - shingle + 1])
        else:
            yield hash_runs(hashes[a:b], b - a) if a < b else hashes[:0]


def digest(shingles: np.ndarray) -> bytes:
    """Name of a set of hashed shingles."""
    return np.array([mix(shingles).sum(dtype=np.uint64), mix(~shingles).sum(dtype=np.uint64)]).tobytes()


def row_key() -> Column:
    """Short name of a row's id and text."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def fingerprint_texts(docs: DataFrame, shingle: int) -> DataFrame:
    """Digest ``node`` of the shingle set, MinHash signature and band buckets of every row.

    Texts without words have a null node. Within a partition only the first
    text of equal ones carries signature and buckets.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column("text")):
                rows = []
                for own in shingle_sets(data, offsets, shingle):
                    node = digest(own) if len(own) else None
                    if node is None or node in seen:
                        rows.append((node, len(own), None, None))
                        continue
                    seen.add(node)
                    values = signature(own)
                    bands = hash_runs(values.astype(np.uint64), ROWS)[::ROWS] + np.arange(BANDS, dtype=np.uint64)
                    rows.append((node, len(own), values.tobytes(), mix(bands).view(np.int64)))
                columns = list(zip(*rows, strict=True))
                types = [pa.binary(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
                part = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("doc_id", "text_key", "row_key")), *map(pa.array, columns, types)],
                    names=["doc_id", "text_key", "row_key", "node", "n_shingles", "signature", "bands"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), row_key(), "text").mapInArrow(
        scan, f"doc_id {id_type}, text_key bigint, row_key bigint, node binary, n_shingles bigint, signature binary, "
              "bands array<bigint>")


def probably_in(rows: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """Rows whose 64-bit ``key`` is probably among those of ``chosen``; none that is gets lost.

    The keys of ``chosen`` are set in a bitmap of at most 2 ** FILTER_BITS bits,
    which is broadcast in words of 64, so that most rows are left out before they move.
    Follow it by an inner join: Spark would put a semi-join before it.
    """
    def place(column: str) -> Column:
        return F.shiftrightunsigned(column, 64 - FILTER_BITS)

    def bit(column: str) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), place(column).bitwiseAND(F.lit(63)).cast("int"))

    words = chosen.groupBy(F.shiftright(place(key), 6).alias("word")).agg(F.bit_or(bit(key)).alias("bits"))
    return rows.join(F.broadcast(words), F.shiftright(place(key), 6) == F.col("word")).where(
        F.col("bits").bitwiseAND(bit(key)) != 0).select(*rows.columns)


def full_sets(docs: DataFrame, chosen: DataFrame, shingle: int) -> DataFrame:
    """The ``chosen`` nodes with their full shingle sets, read again from the text of one row each."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                sets = [own for own in shingle_sets(data, offsets, shingle) if len(own)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([digest(own) for own in sets], pa.binary()), pa.array([own.tobytes() for own in sets], pa.binary())],
                    names=["node", "shingles"])

    texts = probably_in(docs.select(row_key(), "text"), chosen, "row_key").join(
        chosen.select("row_key").distinct(), "row_key").select("text")
    sets = texts.mapInArrow(scan, "node binary, shingles binary")
    return chosen.drop("row_key").join(sets, "node").dropDuplicates(["node"])


def least_matches(threshold: float, miss: float = MISS) -> list[int]:
    """Matches needed after each batch to go on.

    With a uniform prior, ``m`` matches of ``n`` leave the similarity a Beta
    posterior; its mass above the threshold is the binomial tail summed here.
    """
    needed = []
    for n in range(BATCH, len(FACTORS) + 1, BATCH):
        tail, m = 0.0, 0
        while m <= n:
            tail += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
            if tail >= miss:
                break
            m += 1
        needed.append(m)
    return needed


def surviving(one: np.ndarray, two: np.ndarray, needed: list[int]) -> np.ndarray:
    """Indexes of the signature pairs (rows of ``one`` and ``two``) that pass the sequential test."""
    going, matches = np.arange(len(one)), np.zeros(len(one), dtype=np.int64)
    for i, least in enumerate(needed):
        batch = slice(i * BATCH, (i + 1) * BATCH)
        matches[going] += (one[going, batch] == two[going, batch]).sum(axis=1)
        going = going[matches[going] >= least]
    return going


def may_be_similar(a: Column, b: Column, threshold: float) -> Column:
    """False for pairs of signatures that the sequential test drops."""
    needed = least_matches(threshold)

    @F.arrow_udf("boolean")
    def test(left: pa.Array, right: pa.Array) -> pa.Array:
        one, two = (np.frombuffer(b"".join(x.to_pylist()), np.uint32).reshape(len(x), -1) for x in (left, right))
        out = np.zeros(len(one), dtype=bool)
        out[surviving(one, two, needed)] = True
        return pa.array(out)

    return test(a, b)


def are_similar(a: Column, b: Column, percent: int) -> Column:
    """Whether two full shingle sets share at least ``percent`` of their union."""

    @F.arrow_udf("boolean")
    def verify(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right, strict=True):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, type=pa.bool_())

    return verify(a, b)


def linked_pairs(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of nodes that are similar; ``texts`` has the nodes' signatures and sets."""
    def side(name: str, column: str) -> DataFrame:
        return texts.select(F.col("node").alias(name), F.col(column).alias(f"{column}_{name}"), F.col("n_shingles").alias(f"n_{name}"))

    near = pairs.join(side("a", "signature"), "a").join(side("b", "signature"), "b").where(
        100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    near = written(near.where(may_be_similar(F.col("signature_a"), F.col("signature_b"), percent / 100)).select("a", "b"),
                   "near-survivors")
    full = near.join(side("a", "shingles").drop("n_a"), "a").join(side("b", "shingles").drop("n_b"), "b")
    return written(full.where(are_similar(F.col("shingles_a"), F.col("shingles_b"), percent)).select("a", "b"), "near-links")


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets with each other."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    rank = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], rank[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for low in range(0, int(shared.sum()), BLOCK):
        a, b = np.searchsorted(column, [low, low + BLOCK])
        has = np.zeros((len(sets), BLOCK), dtype=np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        common += has @ has.T
    return common


def tile_links(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join different groups inside the buckets of ``members``.

    The largest group of a bucket fills tiles of its own, which meet the tiles
    of the other groups only. Two tiles first meet with signatures alone; full
    sets follow for the texts that are left in a pair.
    """
    needed = least_matches(percent / 100)

    def tested(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of rows to verify. Of the buckets that a pair shares, only that of the first band has it."""
        low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
        tile, root = rows.column("tile").to_numpy(), np.unique(rows.column("root").to_pylist(), return_inverse=True)[1]
        signatures = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint32).reshape(len(rows), -1)
        first, second = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        i, j = (x.ravel() for x in np.meshgrid(first, second, indexing="ij"))
        apart = (root[i] != root[j]) & ((i < j) | (low != high))
        i, j = i[apart], j[apart]
        going = surviving(signatures[i], signatures[j], needed)
        i, j = i[going], j[going]
        shared = (signatures[i] == signatures[j]).reshape(-1, BANDS, ROWS).all(axis=2)
        here = shared.argmax(axis=1) == rows.column("band")[0].as_py()
        return i[here], j[here]

    def left_over(rows: pa.Table) -> pa.Table:
        return rows.drop_columns("signature").take(np.unique(np.concatenate(tested(rows))))

    def link(rows: pa.Table) -> pa.Table:
        i, j = tested(rows)
        links = []
        if len(i):
            root = rows.column("root").to_pylist()
            used, at = np.unique(np.concatenate([i, j]), return_inverse=True)
            shingles = rows.column("shingles")
            sets = [np.frombuffer(shingles[k].as_buffer(), np.uint64) for k in used.tolist()]
            both = common_shingles(sets)[at[:len(i)], at[len(i):]]
            size = np.array([len(x) for x in sets])
            near = 100 * both >= percent * (size[at[:len(i)]] + size[at[len(i):]] - both)
            node, group = rows.column("node").to_pylist(), {r: r for r in root}
            for x, y in zip(i[near].tolist(), j[near].tolist(), strict=True):
                a, b = root[x], root[y]
                while group[a] != a:
                    a = group[a]
                while group[b] != b:
                    b = group[b]
                if a != b:
                    group[max(a, b)] = min(a, b)
                    links.append((node[x], node[y]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})

    sizes = members.groupBy("bucket", "root").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max_by("root", F.struct("n", "root")).alias("largest"), F.max("n").alias("in_largest"), F.sum("n").alias("all"))
    others, main = F.ceil((F.col("all") - F.col("in_largest")) / TILE), F.ceil(F.col("in_largest") / TILE)
    spread = F.xxhash64("node")
    tiled = members.join(sizes, "bucket").select(
        "bucket", "band", "node", "root", others.alias("others"), (others + main).alias("tiles"),
        F.when(F.col("root") == F.col("largest"), others + F.pmod(spread, main)).otherwise(F.pmod(spread, others)).alias("tile"))
    last = F.when(F.col("tile") < F.col("others"), F.col("tiles")).otherwise(F.col("others")) - 1
    pairs = tiled.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last))).select(
        "bucket", "band", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "node", "root", "tile")
    signed = pairs.join(texts.select("node", "signature"), "node").select(*pairs.columns, "signature")
    open_pairs = written(signed.groupBy("bucket", "low", "high").applyInArrow(left_over, pairs.schema), "near-open-pairs")
    return open_pairs.join(texts.select("node", "signature", "shingles"), "node").groupBy("bucket", "low", "high").applyInArrow(
        link, "a binary, b binary")


def joined_roots(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` after their groups are joined by ``links``."""
    by_root = (links.join(roots.toDF("a", "root_a"), "a").join(roots.toDF("b", "root_b"), "b")
               .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    joined = connected_components(by_root).toDF("root", "new_root")
    return written(roots.join(joined, "root", "left").select("node", F.coalesce("new_root", "root").alias("root")),
                   "near-roots")


def group_nodes(docs: DataFrame, prints: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Groups of linked nodes as (``node``, ``root``); nodes that share no bucket are left out."""
    # Buckets hold 64-bit keys of the nodes; two nodes with one key would only become candidates of more buckets.
    keyed = prints.where("bands is not null").withColumn("key", F.xxhash64("node"))
    buckets = keyed.select(F.posexplode("bands").alias("band", "bucket"), "key")
    shared = buckets.groupBy("bucket").agg(F.min("key").alias("leader_key"), F.max("key").alias("last")).where("leader_key < last")
    shared = written(shared.drop("last"), "near-shared")
    found = written(probably_in(buckets, shared, "bucket").join(shared, "bucket").distinct(), "near-found")
    chosen = written(probably_in(keyed, found, "key").join(found.select("key").distinct(), "key").select(
        "node", "key", "row_key", "n_shingles", "signature").dropDuplicates(["node"]), "near-chosen")
    names = chosen.select("key", "node")
    members = written(found.join(names, "key").join(names.toDF("leader_key", "leader"), "leader_key").select(
        "bucket", "band", "node", "leader"), "near-members")
    chosen = chosen.drop("key")
    texts = written(full_sets(docs, chosen, shingle), "near-texts")
    met = members.where("node != leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    roots = joined_roots(texts.select("node", F.col("node").alias("root")), linked_pairs(met, texts, percent))
    rest = members.where("node != leader").select("bucket", "band", "node").join(roots, "node")
    several = rest.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    rest = written(rest.join(several.select("bucket"), "bucket", "left_semi").select("bucket", "band", "node", "root"), "near-open")
    return joined_roots(roots, written(tile_links(rest, texts, percent), "near-links"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) whose shingle sets are similar.

    Shingles are runs of ``shingle`` words with A-Z in lower case; a shorter text
    is one shingle. Rows are linked if they share at least ``percent`` of the
    union of their sets, and groups are what links connect. Per row: ``doc_id``,
    ``text_key`` (hash of the text), ``n_shingles``, ``component_id`` (smallest
    id of the group) and ``kept``, true for one id and text of each group, that
    of the smallest id. Null and blank texts have no shingles and stand alone;
    rows without id are kept only in groups where none has one.
    """
    prints = written(fingerprint_texts(docs, shingle), "near-prints")
    roots = group_nodes(docs, prints, shingle, percent)
    rows = prints.select("doc_id", "text_key", "n_shingles", "node").join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    first = rows.where("root is not null").groupBy("root").agg(F.min(own).alias("first"))
    return rows.join(first, "root", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (F.col("root").isNull() | own.eqNullSafe(F.col("first"))).alias("kept"))
