"""Byte-level byte-pair encoding of texts, and decoding of the ids.

A text is split by a pattern; each piece starts as single bytes, and the
adjacent pair of lowest rank is merged, the leftmost first, until no adjacent
pair has a rank. A segment tree over the byte positions keeps the lowest rank,
so that a merge costs three updates of logarithmic time and a very long piece
stays affordable.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.llm.words import find_words, hash_spans, text_slices

# How the vocabulary's texts are split before pairs are merged: contractions,
# then letters, digits and other signs with one leading space, then blanks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces up to SHORT_PIECE bytes are merged side by side, so many at a time.
SHORT_PIECE = 64
SIDE_BY_SIDE = 8192
REMEMBERED_WORDS = 200_000
# Last bytes of the blanks outside ASCII, which the split pattern joins to blanks after them.
WIDE_BLANKS = np.array([int.from_bytes(chr(c).encode()) for c in (
    0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from a file of lines ``<base64 token> <rank>``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    none = n << 32
    leaves = 1 << max(n - 1, 1).bit_length()
    tree = [none] * (2 * leaves)
    for i in range(n - 1):
        rank = ranks.get(piece[i:i + 2])
        if rank is not None:
            tree[leaves + i] = rank * n + i
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    end, before = list(range(1, n + 1)), list(range(-1, n))

    def put(at: int, key: int) -> None:
        node = leaves + at
        tree[node] = key
        while node > 1:
            key = min(key, tree[node ^ 1])
            node >>= 1
            if tree[node] == key:
                break
            tree[node] = key

    def rerank(at: int) -> None:
        """Rank of the token at ``at`` with its live right neighbour."""
        right = end[at]
        rank = ranks.get(piece[at:end[right]]) if right < n else None
        put(at, none if rank is None else rank * n + at)

    while tree[1] < none:
        left = tree[1] % n
        right = end[left]
        end[left] = end[right]
        before[end[right]] = left
        put(right, none)
        rerank(left)
        if before[left] >= 0:
            rerank(before[left])
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:end[at]]])
        at = end[at]
    return ids


class PairTable:
    """Merged token of every pair of tokens that forms one, for whole arrays of pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {(ranks[token[:i]] << 32) + ranks[token[i:]]: rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Token that each pair forms, or -1."""
        if not len(self.keys):
            return np.full(len(left), -1)
        key = (left << 32) + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], -1)


def merge_side_by_side(pieces: list[bytes], single: np.ndarray, pairs: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of many pieces of like length: one segment tree per row, one merge of each row at a time.

    ``single`` holds the id of every single byte. Returns the ids of all pieces
    one after the other, and the number of ids of each piece.
    """
    size = np.array([len(p) for p in pieces])
    leaves = 1 << (int(size.max()) - 1).bit_length()
    rows = np.arange(len(pieces))
    data = np.frombuffer(b"".join(p.ljust(leaves + 1, b"\0") for p in pieces), dtype=np.uint8)
    token = single[data.reshape(len(pieces), leaves + 1)]
    place = np.arange(leaves + 1)
    end, before = np.tile(place + 1, (len(pieces), 1)), np.tile(place - 1, (len(pieces), 1))
    live = place < size[:, None]
    none = np.int64(1) << 62

    def keys(rank: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.where(rank >= 0, rank * leaves + at, none)

    tree = np.full((len(pieces), 2 * leaves), none)
    row, at = np.nonzero(live[:, 1:])
    tree[row, leaves + at] = keys(pairs.rank(token[row, at], token[row, at + 1]), at)
    level = leaves
    while level > 1:
        tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
        level //= 2

    def put(row: np.ndarray, at: np.ndarray, key: np.ndarray | np.int64) -> None:
        node = leaves + at
        tree[row, node] = key
        while leaves > 1 and node[0] > 1:
            node = node >> 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    row = rows[tree[:, 1] < none]
    while len(row):
        rank, left = np.divmod(tree[row, 1], leaves)
        right = end[row, left]
        after = end[row, right]
        token[row, left], end[row, left], before[row, after], live[row, right] = rank, after, left, False
        put(row, right, none)
        follows = after < size[row]
        put(row, left, keys(np.where(follows, pairs.rank(rank, token[row, np.minimum(after, leaves)]), -1), left))
        behind = before[row, left]
        some = behind >= 0
        if some.any():
            r, b = row[some], behind[some]
            put(r, b, keys(pairs.rank(token[r, b], rank[some]), b))
        row = row[tree[row, 1] < none]
    return token[live], live.sum(axis=1)


def take_runs(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Concatenation of ``values[start:start + length]`` for every pair of start and length."""
    skipped = np.cumsum(length) - length
    return values[np.repeat(start - skipped, length) + np.arange(int(length.sum()))]


def after_wide_blank(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flags of the positions that follow a blank outside ASCII."""
    out = data[ends - 1] >= 0x80
    at = ends[out]
    two = data[at - 2].astype(np.int64) << 8 | data[at - 1]
    three = data[np.maximum(at - 3, 0)].astype(np.int64) << 16 | two
    out[out] = np.isin(two, WIDE_BLANKS) | np.isin(three, WIDE_BLANKS)
    return out


class Encoder:
    """Ids of texts, with a bounded memory of the words met so far.

    A word is looked up together with the blanks before it: the split pattern
    never joins a word to the blanks after it, so such parts can be encoded on
    their own. A word that ends in a blank outside ASCII, such as a no-break
    space, is the exception and stays together with what follows. Each distinct
    part of a batch is encoded once.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks, self.split, self.pairs = ranks, regex.compile(pattern).findall, PairTable(ranks)
        self.single = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.int64)
        self.forget()

    def forget(self) -> None:
        """Empty the memory: ``known`` numbers the parts, whose ids lie in ``flat`` at ``start``."""
        self.known: dict[bytes, int] = {}
        self.flat = self.start = self.length = np.zeros(0, dtype=np.int64)

    def merge_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of pieces of the split pattern: all ids, and each piece's start among them and length."""
        whole, alike = [], {}
        for i, piece in enumerate(pieces):
            if piece in self.ranks:
                whole.append(i)
            else:
                alike.setdefault((len(piece) - 1).bit_length() if len(piece) <= SHORT_PIECE else -i, []).append(i)
        start, length = np.zeros(len(pieces), dtype=np.int64), np.ones(len(pieces), dtype=np.int64)
        flat, filled = [np.array([self.ranks[pieces[i]] for i in whole], dtype=np.int64)], len(whole)
        start[whole] = np.arange(filled)
        for group in alike.values():
            for i in range(0, len(group), SIDE_BY_SIDE):
                part = group[i:i + SIDE_BY_SIDE]
                if len(pieces[part[0]]) > SHORT_PIECE:
                    ids = np.array(merge_pairs(pieces[part[0]], self.ranks))
                    sizes = np.array([len(ids)])
                else:
                    ids, sizes = merge_side_by_side([pieces[j] for j in part], self.single, self.pairs)
                start[part], length[part] = filled + np.cumsum(sizes) - sizes, sizes
                flat.append(ids)
                filled += len(ids)
        return np.concatenate(flat), start, length

    def learn(self, parts: list[bytes]) -> None:
        """Encode parts that are not known yet."""
        pieces = [self.split(part.decode()) for part in parts]
        number = {piece: i for i, piece in enumerate(set(chain.from_iterable(pieces)))}
        flat, start, length = self.merge_pieces([piece.encode() for piece in number])
        own = np.fromiter(map(number.__getitem__, chain.from_iterable(pieces)), dtype=np.int64)
        last = np.cumsum(np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces)))
        total = np.concatenate([[0], np.cumsum(length[own])])[np.concatenate([[0], last])]
        self.known.update(zip(parts, range(len(self.start), len(self.start) + len(parts)), strict=True))
        self.start = np.concatenate([self.start, len(self.flat) + total[:-1]])
        self.length = np.concatenate([self.length, np.diff(total)])
        self.flat = np.concatenate([self.flat, take_runs(flat, start[own], length[own])])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice one after the other, and the number of ids of each text."""
        words = find_words(data, offsets)
        ends = words.start + words.length
        cuts = np.sort(np.concatenate([ends[~after_wide_blank(data, ends)], offsets]))
        cuts = cuts[np.concatenate([[True], cuts[1:] > cuts[:-1]])]
        _, index, part = np.unique(hash_spans(data, cuts[:-1], np.diff(cuts)), return_index=True, return_inverse=True)
        raw = data.tobytes()
        distinct = [raw[a:b] for a, b in zip(cuts[index].tolist(), cuts[index + 1].tolist(), strict=True)]
        if len(self.known) + len(distinct) > REMEMBERED_WORDS:
            self.forget()
        new = [p for p in distinct if p not in self.known]
        if new:
            self.learn(new)
        own = np.fromiter(map(self.known.__getitem__, distinct), dtype=np.int64, count=len(distinct))[part]
        total = np.concatenate([[0], np.cumsum(self.length[own])])
        return (take_runs(self.flat, self.start[own], self.length[own]).astype(np.int32),
                np.diff(total[np.searchsorted(cuts, offsets)]))


@lru_cache(maxsize=2)
def _encoder(ranks: bytes, pattern: str) -> Encoder:
    return Encoder(parse_ranks(ranks), pattern)


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all tokens, and where each id's token begins and how long it is."""
    tokens = {rank: token for token, rank in parse_ranks(ranks).items()}
    length = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)])
    data = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), dtype=np.uint8)
    return data, np.cumsum(length) - length, length


def encode(text: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text column, without special tokens.

    ``ranks`` is the content of a rank file. Strings that name special tokens
    are ordinary text. A null or empty text has no ids.
    """

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder = _encoder(ranks, pattern)
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *_encoded(texts, encoder)])

    return encoded(text)


def _encoded(texts: pa.Array, encoder: Encoder) -> Iterator[pa.ListArray]:
    """Lists of ids, one for each text, slice by slice."""
    for _, _, data, offsets in text_slices(texts):
        ids, sizes = encoder.encode(data, offsets)
        yield pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), type=pa.int32()), pa.array(ids))


def _decoded(lists: pa.ListArray, ranks: bytes) -> pa.Array:
    data, start, length = _vocabulary(ranks)
    out = []
    for row in lists:
        own = row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.zeros(0, dtype=np.int64)
        out.append(take_runs(data, start[own], length[own]).tobytes())
    return pa.array(out, type=pa.binary())


def decode(ids: Column, ranks: bytes) -> Column:
    """Bytes of a column of token ids; null ids give no bytes."""

    @F.arrow_udf("binary")
    def decoded(batch: pa.Array) -> pa.Array:
        return _decoded(batch, ranks)

    return decoded(ids)


def round_trip(text: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Struct of the ids of a text (``encode``) and the bytes they decode to, computed in one go."""

    @F.arrow_udf("ids array<int>, decoded binary")
    def both(texts: pa.Array) -> pa.Array:
        encoder = _encoder(ranks, pattern)
        ids, decoded = [pa.array([], pa.list_(pa.int32()))], [pa.array([], pa.binary())]
        for part in _encoded(texts, encoder):
            ids.append(part)
            decoded.append(_decoded(part, ranks))
        return pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(decoded)], ["ids", "decoded"])

    return both(text)
