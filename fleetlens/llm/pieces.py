"""SentencePiece encoding and decoding of texts with a byte-pair model, many words at a time.

A text is cut where no piece of the vocabulary reaches across, mostly before
blanks. The distinct words of many texts then lie side by side in one array of
symbols. Each round finds the best pair of every word, merges all its
occurrences from the left, and closes the gaps, until no pair is left. The ids
equal those of the sentencepiece library.

Nulls and empty texts have no ids. Texts of any length are encoded whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from fleetlens.llm.words import text_buffers, text_slices

BLANK = "▁"  # stands for a space in pieces
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
NEVER = np.int64(1 << 40)
SLICE_IDS = 1 << 20
ID_LIST = pa.list_(pa.int32())


class PieceModel:
    """Lookup tables of a byte-pair model with byte fallback."""

    def __init__(self, proto: bytes) -> None:
        model = sentencepiece_model_pb2.ModelProto.FromString(proto)
        rules, pieces = model.normalizer_spec, model.pieces
        plain = rules.add_dummy_prefix and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
        if (model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or not plain
                or {p.type for p in pieces} - {NORMAL, UNKNOWN, CONTROL, BYTE}):
            raise ValueError("needs a byte-pair model with byte fallback that leaves texts as they are")
        self.size, self.end = len(pieces), model.trainer_spec.eos_id
        ids = {p.piece.replace(BLANK, " "): i for i, p in enumerate(pieces) if p.type == NORMAL}
        self.bytes = np.zeros(256, dtype=np.int64)
        surface = [b""] * self.size
        for i, p in enumerate(pieces):
            if p.type == BYTE:
                value = int(p.piece[3:5], 16)
                self.bytes[value], surface[i] = i, bytes([value])
            elif p.type == UNKNOWN:
                surface[i] = model.trainer_spec.unk_surface.encode()
        for text, i in ids.items():
            surface[i] = text.encode()
        self.surface = np.frombuffer(b"".join(surface), dtype=np.uint8)
        self.surface_length = np.array([len(s) for s in surface], dtype=np.int64)
        self.surface_start = np.cumsum(self.surface_length) - self.surface_length

        self.letters = np.full(0x110000, -1, dtype=np.int32)
        for text, i in ids.items():
            if len(text) == 1:
                self.letters[ord(text)] = i
        # Equal scores share a rank; the better the score, the lower the rank.
        _, rank = np.unique([-pieces[i].score for i in ids.values()], return_inverse=True)
        ranks = dict(zip(ids, rank.tolist()))
        pairs, self.together = [], np.zeros((256, 256), dtype=bool)
        best_use = np.full(self.size, NEVER)
        for text, i in ids.items():
            raw = np.frombuffer(surface[i], dtype=np.uint8)
            self.together[raw[:-1], raw[1:]] = True
            for cut in range(1, len(text)):
                left, right = ids.get(text[:cut]), ids.get(text[cut:])
                if left is not None and right is not None:
                    pairs.append((left * self.size + right, ranks[text], i))
                    best_use[[left, right]] = np.minimum(best_use[[left, right]], ranks[text])
        pairs.sort()
        self.pair, self.pair_rank, self.pair_piece = np.array(pairs, dtype=np.int64).reshape(-1, 3).T.copy()
        # Pieces that are part of a piece of no worse rank: to merge one may open a pair that comes first.
        own = np.full(self.size, NEVER)
        own[list(ids.values())] = rank
        self.opens_better = best_use <= own

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of adjacent symbols; the rank is NEVER where they form no piece."""
        key = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        found = self.pair[at] == key
        return np.where(found, self.pair_rank[at], NEVER), self.pair_piece[at]


@lru_cache(maxsize=2)
def _model(proto: bytes) -> PieceModel:
    return PieceModel(proto)


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Positions start[i], start[i] + 1, ... of all ranges in turn."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(length.sum())


def _until_better_pair(symbols: np.ndarray, word: np.ndarray, rank: np.ndarray, piece: np.ndarray,
                       at: np.ndarray, model: PieceModel) -> np.ndarray:
    """Those merges of each word that come before any pair that the merges themselves open."""
    repeated = word[at[1:]] == word[at[:-1]]
    check = np.flatnonzero(np.append(repeated, False) & model.opens_better[piece[at]])
    if not len(check):
        return at
    here, before = at[check], at[check - 1]
    made, after = piece[here], np.minimum(here + 2, len(symbols) - 1)
    left = np.where(before + 2 == here, piece[before], symbols[here - 1])
    left[(here == 0) | (word[here - 1] != word[here])] = -1
    right = np.where((word[after] == word[here]) & (after == here + 2), symbols[after], -1)
    opened = np.minimum(model.look_up(left, made)[0], model.look_up(made, right)[0])
    stops = np.zeros(len(at) + 1, dtype=np.int64)
    stops[check + 1] = opened <= rank[here]
    if not stops.any():
        return at
    stopped = np.cumsum(stops)[:-1]
    first = np.maximum.accumulate(np.where(np.append(True, ~repeated), np.arange(len(at)), 0))
    return at[stopped == stopped[first]]


def merge_words(symbols: np.ndarray, first: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of every word; word i starts at first[i]. Returns symbols and their words.

    Symbols below zero never merge. Words must not be empty.
    """
    if not len(symbols):
        return symbols, symbols
    length = np.diff(first, append=len(symbols))
    word = np.repeat(np.arange(len(first)), length)
    rank, piece = model.look_up(symbols, np.append(symbols[1:], -1))
    rank[first + length - 1] = NEVER
    done = []
    while True:
        best = np.minimum.reduceat(rank, first)
        open_words = best < NEVER
        if not open_words.all():
            live = np.repeat(open_words, length)
            done.append((symbols[~live], word[~live]))
            symbols, word, rank, piece = symbols[live], word[live], rank[live], piece[live]
            best, length = best[open_words], length[open_words]
            if not len(symbols):
                break
        at = np.flatnonzero(rank == np.repeat(best, length))
        # Of pairs that overlap, the first, third, ... are merged.
        place = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, place, 0))
        at = at[(place - run) % 2 == 0]
        at = _until_better_pair(symbols, word, rank, piece, at, model)
        symbols[at] = piece[at]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols, word, rank, piece = symbols[keep], word[keep], rank[keep], piece[keep]
        begins = np.diff(word, prepend=-1) > 0
        first = np.flatnonzero(begins)
        length = np.diff(first, append=len(symbols))
        at -= np.arange(len(at))
        changed = np.concatenate([at, at[~begins[at]] - 1])
        right = np.append(symbols, -1)[changed + 1]
        rank[changed], piece[changed] = model.look_up(symbols[changed], right)
        rank[first + length - 1] = NEVER
    symbols, word = (np.concatenate(parts) for parts in zip(*done))
    order = np.argsort(word, kind="stable")
    return symbols[order], word[order]


def _encode_words(words: pa.Array, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Ids of distinct words one after another, and the number of ids of each word."""
    offsets, data = np.frombuffer(words.buffers()[1], dtype=np.int64)[:len(words) + 1], words.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8)[:offsets[-1]]
    points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), dtype="<u4").astype(np.int64)
    symbols = model.letters[points].astype(np.int64)
    symbols[symbols < 0] = -1 - points[symbols < 0]
    starts = np.flatnonzero((raw & 0xC0) != 0x80)
    symbols, word = merge_words(symbols, np.searchsorted(starts, offsets[:-1]), model)
    # What is in no piece is spelled out in bytes.
    unknown = -1 - symbols[symbols < 0]
    width = np.ones(len(symbols), dtype=np.int64)
    width[symbols < 0] += sum((unknown >= limit).astype(np.int64) for limit in (0x80, 0x800, 0x10000))
    ids = np.repeat(symbols, width)
    spelled = unknown.astype("<u4").tobytes().decode("utf-32-le").encode()
    ids[ids < 0] = model.bytes[np.frombuffer(spelled, dtype=np.uint8)]
    return ids, np.bincount(np.repeat(word, width), minlength=len(words))


def encode_texts(texts: pa.Array, model: PieceModel, end: int | None = None) -> Iterator[pa.ListArray]:
    """Lists of ids, one for each text, slice by slice; ``end`` is put after the ids of every text."""
    for first, last, _, _ in text_slices(texts):
        part = pc.replace_substring(texts[first:last].cast(pa.large_string()).fill_null(""), BLANK, " ")
        lead = pc.if_else(pc.equal(part, ""), "", " ").cast(pa.large_string())
        part = pc.binary_join_element_wise(lead, part, pa.scalar("", pa.large_string()))
        data, offsets = text_buffers(part)
        data = data[:offsets[-1]]
        ids, total = np.empty(0, dtype=np.int32), np.zeros(len(offsets), dtype=np.int64)
        if len(data):
            cut = np.ones(len(data) + 1, dtype=bool)
            cut[1:-1] = ~model.together[data[:-1], data[1:]] & ((data[1:] & 0xC0) != 0x80)
            cut[offsets] = True
            edges = np.flatnonzero(cut)
            words = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
            words = words.dictionary_encode()
            code = words.indices.to_numpy()
            ids, size = _encode_words(words.dictionary, model)
            total = np.append(0, np.cumsum(size[code]))[np.searchsorted(edges, offsets)]
            ids = ids.astype(np.int32)[_ranges((np.cumsum(size) - size)[code], size[code])]
        if end is not None:
            ids = np.insert(ids, total[1:], end)
            total += np.arange(len(total))
        yield pa.ListArray.from_arrays(pa.array(total, type=pa.int32()), pa.array(ids, type=pa.int32()))


def _texts_of(lists: pa.ListArray, model: PieceModel) -> pa.Array:
    """Bytes of the text of each list of ids, without the space put before it."""
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    length = model.surface_length[flat]
    data = model.surface[_ranges(model.surface_start[flat], length)]
    ends = np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())
    edges = np.append(0, np.cumsum(length))[np.append(0, ends)]
    lead = edges[:-1][np.diff(edges) > 0]
    lead = lead[data[lead] == ord(" ")]
    edges -= np.searchsorted(lead, edges)
    texts = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(edges), pa.py_buffer(np.delete(data, lead))])
    return pc.if_else(pc.is_valid(lists), texts.cast(pa.binary()), None)


def decode_ids(lists: pa.ListArray, model: PieceModel) -> Iterator[pa.Array]:
    """Bytes of the texts that lists of ids stand for, some lists at a time."""
    ends = np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())
    first = 0
    while first < len(lists):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + SLICE_IDS, side="right")))
        yield _texts_of(lists[first:last], model)
        first = last


def _joined(parts: list[pa.Array], kind: pa.DataType) -> pa.Array:
    return pa.concat_arrays(parts) if parts else pa.array([], type=kind)


def encode(text: Column, proto: bytes, end: bool = False) -> Column:
    """Ids of a text under a sentencepiece model given by its file's content; ``end`` adds the end id.

    A null or empty text has no ids but the end.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        model = _model(proto)
        return _joined(list(encode_texts(texts, model, model.end if end else None)), ID_LIST)

    return ids(text)


def decode(ids: Column, proto: bytes) -> Column:
    """UTF-8 bytes of the text that a list of ids stands for; null for null.

    Ids that no text gives may stand for bytes that are not UTF-8.
    """

    @F.arrow_udf("binary")
    def text(lists: pa.Array) -> pa.Array:
        return _joined(list(decode_ids(lists, _model(proto))), pa.binary())

    return text(ids)


def round_trip(text: Column, proto: bytes) -> Column:
    """Struct of the ids of a text, with the end id, and the bytes they decode to, computed in one go."""

    @F.arrow_udf("ids array<int>, decoded binary")
    def both(texts: pa.Array) -> pa.Array:
        model = _model(proto)
        ids, decoded = [], []
        for part in encode_texts(texts, model, model.end):
            ids.append(part)
            decoded += decode_ids(part, model)
        return pa.StructArray.from_arrays([_joined(ids, ID_LIST), _joined(decoded, pa.binary())], ["ids", "decoded"])

    return both(text)
