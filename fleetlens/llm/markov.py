"""Hidden Markov language model trained on a corpus by Baum-Welch, and exact text likelihoods.

A latent state moves from word to word and emits word classes; the word itself
follows from its class by its count in the corpus. Classes are hash buckets, so
the model's tables have a fixed size, while every distinct word keeps its own
count. With one state the model is the smoothed word frequency model; states
learn what changes along texts, such as language and topic.

The corpus is encoded once. Word counts come from a shuffle by word. In every
round each partition adds up expected counts under the current tables, and
Spark sums them. Scores come from the scaled forward recursion over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetlens.llm.storage import written
from fleetlens.llm.words import find_words, hash_spans, text_slices

CLASSES = 1 << 14          # the class after the last one is the end of a text
STATES = 8
ROUNDS = 4
STRETCH = 128              # training cuts texts into stretches of so many tokens
SEEDS = 64                 # most frequent classes, whose company seeds the states
SLICE = 6 << 20


class Model(NamedTuple):
    """Tables of fixed size: probabilities of first states, of moves, and of classes by state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray       # class x state; one more row of ones pads short stretches


def encode_corpus(docs: DataFrame) -> DataFrame:
    """Texts as numbers, some megabytes a row.

    ``words`` are the hashes of the distinct words of a slice, ``tokens`` index
    them, and text i has the tokens from ``first[i]`` to ``first[i + 1]``.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column("text"), SLICE):
                words = find_words(data, offsets, lower=True)
                distinct, tokens = np.unique(hash_spans(words.data, words.start, words.length), return_inverse=True)
                own = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_pydict({
                    "slice": pa.array([number]),
                    "doc_id": pa.ListArray.from_arrays(pa.array([0, end - begin], pa.int32()), own.column("doc_id")),
                    "training": pa.array([own.column("training").to_numpy(zero_copy_only=False).astype("?").tobytes()]),
                    "first": pa.array([words.first.astype("<i8").tobytes()]),
                    "tokens": pa.array([tokens.astype("<u4").tobytes()]),
                    "words": pa.array([distinct.tobytes()])})
                number += 1

    return docs.select("doc_id", "text", "training").mapInArrow(
        encode, f"slice bigint, doc_id array<{id_type}>, training binary, first binary, tokens binary, words binary")


def _unpack(row: dict) -> tuple[np.ndarray, ...]:
    return (np.frombuffer(row["training"], "?"), np.frombuffer(row["first"], "<i8"),
            np.frombuffer(row["tokens"], "<u4"), np.frombuffer(row["words"], "<u8"))


def count_words(corpus: DataFrame) -> DataFrame:
    """Each distinct word of every slice with its count ``c`` in all training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                training, first, tokens, words = _unpack(row)
                used = np.bincount(tokens[np.repeat(training, np.diff(first))], minlength=len(words))
                yield pa.RecordBatch.from_pydict({
                    "slice": np.full(len(words), row["slice"]), "place": np.arange(len(words), dtype=np.int32),
                    "word": words.view(np.int64), "n": used.astype(np.int64)})

    rows = corpus.select("slice", "training", "first", "tokens", "words").mapInArrow(
        count, "slice bigint, place int, word bigint, n bigint")
    total = rows.groupBy("word").agg(F.sum("n").alias("c"))
    return rows.select("slice", "place", "word").join(total, "word")


def class_sequences(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the training texts of a slice, each text closed by the end class, and text starts."""
    training, first, tokens, words = _unpack(row)
    classes = (words[tokens] & np.uint64(CLASSES - 1)).astype(np.int32)
    closed = np.insert(classes, first[1:], CLASSES)
    first = first + np.arange(len(first))
    return closed[np.repeat(training, np.diff(first))], np.concatenate([[0], np.cumsum(np.diff(first)[training])])


def _summed(corpus: DataFrame, width: int, add) -> list[Row]:
    """Sum over the corpus of the tables that ``add(row)`` gives for a slice, as rows (table, place, sums)."""
    names = [f"s{i}" for i in range(width)]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: list[np.ndarray] = []
        for batch in batches:
            for row in batch.to_pylist():
                tables = add(row)
                total = [a + b for a, b in zip(total, tables, strict=True)] if total else tables
        for number, table in enumerate(total):
            yield pa.RecordBatch.from_pydict({
                "number": np.full(len(table), number, dtype=np.int32), "place": np.arange(len(table), dtype=np.int32),
                **dict(zip(names, table.T.astype(np.float64), strict=True))})

    rows = corpus.select("training", "first", "tokens", "words").mapInArrow(
        partial, "number int, place int, " + ", ".join(f"{n} double" for n in names))
    return rows.groupBy("number", "place").agg(*[F.sum(n).alias(n) for n in names]).collect()


def _tables(rows: list[Row], sizes: list[int], width: int) -> list[np.ndarray]:
    tables = [np.zeros((size, width)) for size in sizes]
    for number, place, *sums in rows:
        tables[number][place] = sums
    return tables


def expected_counts(row: dict, model: Model) -> list[np.ndarray]:
    """Baum-Welch counts of one slice: by class and state, of moves, and of first states."""
    classes, first = class_sequences(row)
    states = len(model.start)
    begin = np.concatenate([np.arange(a, b, STRETCH) for a, b in zip(first[:-1], first[1:], strict=True)] or [first[:0]])
    length = np.minimum(np.repeat(first[1:], -(-np.diff(first) // STRETCH)) - begin, STRETCH)
    counts = [np.zeros((CLASSES + 2, states)), np.zeros((states, states)), np.zeros((1, states))]
    move, emit = model.move.astype(np.float32), model.emit.astype(np.float32)
    for low in range(0, len(begin), 4096):
        at, size = begin[low:low + 4096], length[low:low + 4096]
        step = np.arange(size.max())[:, None]
        symbol = np.where(step < size, classes[np.minimum(at + step, len(classes) - 1)], CLASSES + 1)
        seen = emit[symbol]
        forward, scale = np.empty_like(seen), np.empty(symbol.shape + (1,), dtype=np.float32)
        now = model.start.astype(np.float32) * seen[0]
        for t in range(len(symbol)):
            if t:
                now = (forward[t - 1] @ move) * seen[t]
            scale[t] = now.sum(axis=1, keepdims=True)
            forward[t] = now / scale[t]
        back = np.ones_like(forward[0])
        for t in range(len(symbol) - 1, -1, -1):
            ahead = seen[t] * back / scale[t]
            if t:
                real = ahead * (symbol[t] <= CLASSES)[:, None]
                counts[1] += move * (forward[t - 1].T @ real)
            forward[t] *= back
            back = ahead @ move.T
        counts[2] += forward[0].sum(axis=0)
        for s in range(states):
            counts[0][:, s] += np.bincount(symbol.ravel(), weights=forward[:, :, s].ravel(), minlength=CLASSES + 2)
    return counts


def seed_model(company: np.ndarray, seeds: np.ndarray, usual: np.ndarray, states: int) -> Model:
    """First tables: each state prefers the company of one frequent class, chosen far from the others."""
    share = company / np.maximum(company.sum(axis=1, keepdims=True), 1e-9)
    distance, chosen = np.linalg.norm(share - share.mean(axis=0), axis=1), []
    for _ in range(states):
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, np.linalg.norm(share - share[chosen[-1]], axis=1))
        distance[chosen] = -1.0
    emit = np.repeat(usual[:, None], states, axis=1)
    emit[seeds] = 0.1 * emit[seeds] + 0.9 * usual[seeds].sum() * share[chosen].T
    emit /= emit.sum(axis=0)
    move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    return Model(np.full(states, 1 / states), move, np.vstack([emit, np.ones((1, states))]))


def updated_model(counts: list[np.ndarray], kinds: np.ndarray) -> Model:
    """Tables from expected counts; each kind of word of a class counts once more, shared by all states."""
    by_class, moves, first = counts
    by_class = by_class[:-1]
    share = (by_class.sum(axis=0) + 1e-3) / (by_class.sum() + 1e-3 * len(first[0]))
    emit = by_class + share * kinds[:, None]
    moves, first = moves + share, first[0] + share
    return Model(first / first.sum(), moves / moves.sum(axis=1, keepdims=True),
                 np.vstack([emit / emit.sum(axis=0), np.ones((1, len(share)))]))


def train(corpus: DataFrame, kinds: np.ndarray, uses: np.ndarray, states: int = STATES, rounds: int = ROUNDS) -> Model:
    """Fit the model to all training texts; ``kinds`` and ``uses`` are the kinds of words and the tokens of each class."""
    seeds = np.argsort(-uses[:-1], kind="stable")[:SEEDS]
    column = np.full(CLASSES + 1, SEEDS)
    column[seeds] = np.arange(SEEDS)

    def company(row: dict) -> list[np.ndarray]:
        classes, first = class_sequences(row)
        texts = len(first) - 1
        cell = np.repeat(np.arange(texts), np.diff(first)) * (SEEDS + 1) + column[classes]
        held = np.sqrt(np.bincount(cell, minlength=texts * (SEEDS + 1)).reshape(texts, SEEDS + 1)[:, :SEEDS])
        return [held.T @ held]

    usual = (uses + kinds) / (uses + kinds).sum()
    model = seed_model(_tables(_summed(corpus, SEEDS, company), [SEEDS], SEEDS)[0], seeds, usual, states)
    for _ in range(rounds):
        current = model
        rows = _summed(corpus, states, lambda row, m=current: expected_counts(row, m))
        model = updated_model(_tables(rows, [CLASSES + 2, states, 1], states), kinds)
    return model


def log_likelihood(classes: np.ndarray, first: np.ndarray, model: Model) -> np.ndarray:
    """Natural log of the probability of each class sequence, by the scaled forward recursion."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, total = first[:-1][order], np.zeros(len(order))
    going = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), side="left")
    now = np.tile(model.start, (len(order), 1))
    for t, live in enumerate(going.tolist()):
        now = (now[:live] @ model.move if t else now[:live]) * model.emit[classes[begin[:live] + t]]
        scale = now.sum(axis=1)
        now /= scale[:, None]
        total[:live] += np.log(scale)
    out = np.empty(len(order))
    out[order] = total
    return out


def score_texts(docs: DataFrame, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Train on the rows of ``docs`` marked ``training`` and score all rows.

    ``docs`` has ``doc_id``, ``text`` and ``training``; other columns are left
    out. Words are runs of non-blanks with A-Z in lower case; every text ends
    with one more token, so a null or empty text has one. Per row: ``n_tokens``,
    ``n_known`` (tokens met in training), ``train_tokens``, ``base_score`` (log10
    probability by smoothed word frequencies) and ``score`` (by the model).
    Repeated rows count as often as they occur; an empty table gives no rows.
    """
    corpus = written(encode_corpus(docs.withColumn("training", F.coalesce("training", F.lit(False)))), "markov-corpus")
    known = written(count_words(corpus), "markov-words")
    word_class = F.col("word").bitwiseAND(F.lit(CLASSES - 1)).alias("class")
    distinct, uses = np.zeros(CLASSES + 1), np.zeros(CLASSES + 1)
    vocabulary = known.where("c > 0").groupBy("word").agg(F.first("c").alias("c"))
    for row in vocabulary.groupBy(word_class).agg(F.count("*"), F.sum("c")).collect():
        distinct[row[0]], uses[row[0]] = row[1], row[2]
    ends = docs.where("training").count()
    uses[CLASSES] = ends
    all_tokens, all_words = uses.sum(), distinct.sum() + (ends > 0)
    unknown = (all_words + 1) / (all_words + CLASSES)  # weight of a class's unknown word; about 1 in a large corpus
    kinds = distinct + unknown
    kinds[CLASSES] = 1
    model = train(corpus, kinds, uses, states, rounds)
    room = uses + kinds

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        training, first, tokens, words = _unpack(row)
        count = np.zeros(len(words))
        count[counts.column("place").to_numpy()] = counts.column("c").to_numpy()
        word_classes = (words & np.uint64(CLASSES - 1)).astype(np.int64)

        def per_text(values: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0.0], np.cumsum(values[tokens])])
            return total[first[1:]] - total[first[:-1]]

        n = np.diff(first) + 1
        sequence = np.insert(word_classes[tokens], first[1:], CLASSES)
        hidden = log_likelihood(sequence, first + np.arange(len(first)), model) / np.log(10)
        return pa.table({
            "doc_id": texts.column("doc_id").combine_chunks().values, "training": training, "n_tokens": n,
            "n_known": np.rint(per_text((count > 0).astype(float))).astype(np.int64) + int(ends > 0),
            "train_tokens": np.full(len(n), int(all_tokens)),
            "base_score": per_text(np.log10(count + 1)) + np.log10(ends + 1) - n * np.log10(all_tokens + all_words + 1),
            "score": hidden + per_text(np.log10(np.where(count > 0, count + 1, unknown) / room[word_classes]))})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return corpus.groupBy("slice").cogroup(known.select("slice", "place", "c").groupBy("slice")).applyInArrow(
        score, f"doc_id {id_type}, training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
               "base_score double, score double")
