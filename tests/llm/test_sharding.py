"""Sharding: least transfers, near equal bytes, gapless slots."""

from __future__ import annotations

import random
import zlib
from itertools import product

import pytest

from fleetlens.llm import queries
from fleetlens.llm.sharding import cheapest_transfers, reshard


def test_transfers_are_cheapest():
    # Shard 1 must shed 4; sending them through shard 0's surplus would cost more.
    assert cheapest_transfers([6, 9, 0], [5, 5, 5], [[0, 1, 1], [1, 0, 1], [1, 1, 0]]) == [[5, 0, 1], [0, 5, 4], [0, 0, 0]]
    # Both prefer new shard 0, which is too small; the one with the cheaper second choice gives way.
    assert cheapest_transfers([4, 4], [4, 4], [[1, 2], [1, 9]]) == [[0, 4], [4, 0]]


def splits(total: int, parts: int):
    """All ways to send ``total`` units to so many shards."""
    return [(*head, total - sum(head)) for head in product(range(total + 1), repeat=parts - 1) if sum(head) <= total]


def test_no_other_transfers_cost_less():
    rng = random.Random(7)
    for _ in range(60):
        sizes, cost = [rng.randint(0, 4) for _ in range(3)], [[rng.randint(0, 5) for _ in range(3)] for _ in range(3)]
        room = list(rng.choice(splits(sum(sizes), 3)))

        def price(sent):
            return sum(a * c for row, costs in zip(sent, cost) for a, c in zip(row, costs))

        fitting = [m for m in product(*[splits(n, 3) for n in sizes]) if [sum(col) for col in zip(*m)] == room]
        found = cheapest_transfers(sizes, room, cost)
        assert [sum(row) for row in found] == sizes and [sum(col) for col in zip(*found)] == room
        assert price(found) == min(map(price, fitting))


def test_few_bytes_move_and_own_output_stays_whole(spark, tmp_path):
    """Files of partition folders share their names, as those that resharding writes do."""
    rng = random.Random(8)
    rows = [(i, "x" * rng.randint(1, 60), i % 4 if i % 10 else 0) for i in range(8000)]
    (spark.createDataFrame(rows, "doc_id bigint, text string, part int").repartition(1, "part").write
     .partitionBy("part").parquet(str(tmp_path / "old")))
    first = reshard(spark, str(tmp_path / "old"), str(tmp_path / "new"), 4).select("row.*", "shard", "slot").collect()
    assert sorted(r["doc_id"] for r in first) == list(range(8000))
    size = {i: len(t) + 1 for i, t, _ in rows}
    held = [sum(size[i] for i, _, p in rows if p == part) for part in range(4)]
    moved = sum(size[r["doc_id"]] for r in first if r["shard"] != r["part"])
    assert moved <= sum(max(0, n - sum(held) / 4) for n in held) + 4 * 61
    again = reshard(spark, str(tmp_path / "new"), str(tmp_path / "newer"), 3, text="row.text").select("row.row.doc_id", "shard", "slot").collect()
    assert sorted(r["doc_id"] for r in again) == list(range(8000))
    for found, shards in ((first, 4), (again, 3)):
        for s in range(shards):
            assert sorted(r["slot"] for r in found if r["shard"] == s) == list(range(sum(r["shard"] == s for r in found)))
