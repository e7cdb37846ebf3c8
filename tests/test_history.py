"""The stored VM history: hand-worked intervals, and merges of listings in any order."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fleetlens.plans.inventory import vm_history
from fleetlens.schemas import VM_LISTINGS


def at(n: int) -> dt.datetime:
    return dt.datetime(2026, 3, 6) + dt.timedelta(minutes=15 * n)


def row(n: int, vm: str, source: str, status: str | None = None, cloud: str = "vela-1") -> tuple:
    return (cloud, at(n), source, vm, None, None, None, None, status, None)


def save(spark, rows: list[tuple], folder) -> str:
    spark.createDataFrame(rows, VM_LISTINGS).write.mode("overwrite").parquet(f"{folder}/vm_listings.parquet")
    return str(folder)


def intervals(df) -> list[tuple]:
    return sorted(((r["cloud"], r["vm_id"], r["valid_from"], r["valid_to"], r["presence"], r["status"], r["listings"])
                   for r in df.collect()), key=repr)


def test_hand_worked_intervals_and_late_rows(spark, tmp_path):
    first = [row(0, "a", "scheduler"), row(0, "a", "provider", "BUILD"), row(1, "a", "scheduler"), row(1, "a", "provider", "ACTIVE"),
             row(1, "a", "provider", "ACTIVE"), row(0, "b", "provider"), row(1, "x", "scheduler", cloud="amazon-r1")]
    store = str(tmp_path / "history")
    got = vm_history(spark, save(spark, first, tmp_path / "one"), store)
    assert intervals(got) == [
        ("vela-1", "a", at(0), at(1), "both", "BUILD", 1), ("vela-1", "a", at(1), None, "both", "ACTIVE", 1),
        ("vela-1", "b", at(0), at(1), "provider", None, 1)]
    # Later listings extend the open interval; "b" comes back after a gap.
    later = [row(2, "a", "scheduler"), row(2, "a", "provider", "ACTIVE"), row(3, "b", "provider")]
    got = intervals(vm_history(spark, save(spark, later, tmp_path / "two"), store))
    assert got == [
        ("vela-1", "a", at(0), at(1), "both", "BUILD", 1), ("vela-1", "a", at(1), at(3), "both", "ACTIVE", 2),
        ("vela-1", "b", at(0), at(1), "provider", None, 1), ("vela-1", "b", at(3), None, "provider", None, 1)]
    stored = spark.read.parquet(store).count()
    assert intervals(vm_history(spark, str(tmp_path / "two"), store)) == got
    assert spark.read.parquet(store).count() == stored
    # A row that arrives late closes the gap of "b" in part.
    late = [*first, row(1, "b", "provider")]
    got = intervals(vm_history(spark, save(spark, late, tmp_path / "three"), store))
    assert ("vela-1", "b", at(0), at(2), "provider", None, 2) in got and len(got) == 4


@pytest.mark.parametrize("seed", [1, 2])
def test_merges_in_any_order_equal_one_run(spark, tmp_path, seed):
    rng = random.Random(seed)
    rows = [row(n, vm, source, rng.choice(["ACTIVE", "ERROR", None]), cloud) for n in range(9) for vm in "abcd"
            for source in ("scheduler", "provider") for cloud in ("vela-1", "lyra-2") if rng.random() < 0.7]
    whole = intervals(vm_history(spark, save(spark, rows, tmp_path / "whole"), str(tmp_path / "at-once")))
    times = rng.sample(range(9), 9)
    for i in range(0, 9, 3):
        part = [r for r in rows if r[1] in [at(n) for n in times[i:i + 3]]]
        got = vm_history(spark, save(spark, part, tmp_path / f"part-{i}"), str(tmp_path / "in-parts"))
    assert intervals(got) == whole
