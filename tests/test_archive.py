"""The metrics archive on hand-worked rows: hours, days made from them, reruns and later hours."""

from __future__ import annotations

import datetime as dt

from fleetlens.operators.rollup import summary
from fleetlens.schemas import METRICS
from fleetlens.sinks import archive_metrics, read_archive


def row(hour: int, minute: int, value: int | None, day: int = 6) -> tuple:
    return ("vela-1", dt.datetime(2026, 3, day, hour, minute), "CPUs", "c", "g", value, "Amount", None)


def figures(spark, path: str) -> dict:
    return {(r["period"], r["start"].day, r["start"].hour): (r["samples"], r["min_value"], r["max_value"], r["mean_value"], r["last_value"])
            for r in summary(read_archive(spark, path)).collect()}


def test_hours_add_up_to_days_and_reruns_change_nothing(spark, tmp_path):
    path = str(tmp_path / "archive")
    first = spark.createDataFrame([row(0, 5, 4), row(0, 55, -2), row(0, 10, None), row(1, 0, 10), row(3, 0, None), row(0, 0, 7, day=7)], METRICS)
    archive_metrics(first, path)
    expected = {("hour", 6, 0): (2, -2, 4, 1.0, -2), ("hour", 6, 1): (1, 10, 10, 10.0, 10), ("hour", 7, 0): (1, 7, 7, 7.0, 7),
                ("day", 6, 0): (3, -2, 10, 4.0, 10), ("day", 7, 0): (1, 7, 7, 7.0, 7)}
    assert figures(spark, path) == expected
    archive_metrics(first, path)
    assert figures(spark, path) == expected
    # A later hour joins the day, and a corrected hour replaces the old one.
    archive_metrics(spark.createDataFrame([row(2, 0, 1), row(1, 0, 20)], METRICS), path)
    assert figures(spark, path) == expected | {
        ("hour", 6, 1): (1, 20, 20, 20.0, 20), ("hour", 6, 2): (1, 1, 1, 1.0, 1), ("day", 6, 0): (4, -2, 20, 5.75, 1)}


def test_values_beyond_a_long_in_total(spark, tmp_path):
    big = 2**62
    archive_metrics(spark.createDataFrame([row(0, i, big) for i in range(4)], METRICS), str(tmp_path / "big"))
    assert {v[3] for v in figures(spark, str(tmp_path / "big")).values()} == {float(big)}
