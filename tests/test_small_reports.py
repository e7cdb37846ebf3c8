"""Reports, inventories and parsers on hand-worked rows, which are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from fleetlens.operators import capacity, credentials, network, reports, rollout, slots
from fleetlens.operators.metrics import cloud_metric_rows
from fleetlens.operators.utilization import FIGURES
from fleetlens.plans.inventory import catalog_as_of
from fleetlens.schemas import (CAPTURE_LINES, CLOUD_STATUS, CREDENTIALS, HOST_ROUNDS, PROC_SNAPSHOTS, PROFILE_LINES, QUEUE_JOBS,
                               TX_COUNTERS)

DAY = dt.date(2026, 3, 6)


def at(minute: int, hour: int = 12, day: int = 6) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute)


def rows(table: DataFrame, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in (table.select(*columns) if columns else table).collect()), key=repr)


def captured(spark, kind: str, lines: list[str]) -> DataFrame:
    return spark.createDataFrame([(1, kind, "c", at(0), i, line) for i, line in enumerate(lines)], CAPTURE_LINES)


def test_headroom_and_the_catalogue_in_force(spark, tmp_path):
    status = spark.createDataFrame([("c", at(m), True, 3, 5, host, port, None, True, {}, 9, 1, 1) for m, host, port in
                                    [(5, "one", None), (10, "two", 99)]], CLOUD_STATUS)
    rounds = spark.createDataFrame([("c", at(m), ip, 1, True, 8, at(m)) for m in (0, 5, 9, 10) for ip in ("a", "b", "b")], HOST_ROUNDS)
    assert rows(capacity.capacity_headroom(status, rounds.where("ip = 'b' or minute(snapshot_ts) < 10"))) == [
        ("c", at(10), 1, 4, 2), ("c", at(5), 2, 3, 2)]
    rounds.write.parquet(str(tmp_path / "host_rounds.parquet"))
    status.write.parquet(str(tmp_path / "cloud_status.parquet"))
    assert rows(catalog_as_of(spark, str(tmp_path)), "snapshot_ts", "catalog_ts", "host", "port") == [
        (at(0), None, None, None), (at(10), at(10), "two", 99), (at(5), at(5), "one", 8443), (at(9), at(5), "one", 8443)]


def test_traffic_by_day_and_hour(spark):
    samples = spark.createDataFrame([(ip, at(m, h), n, at(m, h)) for ip, h, m, n in [
        ("a", 11, 0, 1000), ("a", 11, 30, 4600), ("a", 12, 0, 600), ("b", 11, 0, 5), ("b", 12, 0, 4205), ("d", 12, 0, 9)]], TX_COUNTERS)
    # Server 'a' restarted before noon, so its last reading counts in full.
    assert rows(network.top_egress_servers(samples, top=2)) == [(DAY, 1, "a", 4200), (DAY, 2, "b", 4200)]
    assert ("a", at(0, 11), 3600, 1.0) in rows(network.egress_hourly_rate(samples))


def test_daily_reports(spark):
    rounds = spark.createDataFrame([("c", at(0), "a", 1, True, 8, at(10)), ("c", at(0), "b", 2, True, 8, at(11)), ("c", at(0), "b", 2, True, 8, at(11))], HOST_ROUNDS)
    assert rows(reports.late_arrivals_report(rounds)) == [("c", DAY, 2, 1, 660)]
    idle = spark.createDataFrame([("c", at(0), 3), ("c", at(5), 1)], "cloud string, snapshot_ts timestamp, idle_count bigint")
    assert rows(reports.idle_slot_minutes(idle)) == [("c", DAY, 2, 20)]
    figures = spark.createDataFrame([("c", at(0), 50, 2), ("c", at(5), 75, 1), ("d", at(0), 0, 0)],
                                    "cloud string, snapshot_ts timestamp, payload_ratio bigint, stalled_vms bigint")
    assert rows(reports.fleet_daily_report(figures, idle.where("idle_count = 3"))) == [("c", DAY, 2, 62.5, 2, 1), ("d", DAY, 1, 0.0, 0, 0)]


def test_hosts_underfilled_most_of_the_day(spark):
    rounds = spark.createDataFrame([("c", at(m), ip, 1, True, 8, at(m)) for m in (0, 5) for ip in "ab"], HOST_ROUNDS)
    busy = [("c", at(0), "a", 1, 0, "slot01", "bash basf2exec.sh"), ("c", at(0), "a", 2, 0, "slot01", "condor_starter")]
    # 'a' is full in one of its two rounds, which is not most of them; 'b' never runs a payload.
    assert rows(slots.chronic_underfilled_hosts(rounds, spark.createDataFrame(busy, PROC_SNAPSHOTS)), "ip", "answered_rounds", "underfilled_rounds") == [("b", 2, 2)]


def test_renewals_and_job_lives(spark):
    checks = spark.createDataFrame([("ana", at(0, h), left, None, at(0), at(0)) for h, left in [(1, 900), (2, 300), (3, None), (4, 800), (5, 800)]], CREDENTIALS)
    assert rows(credentials.credential_renewals(checks)) == [("ana", 4, 1, 300)]
    jobs = spark.createDataFrame([(at(m), "j", s, n, "/d") for m, s, n in [(0, "I", 0), (5, "R", 60), (10, "R", 360), (15, "C", 350)]], QUEUE_JOBS)
    assert rows(capacity.job_lifecycle(jobs)) == [("j", at(0), at(15), at(5), at(15), 300, 360, "C")]


def test_feature_coverage_and_drift(spark):
    rounds = spark.createDataFrame([("c", at(m), ip, 1, True, 8, at(m)) for m in (0, 5) for ip in ("a", "b", "mute")], HOST_ROUNDS)
    lines = spark.createDataFrame([("c", at(0), "a", 1, "#one"), ("c", at(5), "a", 1, "one"), ("c", at(0), "b", 1, "x"), ("c", at(5), "b", 1, "x")], PROFILE_LINES)
    status = rollout.feature_status(rounds, lines, {"first": "one"})
    assert rows(rollout.feature_coverage(status)) == [("c", at(0), "first", 0, 1, 1), ("c", at(5), "first", 1, 0, 1)]
    assert rows(rollout.profile_drift(status)) == [("c", "a", "first", at(5), at(0), "off", "on")]


def test_published_names_and_units(spark):
    figures = spark.createDataFrame([("c", at(0), *range(1, 11))], f"cloud string, snapshot_ts timestamp, {', '.join(f'{f} bigint' for f in FIGURES)}")
    assert {r["name"]: (r["value"], r["unit"]) for r in cloud_metric_rows(figures).collect()} == {
        "basf2_jobs": (1, "Amount"), "filler_jobs": (2, "Amount"), "all_jobs": (3, "Amount"), "CPUs": (4, "Amount"), "number_VMs": (5, "Amount"),
        "basf2_ratio": (6, "Percentage"), "filler_ratio": (7, "Percentage"), "condor_ratio": (8, "Percentage"),
        "VMs_with_pilots_without_basf2": (9, "Amount"), "average_runtime_without_basf2": (10, "minutes")}
