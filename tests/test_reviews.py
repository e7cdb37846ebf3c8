"""Review jobs and batch accounting on hand-worked rows. Hosts, users and commands are made up for the tests."""

from __future__ import annotations

import datetime as dt

from fleetlens.operators.capacity import batch_accounting
from fleetlens.operators.reviews import image_health, launch_outcomes, metric_corrections, ramp_review, rollout_effect
from fleetlens.schemas import CLOUD_STATUS, HOST_ROUNDS, LAUNCHES, PROC_SNAPSHOTS, PROFILE_LINES, QUEUE_JOBS, VM_LISTINGS, WORKSPACES
from fleetlens.sinks import merge_by_day


def at(minute: int, day: int = 6, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, 12, minute, second)


SUMMARY = ("cloud string, snapshot_ts timestamp, ip string, reachable boolean, payloads bigint, fillers bigint, pilots bigint, "
           "cpus bigint, idle_s bigint")


def test_usage_is_the_growth_of_run_time(spark):
    home = "/home/ana/run"
    rows = [(at(0), "j1", "R", 100, home), (at(0), "j1", "R", 100, home), (at(5), "j1", "R", 250, home), (at(0, 7), "j1", "C", 300, home),
            (at(0), "j2", "R", 90, "/home/ana"), (at(5), "j2", "R", 30, "/home/ana"), (at(5), "j3", "I", 60, home),
            (at(5), "j4", "C", 7, "/data/home/ana"), (at(6), "j5", "R", None, home), (at(6), "j6", "C", 0, None)]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in batch_accounting(spark.createDataFrame(rows, QUEUE_JOBS)).collect()}
    first, second = at(0).date(), at(0, 7).date()
    # j1 gives 250 and then 50; j2 started anew, so it gives 90 and 30.
    assert got == {("ana", first): (370, 2, 0), ("ana", second): (50, 1, 1), (None, first): (7, 2, 2)}


def test_reports_belong_to_the_latest_launch(spark):
    launches = [(1, at(0, second=30), "a", "u"), (2, at(10), "a", "u"), (3, at(10), "a", "u"), (3, at(10), "a", "u"),
                (4, at(0), None, "u"), (5, at(0), "b", "u"), (6, at(0), "mute", "u")]
    reports = [("c", at(0), "1", "a", "Running", None), ("c", at(2), "1", "a", "Starting", at(50)), ("d", at(5), "1", "a", "Running", at(40)),
               ("c", at(5), "1", "a", "Running", at(45)), ("c", at(10), "2", "a", "Running", None), ("c", at(3), "3", "b", "Starting", None)]
    got = {r["launch_id"]: tuple(r)[3:] for r in launch_outcomes(
        spark.createDataFrame(launches, LAUNCHES), spark.createDataFrame(reports, WORKSPACES)).collect()}
    none = (None,) * 5
    assert got == {1: (at(2), at(5), at(5), 270, at(45), "gone"), 2: (*none, "never_seen"), 3: (at(10), at(10), at(10), 0, None, "present"),
                   4: (*none, "failed"), 5: (at(3), None, at(3), None, None, "never_ran"), 6: (*none, "never_seen")}


def test_images_whose_vms_stay_silent_have_no_payload_share(spark):
    listed = [("c", at(0), "scheduler", v, i, v, image, None, None, None) for i, (v, image) in enumerate([("1", "good"), ("2", "good"), ("3", "bad")])]
    listed += [("c", at(0), "provider", v, None, None, None, v, "ACTIVE", f"net=10.0.0.{v}") for v in "123"]
    rounds = [("c", at(0), f"10.0.0.{v}", 1, v != "3", 8, at(0)) for v in "123"]
    procs = [("c", at(0), ip, 5, 1, "slot01", cmd) for ip, cmd in
             [("10.0.0.1", "condor_starter"), ("10.0.0.2", "python athena.py"), ("10.0.0.3", "basf2 x")]]
    got = {r["image"]: tuple(r)[3:] for r in image_health(
        spark.createDataFrame(listed, VM_LISTINGS), spark.createDataFrame(rounds, HOST_ROUNDS), spark.createDataFrame(procs, PROC_SNAPSHOTS)).collect()}
    assert got == {"good": (2, 2, 2, 1, 1, 0.5), "bad": (1, 1, 0, 0, 0, 0.0)}


def test_a_raise_lasts_until_the_next(spark):
    def status(minute: int, current: int, most: int) -> tuple:
        return ("c", at(minute), True, current, most, "h", 1, None, True, {}, 9, 1, 1)

    statuses = [status(0, 2, 2), status(5, 2, 4), status(10, 3, 3), status(15, 4, 3), status(20, 4, 6), status(20, 4, 6)]
    rounds = [("c", at(m), ip, 1, True, 8, at(m)) for ip, start in [("old", 0), ("a", 5), ("b", 15), ("d", 20)] for m in range(start, 30, 5)]
    procs = [("c", at(25), "a", 5, 1, "slot01", "basf2 x"), ("c", at(15), "b", 5, 1, "slot01", "basf2 x")]
    got = sorted(tuple(r)[1:] for r in ramp_review(
        spark.createDataFrame(statuses, CLOUD_STATUS), spark.createDataFrame(rounds, HOST_ROUNDS), spark.createDataFrame(procs, PROC_SNAPSHOTS)).collect())
    assert got == [(at(5), 2, 4, at(15), 600, 2, 2, 1200), (at(20), 4 - 1, 6, None, None, 1, 0, None)]


def test_hosts_count_under_the_state_of_their_latest_profile(spark):
    rounds = spark.createDataFrame([("c", at(m), "a", 1, True, 8, at(m)) for m in (0, 5, 10, 15)], HOST_ROUNDS)
    lines = spark.createDataFrame([("c", at(5), "a", 1, "#one"), ("c", at(15), "a", 1, "one"), ("c", at(15), "a", 2, "#two")], PROFILE_LINES)
    summary = spark.createDataFrame([("c", at(m), "a", True, p, 0, 4, 8, 60 * (m == 10)) for m, p in [(0, 4), (5, 3), (10, 2), (15, 4)]], SUMMARY)
    features = {"first": "one", "second": "two"}
    got = {tuple(r)[2:4]: tuple(r)[4:] for r in rollout_effect(summary, rounds, lines, features).collect()}
    before, after = (1, 2, 8, 5, 62, 1), (1, 1, 4, 4, 100, 0)
    assert got == {("first", "off"): before, ("first", "on"): after, ("second", "absent"): before, ("second", "off"): after}
    many = features | {f"f{i}": f"marker {i}" for i in range(300)}
    rows = {tuple(r)[2:4]: tuple(r)[4:] for r in rollout_effect(summary, rounds, lines, many).collect()}
    assert len(rows) == 304 and got.items() <= rows.items()


def test_late_answers_correct_the_published_metrics(spark, tmp_path):
    rounds = spark.createDataFrame([("c", at(0), "a", 1, True, 8, at(10)), ("c", at(0), "b", 2, True, 4, at(10, second=1)),
                                    ("d", at(0), "a", 1, True, 8, at(1))], HOST_ROUNDS)
    summary = spark.createDataFrame([("c", at(0), "a", True, 2, 0, 2, 8, 0), ("c", at(0), "b", True, 1, 0, 2, 4, 120),
                                     ("d", at(0), "a", True, 1, 0, 1, 8, 0)], SUMMARY)
    changes = metric_corrections(summary, rounds)
    got = {r["name"]: (r["entity"], r["old_value"], r["new_value"]) for r in changes.collect()}
    assert got == {"basf2_jobs": ("c", 2, 3), "all_jobs": ("c", 2, 4), "CPUs": ("c", 8, 12), "basf2_ratio": ("c", 100, 75),
                   "condor_ratio": ("c", 25, 33), "average_runtime_without_basf2": ("c", 0, 2)}
    assert metric_corrections(summary, rounds, delay_s=601).isEmpty()
    for _ in range(2):
        merge_by_day(changes, str(tmp_path / "corrections"))
    assert spark.read.parquet(str(tmp_path / "corrections")).count() == len(got)
