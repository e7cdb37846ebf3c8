"""Warm-up, shared ramp-up, removal impact and profile outliers with hand-computed answers.

Hosts, commands and profile lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from fleetlens.operators.rollout import profile_outliers
from fleetlens.operators.uptake import host_warmup, shared_uptake

T = [dt.datetime(2026, 3, 6, 12, 5 * i) for i in range(5)]
ROUNDS = "cloud string, snapshot_ts timestamp, ip string, pos int, answered boolean, cpus int"
PROCS = "cloud string, snapshot_ts timestamp, ip string, pid bigint, ppid bigint, owner string, cmd string"


def test_warmup_counts_from_the_first_listing(spark):
    rounds = spark.createDataFrame(
        [("c", T[0], "old", 1, True, 8)] + [("c", t, "new", 2, t > T[1], 8) for t in T[1:]]
        + [("c", T[2], "mute", 3, False, None)], ROUNDS)
    procs = spark.createDataFrame([
        ("c", T[1], "new", 5, 1, "slot01", "basf2 before the host answered"),
        ("c", T[2], "new", 6, 1, "slot01", "condor_starter"), ("c", T[4], "new", 7, 6, "slot01", "python athena.py")], PROCS)
    got = {r["ip"]: tuple(r)[2:] for r in host_warmup(rounds, procs).collect()}
    assert got == {"new": (T[1], T[2], T[2], T[4], 900), "mute": (T[2], None, None, None, None)}


def test_shared_cloud_counts_payloads_of_both_experiments(spark):
    rounds = spark.createDataFrame([("c", T[0], ip, 1, ip != "d", 8) for ip in "abde"], ROUNDS)
    procs = spark.createDataFrame(
        [("c", T[0], "a", 1, 0, "slot01", "bash basf2exec.sh athena.py"), ("c", T[0], "a", 2, 0, "slot02", "python athena.py"),
         ("c", T[0], "e", 1, 0, "slot01", "python athena.py")]
        + [("c", T[0], "a", 10 + i, 0, f"slot0{i}", "condor_starter") for i in range(1, 4)], PROCS)
    accepted = spark.createDataFrame([("c", "b")], "cloud string, ip string")
    # 'a' has 2 payloads for 3 pilots and 6 idle slots; 'd' is silent; 'e' is not underfilled.
    assert [tuple(r)[2:] for r in shared_uptake(rounds, procs, accepted).collect()] == [(3, 1, 2, 1, 2, 6, True)]


def test_profile_outliers_need_a_majority(spark):
    lines = {"a": ["export X=1", "#mount"], "b": ["export X=1 ", "mount"], "d": ["# export X=1", "  "], "e": ["export X=1", "only here"],
             "f": ["mount"]}
    table = spark.createDataFrame([("c", T[0], ip, i, line) for ip, own in lines.items() for i, line in enumerate(own)],
                                  "cloud string, snapshot_ts timestamp, ip string, line_no int, line string")
    got = {tuple(r)[2:] for r in profile_outliers(table).collect()}
    assert got == {("d", "export X=1", "off", "on"), ("f", "export X=1", "absent", "on"), ("e", "only here", "on", "absent")}
