"""Worked examples with hand-computed answers, one or two per rule.

Hosts, users, commands and counter values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from fleetlens.operators import capacity as C
from fleetlens.operators import network as N
from fleetlens.operators import processes as P
from fleetlens.operators import reports as RP
from fleetlens.operators import rollout as R
from fleetlens.operators import sandbox as SB
from fleetlens.operators import slots as SL
from fleetlens.operators import utilization as U
from fleetlens.schemas import (
    ACCEPTED_HOSTS, CLOUD_STATUS, HOST_ROUNDS, PROC_SNAPSHOTS, PROFILE_LINES, QUEUE_JOBS,
    SANDBOX_FILES, TX_COUNTERS,
)

T0 = dt.datetime(2026, 3, 6, 12, 0)
SUMMARY = ("cloud string, snapshot_ts timestamp, ip string, reachable boolean, payloads bigint, "
           "fillers bigint, pilots bigint, cpus bigint, idle_s bigint")


def test_cloud_sums_ratios_and_stalls(spark):
    summary = spark.createDataFrame([
        ("c", T0, "a", True, 8, 0, 8, 8, 0), ("c", T0, "b", True, 5, 1, 7, 8, 900),
        ("c", T0, "d", True, 0, 2, 3, 8, 2700), ("c", T0, "e", False, None, None, None, None, None),
    ], SUMMARY)
    f = U.cloud_figures(summary).collect()[0]
    assert (f.payload_jobs, f.filler_jobs, f.all_jobs, f.cpus, f.vms) == (13, 3, 18, 24, 4)
    assert (f.payload_ratio, f.filler_ratio, f.slot_ratio) == (72, 16, 75)
    assert (f.stalled_vms, f.avg_idle_min) == (3, 20)
    g = U.stall_summary(summary, count_unreachable=False).collect()[0]
    assert (g.stalled_vms, g.avg_idle_min) == (2, 30)
    silent = U.cloud_figures(summary.filter("ip = 'e'")).collect()[0]
    assert (silent.payload_jobs, silent.all_jobs, silent.payload_ratio, silent.slot_ratio, silent.vms) == (
        0, 0, 0, 0, 1)


def test_payload_profiles(spark):
    cmds = ["bash basf2exec.sh", "basf2 x.py", "python athena.py", "basf2exec"]
    proc = spark.createDataFrame([("c", T0, "h", i, 1, "u", c) for i, c in enumerate(cmds)], PROC_SNAPSHOTS)

    def payloads(profile):
        return sorted(r["cmd"] for r in P.classify_processes(proc, profile).filter("is_payload").collect())
    assert payloads("belle_audit") == ["bash basf2exec.sh"]
    assert payloads("belle_metrics") == ["basf2 x.py", "basf2exec"]
    assert payloads("atlas") == ["python athena.py"]


def _walk_fixture(spark, files):
    proc = spark.createDataFrame([
        ("c", T0, "h", 10, 1, "condor", "condor_starter"),
        ("c", T0, "h", 11, 10, "slot01", "condor_exec /box/dir_10/condor_exec.exe"),
        ("c", T0, "h", 12, 11, "slot01", "sleep 60"),
    ], PROC_SNAPSHOTS)
    rows = [("c", T0, "h", "/box/dir_10", "DIRAC_x", kind, job, name, mtime, lines)
            for kind, job, name, mtime, lines in files]
    return proc, spark.createDataFrame(rows, SANDBOX_FILES)


def test_idle_age_from_the_newest_jobs_newest_file(spark):
    proc, files = _walk_fixture(spark, [
        ("jdl", "7", "7.jdl", dt.datetime(2026, 3, 6, 11, 0), 1),
        ("work", "7", "a", dt.datetime(2026, 3, 6, 11, 44, 50), None),
        ("work", "7", "b", dt.datetime(2026, 3, 6, 11, 30), None)])
    assert [r["idle_s"] for r in SB.pilot_idle_age(proc, files).collect()] == [960]


def test_idle_age_without_job_files_or_without_descriptions(spark):
    proc, files = _walk_fixture(spark, [("jdl", "7", "7.jdl", dt.datetime(2026, 3, 6, 11, 0), 1)])
    assert [r["idle_s"] for r in SB.pilot_idle_age(proc, files).collect()] == [0]
    proc, files = _walk_fixture(spark, [("pilot_log", None, "pilot.out", dt.datetime(2026, 3, 6, 11, 50), None)])
    assert [r["idle_s"] for r in SB.pilot_idle_age(proc, files).collect()] == [600]


def test_fillers_from_the_newest_description(spark):
    _, files = _walk_fixture(spark, [("jdl", "1", "1.jdl", dt.datetime(2026, 3, 6, 10, 0), 1),
                                     ("jdl", "2", "2.jdl", dt.datetime(2026, 3, 6, 11, 0), 2)])
    assert [r["fillers"] for r in SB.filler_jobs(files).collect()] == [2]


def test_payload_shortfall_sums_running_payloads_and_idle_slots(spark):
    hr = spark.createDataFrame([("c", T0, ip, i, True, 8, T0) for i, ip in enumerate(["a", "b", "old"])],
                               HOST_ROUNDS)
    procs = [("a", 100 + i, 1, "condor", "condor_starter") for i in range(8)]
    procs += [("a", 200 + i, 100 + i, f"slot{i + 1:02d}", "bash basf2exec.sh") for i in range(7)]
    procs += [("b", 300, 1, "condor", "condor_starter")]
    procs += [("old", 400, 1, "condor", "condor_starter")]
    proc = spark.createDataFrame([("c", T0, ip, pid, ppid, o, cmd) for ip, pid, ppid, o, cmd in procs],
                                 PROC_SNAPSHOTS)
    accepted = spark.createDataFrame([("c", "old")], ACCEPTED_HOSTS)
    got = SL.payload_shortfall(hr, proc, accepted, 8).collect()
    assert [(r["running_on_flagged"], r["idle_slot_count"]) for r in got] == [(7, 9)]


def test_ramp_up_counts_the_payloads_of_the_clouds_experiment(spark):
    # 14 ATLAS payloads on two new hosts, each with one slot idle: too many for growth, yet none for BELLE.
    hosts = [("c", T0, ip, i, True, 8, T0) for i, ip in enumerate("ab")]
    procs = [("c", T0, ip, i, 1, "condor", "condor_starter") for ip in "ab" for i in range(2, 10)]
    procs += [("c", T0, ip, 20 + i, 2, f"slot0{i}", "python athena.py") for ip in "ab" for i in range(1, 8)]
    hr, proc = spark.createDataFrame(hosts, HOST_ROUNDS), spark.createDataFrame(procs, PROC_SNAPSHOTS)
    accepted = spark.createDataFrame([], ACCEPTED_HOSTS)
    status = spark.createDataFrame([("c", T0, True, 5, 5, "head", None, "kvm", True, {}, 9, 2, 10)], CLOUD_STATUS)
    depth = spark.createDataFrame([(T0, 151, True)], "snapshot_ts timestamp, idle_jobs bigint, enough boolean")
    decisions = [C.scale_up_advice(status, SL.payload_shortfall(hr, proc, accepted, 8, profile), depth).collect()[0]["decision"]
                 for profile in ("belle_audit", "atlas")]
    assert decisions == ["set_limit", "wait_payload"]


def test_ramp_steps_toward_the_target(spark):
    def status(cloud, current, maximum):
        return (cloud, T0, True, current, maximum, "head", None, "kvm", True, {}, 250, 5, 10)
    cs = spark.createDataFrame([status("a", 240, 240), status("b", 248, 248), status("c", 260, 260),
                                status("d", 239, 240)], CLOUD_STATUS)
    shortfall = spark.createDataFrame([], "cloud string, snapshot_ts timestamp, running_on_flagged bigint, "
                                          "idle_slot_count bigint")
    depth = spark.createDataFrame([(T0, 151, True)], "snapshot_ts timestamp, idle_jobs bigint, enough boolean")
    got = {r["cloud"]: (r["decision"], r["new_limit"], r["done"], r["wait_min"])
           for r in C.scale_up_advice(cs, shortfall, depth).collect()}
    assert got == {"a": ("set_limit", 245, False, 5), "b": ("set_limit", 250, True, None),
                   "c": ("set_limit", 250, True, None), "d": ("wait_boot", None, None, 10)}


def test_queue_gate_counts_idle_jobs_strictly_above_the_threshold(spark):
    jobs = [(T0, f"1.{i}", "I", 0, None) for i in range(150)] + [(T0, "2.0", "I", 61, None)]
    later = [(T0 + dt.timedelta(minutes=1), j, s, r, d) for _, j, s, r, d in jobs]
    later.append((T0 + dt.timedelta(minutes=1), "3.0", "I", 120, None))
    got = C.queue_depth(spark.createDataFrame(jobs + later, QUEUE_JOBS)).orderBy("snapshot_ts").collect()
    assert [(r["idle_jobs"], r["enough"]) for r in got] == [(150, False), (151, True)]


def test_midnight_baseline_carries_over_a_day_without_a_midnight_sample(spark):
    # Local times in America/Vancouver (UTC-8 before March 8, 2026).
    local = [(dt.datetime(2026, 3, 1, 23, 58), 1000), (dt.datetime(2026, 3, 1, 23, 59), 1500),
             (dt.datetime(2026, 3, 2, 0, 0), 1700), (dt.datetime(2026, 3, 2, 0, 1), 2000),
             (dt.datetime(2026, 3, 3, 0, 1), 5000), (dt.datetime(2026, 3, 3, 0, 2), 100)]
    tx = spark.createDataFrame([("s", t + dt.timedelta(hours=8), b, t) for t, b in local], TX_COUNTERS)
    assert [r["sent_bytes"] for r in N.daily_egress(tx).orderBy("ts").collect()] == [
        0, 500, 0, 300, 3300, -1600]
    assert [r["sent_bytes"] for r in N.daily_egress(tx, reset="calendar_day").orderBy("ts").collect()] == [
        0, 500, 0, 300, 0, -4900]


def test_bundle_rollout_counts_only_fully_flipped_hosts(spark):
    hr = spark.createDataFrame([("c", T0, f"h{i}", i, True, 8, T0) for i in (1, 2, 3)], HOST_ROUNDS)
    markers = list(R.FEATURES.values())
    off = {1: markers[:2], 2: markers, 3: markers}
    pl = spark.createDataFrame([("c", T0, f"h{h}", n, "#" + m) for h, ms in off.items()
                                for n, m in enumerate(ms, 1)], PROFILE_LINES)
    plan = R.bundle_rollout_plan(R.feature_status(hr, pl), "enable", quantity=1)
    assert sorted((r["ip"], r["flips"], r["counted"]) for r in plan.collect()) == [
        ("h1", 2, False), ("h2", 3, True)]


def test_job_readiness_labels(spark):
    t1 = T0 + dt.timedelta(minutes=1)
    q = spark.createDataFrame([
        (T0, "1.0", "I", 0, None), (t1, "2.0", "I", 0, None), (t1, "3.0", "R", 60, None),
        (t1, "4.0", "H", 60, None), (t1, "5.0", "C", 60, "/home/u/out"), (t1, "5.0", "C", 60, "/home/u/out"),
    ], QUEUE_JOBS)
    got = {r["job_id"]: (r["readiness"], r["submit_dir"]) for r in C.job_readiness(q).collect()}
    assert got == {"1.0": ("not_found", None), "2.0": ("waiting", None), "3.0": ("running", None),
                   "4.0": ("not_completed", None), "5.0": ("ready", "/home/u/out")}


def test_outage_streaks_join_across_midnight_and_break_on_gaps(spark):
    def at(day, h, m):
        return dt.datetime(2026, 3, day, h, m)
    down = [at(6, 23, 50), at(6, 23, 55), at(7, 0, 0), at(7, 0, 5),      # one run over midnight
            at(7, 0, 15),                                               # a missed round ends it
            at(7, 23, 55), at(8, 0, 0)]                                 # a second midnight run
    up = [at(7, 0, 20), at(7, 23, 50)]
    rows = [("c", t, "h", 1, False, None, t) for t in down] + [("c", t, "h", 1, True, 8, t) for t in up]
    rows.append(("c", at(7, 0, 5), "h", 1, False, None, at(7, 0, 5)))  # an exact repeat
    got = sorted((r["start_ts"], r["end_ts"], r["rounds"]) for r in
                 RP.unreachable_streaks(spark.createDataFrame(rows, HOST_ROUNDS)).collect())
    assert got == [(at(6, 23, 50), at(7, 0, 5), 4), (at(7, 0, 15), at(7, 0, 15), 1),
                   (at(7, 23, 55), at(8, 0, 0), 2)]
    late = rows + [("c", at(6, 23, 57), "h", 1, True, 8, at(6, 23, 57))]   # an answered round in between
    got = sorted((r["start_ts"], r["rounds"]) for r in
                 RP.unreachable_streaks(spark.createDataFrame(late, HOST_ROUNDS)).collect())
    assert got[:2] == [(at(6, 23, 50), 2), (at(7, 0, 0), 2)]


def test_stall_episodes_break_on_a_missed_round(spark):
    rounds = [0, 5, 10, 20, 25]       # minutes after T0; the round at 15 had a payload
    ages = spark.createDataFrame(
        [("c", T0 + dt.timedelta(minutes=m), "h", 7, 8, "/box", 60 * (m + 1)) for m in rounds],
        "cloud string, snapshot_ts timestamp, ip string, pilot_pid bigint, leaf_pid bigint, sandbox string, "
        "idle_s bigint")
    got = sorted((r["start_ts"], r["rounds"], r["first_idle_s"], r["last_idle_s"])
                 for r in RP.stall_episodes(ages).collect())
    assert got == [(T0, 3, 60, 660), (T0 + dt.timedelta(minutes=20), 2, 1260, 1560)]


def test_bundle_preview_edits_every_flippable_feature_of_visited_hosts(spark):
    hr = spark.createDataFrame([("c", T0, f"h{i}", i, True, 8, T0) for i in (1, 2, 3)], HOST_ROUNDS)
    markers = list(R.FEATURES.values())
    lines = {1: ["#" + markers[0], "#" + markers[1], "# a comment"], 2: ["#" + m for m in markers],
             3: ["#" + m for m in markers]}
    pl = spark.createDataFrame([("c", T0, f"h{h}", n, text) for h, ls in lines.items()
                                for n, text in enumerate(ls, 1)], PROFILE_LINES)
    status = R.feature_status(hr, pl)
    plan = R.bundle_rollout_plan(status, "enable", quantity=1)
    got = sorted((r["ip"], r["line_no"], r["new_line"], r["edited"])
                 for r in R.bundle_rollout_preview(plan, status, pl, "enable").collect())
    assert got == [("h1", 1, markers[0], True), ("h1", 2, markers[1], True), ("h1", 3, "# a comment", False),
                   ("h2", 1, markers[0], True), ("h2", 2, markers[1], True), ("h2", 3, markers[2], True)]
