"""Hand-worked cases: small tables built here, with the rows that make each rule matter.

All hosts, commands, paths, counters and credentials below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens.operators import capacity as C
from fleetlens.operators import credentials as CR
from fleetlens.operators import hosts as HO
from fleetlens.operators import network as N
from fleetlens.operators import processes as P
from fleetlens.operators import rollout as R
from fleetlens.operators import sandbox as SB
from fleetlens.operators import slots as SL
from fleetlens.operators import trees as TR
from fleetlens.operators import utilization as U
from fleetlens.schemas import (
    CLOUD_STATUS, CREDENTIALS, HOST_ROUNDS, PROC_SNAPSHOTS, PROFILE_LINES, QUEUE_JOBS,
    SANDBOX_FILES, TX_COUNTERS,
)

T0 = dt.datetime(2026, 3, 6, 12, 0)
BOX = "/var/lib/condor/execute/dir_100"


def ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def fleet(spark):
    """One round of cloud c: h1 underfilled, h2 empty, h3 overfull, h4 silent."""
    hr = spark.createDataFrame([
        ("c", T0, "h1", 3, True, 8, T0), ("c", T0, "h1", 3, True, 8, T0),   # exact repeat
        ("c", T0, "h1", 9, True, None, T0),                                  # listed twice
        ("c", T0, "h2", 1, True, 4, T0),
        ("c", T0, "h3", 2, True, 8, T0),
        ("c", T0, "h4", 4, False, None, T0),
    ], HOST_ROUNDS)
    procs = [
        # h1: two pilots, one Belle audit payload in slot03 (also a repeated capture)
        ("h1", 1, 0, "root", "init"),
        ("h1", 100, 1, "condor", "condor_starter -f"),
        ("h1", 101, 100, "slot02", f"condor_exec {BOX}/condor_exec.exe"),
        ("h1", 105, 100, "slot02", "sleep 100"),
        ("h1", 102, 101, "slot02", "bash job.sh"),
        ("h1", 200, 1, "condor", "condor_starter -f"),
        ("h1", 201, 200, "slot03", "  bash basf2exec.sh run"),
        ("h1", 201, 200, "slot03", "  bash basf2exec.sh run"),
        ("h1", 202, 201, "slot03", "basf2 steering.py"),
        # h3: three payloads on two pilots
        ("h3", 300, 1, "condor", "condor_starter"),
        ("h3", 301, 1, "condor", "condor_starter"),
        ("h3", 310, 300, "slot01", "bash basf2exec.sh a"),
        ("h3", 311, 300, "slot02", "bash basf2exec.sh b"),
        ("h3", 312, 301, "slot04", "bash basf2exec.sh c"),
    ]
    proc = spark.createDataFrame([("c", T0, ip, pid, ppid, o, cmd) for ip, pid, ppid, o, cmd in procs],
                                 PROC_SNAPSHOTS)
    files = spark.createDataFrame([
        ("c", T0, "h1", BOX, "DIRAC_1", "jdl", "A", "A.jdl", ts(-180), 2),
        ("c", T0, "h1", BOX, "DIRAC_1", "jdl", "B", "B.jdl", ts(-60), 3),
        ("c", T0, "h1", BOX, "DIRAC_1", "work", "B", "out.log", ts(-29.75), None),
        ("c", T0, "h1", BOX, "DIRAC_1", "work", "B", "err.log", ts(-40), None),
        ("c", T0, "h1", BOX, "DIRAC_1", "work", "A", "old.log", ts(-5), None),
        ("c", T0, "h1", BOX, "DIRAC_1", "pilot_log", None, "pilot.out", ts(-1), None),
        ("c", T0, "h1", BOX + "9", "other", "jdl", "X", "X.jdl", ts(-1), 7),
    ], SANDBOX_FILES)
    return hr, proc, files


def test_host_counts_tell_silent_from_empty(fleet):
    hr, proc, _ = fleet
    got = rows(P.host_counts(hr, proc, "belle_audit"), "ip", "pos", "reachable", "payloads", "pilots", "cpus")
    assert got == [("h1", 3, True, 1, 2, 8), ("h2", 1, True, 0, 0, 4), ("h3", 2, True, 3, 2, 8),
                   ("h4", 4, False, None, None, None)]


def test_underfilled_reports_zero_over_zero_but_not_three_over_two(fleet):
    hr, proc, _ = fleet
    assert rows(SL.underfilled_hosts(hr, proc), "ip", "payloads", "pilots") == [("h1", 1, 2), ("h2", 0, 0)]


def test_idle_slots_are_expected_slots_minus_payload_owners(fleet):
    hr, proc, _ = fleet
    got = {r["ip"]: (r["idle_slots"], r["idle_count"]) for r in SL.idle_slots(hr, proc, 8).collect()}
    every = [f"slot{i:02d}" for i in range(1, 9)]
    assert got["h1"] == ([s for s in every if s != "slot03"], 7)
    assert got["h2"] == (every, 8)
    assert set(got) == {"h1", "h2"}
    assert {r["ip"]: r["idle_count"] for r in SL.idle_slots(hr, proc, 0).collect()} == {"h1": 0, "h2": 0}
    assert [r["idle_slots"][-1] for r in SL.idle_slots(hr, proc, 10).filter("ip = 'h2'").collect()] == ["slot10"]


def test_unreachable_hosts_and_prefix(fleet):
    hr, _, _ = fleet
    assert rows(HO.unreachable_hosts(hr), "ip", "pos") == [("h4", 4)]
    assert rows(HO.unreachable_hosts(hr, ip_prefix="h1"), "ip") == []


def test_pilot_walk_follows_lowest_pid_child_to_a_leaf_or_payload(fleet):
    _, proc, _ = fleet
    got = rows(P.pilot_leaves(proc), "ip", "pilot_pid", "leaf_pid", "depth", "has_payload", "hit_cap")
    assert ("h1", 100, 102, 2, False, False) in got
    assert ("h1", 200, 201, 1, True, False) in got
    capped = rows(P.pilot_leaves(proc, max_depth=1).filter("pilot_pid = 100"), "leaf_pid", "depth", "hit_cap")
    assert capped == [(101, 1, True)]


def test_pilot_idle_age_reads_the_newest_jobs_newest_work_file(fleet):
    _, proc, files = fleet
    got = rows(SB.pilot_idle_age(proc, files), "pilot_pid", "sandbox", "idle_s")
    # B.jdl is the newest description; B's newest work file is 29.75 min old, 30 min once truncated.
    assert got == [(100, BOX, 1800)]


def test_fillers_count_lines_of_the_newest_description_in_dirac_folders_only(fleet):
    _, _, files = fleet
    assert rows(SB.filler_jobs(files), "ip", "fillers") == [("h1", 3)]


def test_cloud_figures_count_silent_hosts_as_stalled(fleet):
    hr, proc, files = fleet
    summary = U.host_summary(hr, proc, files)
    fig = U.cloud_figures(summary).collect()[0]
    # metrics profile: payloads start with 'basf2' (h1: pid 202), pilots 2 + 2.
    assert (fig.payload_jobs, fig.all_jobs, fig.filler_jobs, fig.cpus, fig.vms) == (1, 4, 3, 20, 4)
    assert (fig.payload_ratio, fig.filler_ratio, fig.slot_ratio) == (25, 75, 20)
    # h1 idles 1800 s; h4 is silent and counts with 0 s; h2 and h3 have no idle pilots.
    assert (fig.stalled_vms, fig.avg_idle_min) == (2, 15)
    alone = U.stall_summary(summary, count_unreachable=False).collect()[0]
    assert (alone.stalled_vms, alone.avg_idle_min) == (1, 30)


def test_forest_depth_and_pilot_subtrees(spark):
    procs = [(1, 0, "init"), (10, 1, "condor_starter"), (11, 10, "bash basf2exec.sh"),
             (12, 11, "basf2 x"), (13, 10, "python athena.py"), (20, 20, "self parent"),
             (30, 31, "cycle a"), (31, 30, "condor_starter cycle"), (40, 999, "orphan"),
             (50, 1, "condor_starter idle")]
    proc = spark.createDataFrame([("c", T0, "h", pid, ppid, "u", cmd) for pid, ppid, cmd in procs],
                                 PROC_SNAPSHOTS)
    depth = rows(TR.process_tree_depth(proc), "pid", "depth", "root_pid")
    assert depth == [(1, 0, 1), (10, 1, 1), (11, 2, 1), (12, 3, 1), (13, 2, 1), (20, 0, 20),
                     (40, 0, 40), (50, 1, 1)]
    sizes = rows(TR.pilot_subtree_sizes(proc), "pilot_pid", "descendants", "payloads")
    assert (10, 3, 2) in sizes and (50, 0, 0) in sizes


def test_orphans_skip_init_and_kernel_parents(spark):
    proc = spark.createDataFrame([("c", T0, "h", pid, ppid, "u", "x") for pid, ppid in
                                  [(1, 0), (2, 1), (3, 2), (4, 77), (4, 77)]], PROC_SNAPSHOTS)
    assert rows(P.orphan_processes(proc), "pid", "ppid") == [(4, 77)]


def test_queue_depth_idle_means_status_i_with_whole_minutes(spark):
    q = spark.createDataFrame([
        (T0, "1.0", "I", 0, None), (T0, "1.1", "I", 120, "/a"), (T0, "1.1", "I", 120, "/a"),
        (T0, "1.2", "I", 90, None), (T0, "1.3", "I", None, None), (T0, "1.4", "R", 60, None),
        (ts(1), "2.0", "I", 60, None),
    ], QUEUE_JOBS)
    assert rows(C.queue_depth(q, min_idle=1), "snapshot_ts", "idle_jobs", "enough") == [
        (T0, 2, True), (ts(1), 1, False)]


def test_scale_up_rules_first_match_wins(spark):
    def status(cloud, enabled, current, maximum, target, inc):
        return (cloud, T0, enabled, current, maximum, "head", None, "kvm", True, {}, target, inc, 7)
    cs = spark.createDataFrame([
        status("payload", True, 10, 10, 20, 5), status("boot", True, 5, 6, 20, 5),
        status("queue", True, 10, 10, 20, 5), status("reach", True, 10, 10, 12, 5),
        status("grow", True, 10, 10, 30, 5), status("shrink", True, 10, 10, 8, 5),
        status("off", False, 10, 10, 30, 5),
    ], CLOUD_STATUS)
    shortfall = spark.createDataFrame([("payload", T0, 10, 3)],
                                      "cloud string, snapshot_ts timestamp, running_on_flagged bigint, "
                                      "idle_slot_count bigint")
    many = spark.createDataFrame([(T0, 151, True)], "snapshot_ts timestamp, idle_jobs bigint, enough boolean")
    few = spark.createDataFrame([(T0, 150, False)], "snapshot_ts timestamp, idle_jobs bigint, enough boolean")
    got = {r["cloud"]: (r["decision"], r["new_limit"], r["done"], r["wait_min"])
           for r in C.scale_up_advice(cs, shortfall, many).collect()}
    assert got == {"payload": ("wait_payload", None, None, 7), "boot": ("wait_boot", None, None, 7),
                   "queue": ("set_limit", 15, False, 5), "reach": ("set_limit", 12, True, None),
                   "grow": ("set_limit", 15, False, 5), "shrink": ("set_limit", 8, True, None)}
    waiting = {r["cloud"]: r["decision"] for r in C.scale_up_advice(cs, shortfall, few).collect()}
    assert waiting["queue"] == "wait_queue"


def test_daily_egress_midnight_baseline_and_restart(spark):
    # America/Vancouver is UTC-8 on these dates.
    samples = [
        (dt.datetime(2026, 3, 6, 20, 0), 1000),    # first sample: baseline
        (dt.datetime(2026, 3, 7, 7, 59), 5000),    # 23:59 local
        (dt.datetime(2026, 3, 7, 8, 0, 30), 6000),  # 00:00 local: new baseline
        (dt.datetime(2026, 3, 7, 9, 0), 6500),
        (dt.datetime(2026, 3, 7, 9, 0), 6500),     # exact repeat
        (dt.datetime(2026, 3, 7, 10, 0), 100),     # counter restart
        (dt.datetime(2026, 3, 7, 11, 0), None),    # failed read
    ]
    tx = spark.createDataFrame([("s1", t, b, t) for t, b in samples], TX_COUNTERS)
    got = [r["sent_bytes"] for r in N.daily_egress(tx).orderBy("ts").collect()]
    assert got == [0, 4000, 0, 500, -5900]
    by_day = [r["sent_bytes"] for r in N.daily_egress(tx, reset="calendar_day").orderBy("ts").collect()]
    assert by_day == [0, 4000, 0, 500, -5900]
    late_first = spark.createDataFrame([("s1", dt.datetime(2026, 3, 7, 9, 30), 7000, T0)], TX_COUNTERS)
    assert [r["sent_bytes"] for r in N.daily_egress(tx.unionByName(late_first)).orderBy("ts").collect()] == [
        0, 4000, 0, 500, 1000, -5900]
    resets = rows(N.counter_resets(tx), "ts", "prev_bytes", "tx_bytes")
    assert resets == [(dt.datetime(2026, 3, 7, 10, 0), 6500, 100)]


def test_rollout_visits_in_order_until_the_quota(spark):
    hr = spark.createDataFrame([("c", T0, f"h{i}", i, i != 3, 8, T0) for i in range(1, 6)], HOST_ROUNDS)
    marker = "/usr/local/bin/create-mount.sh"
    lines = {1: ["#" + marker], 2: [marker], 3: [], 4: ["#" + marker, "#" + marker], 5: ["#" + marker, "x"]}
    pl = spark.createDataFrame([("c", T0, f"h{h}", n, text) for h, ls in lines.items()
                                for n, text in enumerate(ls, 1)], PROFILE_LINES)
    status = R.feature_status(hr, pl)
    plan = R.rollout_plan(status, "mount", quantity=2)
    assert rows(plan, "pos", "changed", "amount") == [(1, True, 1), (2, False, 0), (3, False, 0),
                                                       (4, False, 0), (5, True, 1)]
    assert rows(R.rollout_plan(status, "mount", quantity=1), "pos") == [(1,)]
    assert R.rollout_plan(status, "mount", quantity=0).count() == 0
    silent = hr.where("ip = 'h1'")
    assert rows(R.rollout_plan(status, "mount", quantity=1, silent=silent), "pos", "changed") == [
        (1, False), (2, False), (3, False), (4, False), (5, True)]
    preview = rows(R.rollout_preview(plan, pl, "mount"), "ip", "line_no", "new_line", "edited")
    assert preview == [("h1", 1, marker, True), ("h5", 1, marker, True), ("h5", 2, "x", False)]


def test_credential_flags_at_their_thresholds(spark):
    na, nb = dt.datetime(2026, 1, 1), dt.datetime(2026, 6, 1)
    cr = spark.createDataFrame([
        ("a", T0, 299, 604799, na, nb), ("b", T0, 300, 604800, na, nb), ("c", T0, None, None, na, nb),
        ("d", T0, 10800, 604800, T0 + dt.timedelta(seconds=1), nb),
        ("e", T0, 10800, 604800, na, T0 + dt.timedelta(days=28)),
    ], CREDENTIALS)
    got = {r["owner"]: (r["needs_logon"], r["renew_local"], r["renew_stored"], r["not_yet_valid"], r["expiring"])
           for r in CR.credential_expiry(cr).collect()}
    assert got == {"a": (True, True, True, False, False), "b": (False, True, False, False, False),
                   "c": (True, True, True, False, False), "d": (False, False, False, True, False),
                   "e": (False, False, False, False, True)}


def test_plans_have_no_python_udf_or_cartesian_product(spark, fleet):
    hr, proc, files = fleet
    for df in (U.host_summary(hr, proc, files), SL.idle_slots(hr, proc), TR.pilot_subtree_sizes(proc)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_first_argument_dir_matches_split_and_dirname(spark):
    from fleetlens.functions import dirname, first_argument_dir, ws_field
    cmds = ["condor_starter -f /a/b", "  \tcondor_exec\t/var/x/dir_1/y  z", "condor nofolder", "condor",
            "condor /top", "condor a/b/c/d e/f", "x  //a//b", ""]
    df = spark.createDataFrame([(c,) for c in cmds], "cmd string")
    got = df.select(dirname(ws_field("cmd", 1)).alias("a"), first_argument_dir("cmd").alias("b")).collect()
    assert all(r.a == r.b for r in got)


def test_a_rerun_replaces_its_metric_rows(spark):
    import tempfile

    from fleetlens.schemas import METRICS
    from fleetlens.sinks import publish_metrics, read_metrics
    path = tempfile.mkdtemp(prefix="fleetlens-metrics-") + "/metrics"
    first = [("c", T0, "all_jobs", "Belle-servers", "BelleJobs", 5, "Amount", None),
             ("c", T0 + dt.timedelta(days=1), "all_jobs", "Belle-servers", "BelleJobs", 7, "Amount", None)]
    publish_metrics(spark.createDataFrame(first, METRICS), path)
    rerun = [("c", T0, "all_jobs", "Belle-servers", "BelleJobs", 6, "Amount", None)]
    publish_metrics(spark.createDataFrame(rerun, METRICS), path)
    assert spark.read.parquet(path).count() == 2
    got = rows(read_metrics(spark, path), "ts", "value")
    assert got == [(T0, 6), (T0 + dt.timedelta(days=1), 7)]


def test_readers_pin_the_session_time_zone_to_utc(spark):
    import os

    from fleetlens.sources import read_table
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "host_rounds")
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_own_feature_markers_by_the_hundred(spark):
    """Also markers that begin with others, with '#', and two features of one marker."""
    at = dt.datetime(2026, 3, 6)
    hosts = spark.createDataFrame([("c", at, ip, i, True, 1, at) for i, ip in enumerate(["h", "bare"])], HOST_ROUNDS)
    texts = ["export A=1", "export AB=2", "#export AB", "##export A", "# note", "exp", "export A=1", ""]
    lines = spark.createDataFrame([("c", at, "h", i, t) for i, t in enumerate(texts)], PROFILE_LINES)
    features = {"a": "export A", "ab": "export AB", "same": "export AB", "note": "# note"}
    features |= {f"f{i}": "marker " + "x" * (i % 7) + str(i) for i in range(300)}
    got = {(r["ip"], r["feature"]): (r["on_lines"], r["off_lines"]) for r in R.feature_status(hosts, lines, features).collect()}
    assert len(got) == 2 * len(features) and all(v == (None, None) for (ip, _), v in got.items() if ip == "bare")
    assert {f: v for (ip, f), v in got.items() if ip == "h" and v != (0, 0)} == {
        "a": (3, 1), "ab": (1, 1), "same": (1, 1), "note": (1, 0)}
