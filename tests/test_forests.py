"""Deep process trees, untagged crowds, and rows that arrive in any order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens import session
from fleetlens.functions.columns import first_network_ip
from fleetlens.operators import hosts, processes, reports, sandbox, trees
from fleetlens.plans import fleet
from fleetlens.schemas import PROC_SNAPSHOTS, SANDBOX_FILES

AT = dt.datetime(2026, 3, 6)


def test_a_chain_of_5000_processes_is_complete(spark):
    chain = [("c", AT, "h", i, i - 1, "u", "condor_starter" if i in (1, 4000) else "basf2" if i == 5000 else "x")
             for i in range(1, 5001)]
    proc = spark.createDataFrame(chain, PROC_SNAPSHOTS)
    depth = trees.process_tree_depth(proc).agg(F.count("*"), F.max("depth"), F.max("root_pid")).first()
    assert tuple(depth) == (5000, 4999, 1)
    sizes = {r["pilot_pid"]: (r["descendants"], r["payloads"]) for r in trees.pilot_subtree_sizes(proc).collect()}
    assert sizes == {1: (4999, 1), 4000: (1000, 1)}


def test_untagged_processes_reach_no_host_group(spark):
    crowd = [("c", AT, "head", i, 1, "root", "daemon") for i in range(500)]
    worker = [("c", AT, "w", 10, 1, "slot01", "condor_starter"), ("c", AT, "w", 11, 10, "slot01", "basf2 x")]
    proc = spark.createDataFrame(crowd + worker + worker, PROC_SNAPSHOTS)
    counts = processes.process_counts(proc).collect()
    assert [(r["ip"], r["payloads"], r["pilots"], r["payload_owners"]) for r in counts] == [("w", 1, 1, ["slot01"])]
    assert [(r["ip"], r["leaf_pid"]) for r in processes.pilot_leaves(proc).collect()] == [("w", 11)]


def test_long_walks_take_several_passes_and_stop_exactly_at_the_cap(spark):
    chain = [("c", AT, "h", i, i - 1, "u", "condor_starter" if i in (1, 90) else "x") for i in range(1, 100)]
    proc = spark.createDataFrame(chain, PROC_SNAPSHOTS)
    for cap in (0, 1, 4, 5, 32):
        ends = {r["pilot_pid"]: (r["leaf_pid"], r["depth"], r["hit_cap"]) for r in processes.pilot_leaves(proc, cap).collect()}
        assert ends == {1: (1 + cap, cap, True), 90: (min(90 + cap, 99), min(cap, 9), cap < 9)}


@pytest.fixture
def large_tables(spark):
    """Joins are planned as for tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def plan_of(table) -> str:
    return table._jdf.queryExecution().executedPlan().toString()


def test_steps_up_a_forest_leave_processes_in_their_partitions(spark, large_tables):
    chain = [("c", AT, "h", i, i - 1, "u", "x") for i in range(1, 10)]
    with session.joins_in_place(spark):
        links = trees.process_links(spark.createDataFrame(chain, PROC_SNAPSHOTS))
        found, kept = trees.follow(links, F.col("parent").isNull())
        assert {(r["pid"], r["top"], r["steps"]) for r in found.collect()} == {(i, 1, i - 1) for i in range(1, 10)}
        plan = plan_of(kept)
    links.unpersist()
    kept.unpersist()
    assert "SortMergeJoin" in plan and "ENSURE_REQUIREMENTS" not in plan


def test_trees_of_usual_depth_are_dealt_and_written_once(spark, monkeypatch):
    written = []
    monkeypatch.setattr(trees, "stored", lambda table, name: written.append(name) or session.stored(table, name))
    chain = [("c", AT, "h", i, i - 1, "u", "x") for i in range(1, 9)]
    depths = trees.process_tree_depth(spark.createDataFrame(chain, PROC_SNAPSHOTS))
    assert {(r["pid"], r["depth"], r["root_pid"]) for r in depths.collect()} == {(i, i - 1, 1) for i in range(1, 9)}
    assert written == ["forests/depths"]


def test_pilot_walks_leave_processes_in_their_partitions(spark, large_tables, monkeypatch):
    plans = []
    monkeypatch.setattr(processes, "stored", lambda table, name: plans.append(plan_of(table)) or session.stored(table, name))
    chain = [("c", AT, "h", i, i - 1, "u", "condor_starter" if i == 1 else "x") for i in range(1, 8)]
    walks = processes.pilot_leaves(spark.createDataFrame(chain, PROC_SNAPSHOTS))
    assert [(r["leaf_pid"], r["depth"]) for r in walks.collect()] == [(7, 6)]
    assert len(plans) == 2 and all("SortMergeJoin" in p and "ENSURE_REQUIREMENTS" not in p for p in plans)


def test_pilot_walks_carry_no_names_and_keep_hosts_apart_whose_numbers_clash(spark, large_tables, monkeypatch):
    monkeypatch.setattr(hosts, "host_hash", lambda seed, exact=hosts.host_hash: exact(seed) if seed else F.lit(7).cast("long"))
    plans = []
    monkeypatch.setattr(processes, "stored", lambda table, name: plans.append(plan_of(table)) or session.stored(table, name))
    rows = [("c", AT, ip, pid, pid - 1, "u", "condor_starter" if pid == 1 else "x")
            for ip, last in (("g", 3), ("h", 2)) for pid in range(1, last + 1)]
    walks = processes.pilot_leaves(spark.createDataFrame(rows, PROC_SNAPSHOTS))
    assert {(r["ip"], r["leaf_pid"]) for r in walks.collect()} == {("g", 3), ("h", 2)}
    assert all("cloud" not in p[:p.index("InMemoryRelation")] for p in plans)


def test_pilot_walks_keep_only_pilots_payloads_and_parents(spark):
    crowd = [("c", AT, "h", pid, 1, "root", "daemon") for pid in range(100, 600)]
    jobs = [("c", AT, "h", 1, 0, "root", "init"), ("c", AT, "h", 10, 1, "u", "condor_starter"), ("c", AT, "h", 11, 10, "u", "sh /x/condor/run"),
            ("c", AT, "h", 12, 11, "u", "basf2 x"), ("c", AT, "h", 13, 11, "u", "sleep 60")]
    facts = processes.process_facts(spark.createDataFrame(crowd + jobs + jobs, PROC_SNAPSHOTS))
    with processes.family_ties(facts) as (ties, _):
        kept = {r["pid"]: (r["is_pilot"], r["is_payload"], r["child"], r["child_stops"], r["sandbox"]) for r in ties.collect()}
        assert ties.count() == 5
    assert kept == {0: (False, False, 1, False, None), 1: (False, False, 10, False, None), 10: (True, False, 11, False, "/x/condor"),
                    11: (False, False, 12, True, None), 12: (False, True, None, False, None)}


def test_stalls_are_dealt_once(spark, large_tables):
    ages = spark.createDataFrame([("c", AT, "h", 7, 60)], "cloud string, snapshot_ts timestamp, ip string, pilot_pid bigint, idle_s bigint")
    assert plan_of(reports.stall_episodes(ages)).count("Exchange hashpartitioning") == 1


def test_sandboxes_are_dealt_once(spark, large_tables):
    def at(minute: int) -> dt.datetime:
        return AT - dt.timedelta(minutes=minute)

    # Made-up files: the newest job description names job 2; one without a job has no work files.
    files = [("c", AT, "h", "/a", "p", "jdl", "1", "x", at(9), 1), ("c", AT, "h", "/a", "p", "jdl", "2", "y", at(8), 2),
             ("c", AT, "h", "/a", "p", "work", "1", "w", at(1), None), ("c", AT, "h", "/a", "p", "work", "2", "w", at(5), None),
             ("c", AT, "h", "/b", "p", "jdl", None, "x", at(9), 1), ("c", AT, "h", "/b", "p", "work", None, "w", at(3), None)]
    activity = sandbox.sandbox_activity(spark.createDataFrame(files, SANDBOX_FILES))
    assert plan_of(activity).count("Exchange hashpartitioning") == 1
    assert {(r["sandbox"], r["job_id"], r["work_mtime"]) for r in activity.collect()} == {("/a", "2", at(5)), ("/b", None, None)}


def test_filler_counts_move_only_what_they_need(spark):
    files = [("c", AT, "h", "/a", "DIRAC_1", "jdl", "1", name, AT, lines) for name, lines in (("b", 5), ("a", 2))]
    fillers = sandbox.filler_jobs(spark.createDataFrame(files, SANDBOX_FILES))
    assert "kind, kind#" not in plan_of(fillers) and [r["fillers"] for r in fillers.collect()] == [2]


def test_pilots_on_or_below_a_cycle_are_not_counted(spark):
    rows = [("c", AT, "h", pid, ppid, "u", cmd) for pid, ppid, cmd in (
        (1, 0, "init"), (2, 1, "condor_starter"), (3, 2, "sh"), (4, 3, "condor_starter"), (5, 4, "basf2 x"), (6, 5, "condor_starter"),
        (10, 11, "a"), (11, 10, "b"), (12, 10, "condor_starter"), (13, 12, "basf2 y"), (20, 21, "condor_starter"), (21, 20, "c"))]
    sizes = trees.pilot_subtree_sizes(spark.createDataFrame(rows + rows[:6], PROC_SNAPSHOTS))
    assert {tuple(r)[3:] for r in sizes.collect()} == {(2, 4, 1), (4, 2, 1), (6, 0, 0)}


def test_orphans_are_found_before_repeats_are_removed(spark, large_tables):
    rows = [("c", AT, "h", 5, 4, "u", "lost"), ("c", AT, "h", 6, 5, "u", "x"), ("c", AT, "g", 7, 6, "u", "elsewhere"), ("c", AT, "g", 8, 1, "u", "y")]
    orphans = processes.orphan_processes(spark.createDataFrame(rows + rows, PROC_SNAPSHOTS))
    plan = plan_of(orphans)
    assert "HashAggregate" not in plan[plan.index("SortMergeJoin"):]
    assert sorted(r["pid"] for r in orphans.collect()) == [5, 7]


def test_processes_are_classified_in_more_partitions_as_they_grow(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "PARTITION_ROWS", 10)
    rows = [("c", AT, "h", i, 1, "u", "basf2") for i in range(200)]
    spark.createDataFrame(rows + rows, PROC_SNAPSHOTS).write.parquet(f"{tmp_path}/proc_snapshots.parquet")
    tagged = fleet.classify_processes(spark, str(tmp_path))
    assert tagged.rdd.getNumPartitions() == 40 and tagged.count() == 200


def test_address_is_the_text_after_the_first_equals_sign(spark):
    rows = spark.createDataFrame([("private=; public=1.2.3.4",), ("net=10.0.0.1, 10.0.0.2",), ("",)], "networks string")
    assert [r[0] for r in rows.select(first_network_ip()).collect()] == [None, "10.0.0.1", None]
