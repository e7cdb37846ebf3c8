"""Reviews after the fact: what became of launches, images, raised limits, rollouts and early metrics.

Each ties later observations to the event in force at their time. Histories
are looked back on in day buckets (``last_value``), so that no task sorts the
whole history of a cloud or host.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import is_payload, pct
from fleetlens.operators.asof import last_value
from fleetlens.operators.hosts import listed_hosts
from fleetlens.operators.inventory import VM_KEY, managed_hosts
from fleetlens.operators.metrics import cloud_metric_rows
from fleetlens.operators.processes import process_counts
from fleetlens.operators.rollout import FEATURES, feature_states
from fleetlens.operators.uptake import host_warmup
from fleetlens.operators.utilization import cloud_figures
from fleetlens.schemas import HOST

# Metrics of a round are published this many seconds after it.
PUBLISH_DELAY_S = 600


def launch_outcomes(launches: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Whether each VM launched by hand came up, how soon it ran, and whether it is still there.

    A report of a hostname belongs to its latest launch so far; of launches at
    the same time, to that with the greatest id. Outcomes: 'failed' (the launch
    gave no hostname), 'never_seen', 'never_ran', 'present' and 'gone'.
    """
    started = launches.groupBy("launch_id").agg(F.min(F.struct("launched_ts", "hostname")).alias("l")).select("launch_id", "l.*")
    events = started.where("hostname is not null").select(
        "hostname", F.col("launched_ts").alias("ts"), "launch_id", F.lit(False).alias("report")).unionByName(
        workspaces.select("hostname", F.col("snapshot_ts").alias("ts"), "state", "shutdown_ts", F.lit(True).alias("report")),
        allowMissingColumns=True)
    owned = last_value(events, ["hostname"], ["ts", "report", "launch_id"], F.col("launch_id"), "launch", F.to_date("ts"))
    seen = owned.where("report and launch is not null").groupBy(F.col("launch").alias("launch_id")).agg(
        F.min("ts").alias("first_seen"), F.min(F.when(F.col("state") == "Running", F.col("ts"))).alias("first_running"),
        F.max(F.struct("ts", "shutdown_ts")).alias("last"))
    newest = workspaces.select(F.max("snapshot_ts")).scalar()
    outcome = (F.when(F.col("hostname").isNull(), "failed").when(F.col("first_seen").isNull(), "never_seen")
               .when(F.col("first_running").isNull(), "never_ran").when(F.col("last.ts") == newest, "present").otherwise("gone"))
    return started.join(seen, "launch_id", "left").select(
        "launch_id", "hostname", "launched_ts", "first_seen", "first_running", F.col("last.ts").alias("last_seen"),
        F.timestamp_diff("SECOND", "launched_ts", "first_running").alias("run_wait_s"),
        F.col("last.shutdown_ts").alias("planned_shutdown"), outcome.alias("outcome"))


def image_health(vm_listings: DataFrame, host_rounds: DataFrame, proc_snapshots: DataFrame) -> DataFrame:
    """How many managed VMs of each image answer, run pilots and run payloads, per cloud and UTC day.

    VMs without an address or a probe count as not answering, so an image whose
    VMs never come up has a payload share of 0.
    """
    images = vm_listings.where("source = 'scheduler'").groupBy(*VM_KEY).agg(F.min("image").alias("image"))
    counts = process_counts(proc_snapshots, is_payload("belle_metrics") | is_payload("atlas")).select(*HOST, "pilots", "payloads")
    up = listed_hosts(host_rounds).where("reachable").select(*HOST, "reachable")
    vms = managed_hosts(vm_listings).join(images, VM_KEY).join(up.join(counts, HOST, "left"), HOST, "left")
    return vms.groupBy("cloud", "image", F.to_date("snapshot_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("listings"), F.count_distinct("vm_id").alias("vms"), F.count("reachable").alias("answered"),
        F.count_if(F.col("pilots") > 0).alias("with_pilot"), F.count_if(F.col("payloads") > 0).alias("with_payload"),
    ).withColumn("payload_share", F.col("with_payload") / F.col("listings"))


def ramp_review(cloud_status: DataFrame, host_rounds: DataFrame, proc_snapshots: DataFrame) -> DataFrame:
    """For every raise of a cloud's VM limit, how soon its VMs were booted and new hosts took payloads.

    Status captures and first listings of hosts belong to the cloud's latest
    raise so far; a lowered limit ends nothing.
    """
    status = cloud_status.dropDuplicates(["cloud", "snapshot_ts"]).select(
        "cloud", F.col("snapshot_ts").alias("ts"), "current_vms", "max_vms", F.lit(False).alias("host"))
    day = F.to_date("ts")
    status = last_value(status, ["cloud"], ["ts"], F.col("max_vms"), "old_limit", day, inclusive=False)
    hosts = host_warmup(host_rounds, proc_snapshots).select(
        "cloud", F.col("first_listed").alias("ts"), "first_payload", "payload_wait_s", F.lit(True).alias("host"))
    events = status.unionByName(hosts, allowMissingColumns=True)
    raised = F.when(F.col("max_vms") > F.col("old_limit"),
                    F.struct(F.col("ts").alias("raised_ts"), "old_limit", F.col("max_vms").alias("new_limit")))
    spans = last_value(events, ["cloud"], ["ts", "host"], raised, "raise", day).where("raise is not null")
    booted = F.when(F.col("current_vms") >= F.col("raise.new_limit"), F.col("ts"))
    return spans.groupBy("cloud", "raise").agg(
        F.min(booted).alias("booted_ts"), F.count_if("host").alias("new_hosts"), F.count("first_payload").alias("with_payload"),
        F.max("payload_wait_s").alias("max_payload_wait_s"),
    ).select("cloud", "raise.*", "booted_ts",
             (F.unix_seconds("booted_ts") - F.unix_seconds("raise.raised_ts")).alias("boot_wait_s"),
             "new_hosts", "with_payload", "max_payload_wait_s")


def rollout_effect(summary: DataFrame, host_rounds: DataFrame, profile_lines: DataFrame,
                   features: Mapping[str, str] = FEATURES) -> DataFrame:
    """Payloads and stalls of hosts with each profile feature on, off or absent, per cloud and UTC day.

    A host round has the states of the host's latest profile capture so far;
    earlier rounds are left out. Rounds are added up per host, day and capture
    before they meet the features, so many features cost little.
    """
    states = feature_states(host_rounds, profile_lines, features)
    captures = profile_lines.select(*HOST).distinct().join(host_rounds.select(*HOST), HOST, "left_semi")
    rounds = summary.where("reachable").select(*HOST, "pilots", "payloads", "idle_s", F.lit(True).alias("round"))
    events = captures.withColumn("round", F.lit(False)).unionByName(rounds, allowMissingColumns=True)
    day = F.to_date("snapshot_ts")
    placed = last_value(events, ["cloud", "ip"], ["snapshot_ts", "round"], F.when(~F.col("round"), F.col("snapshot_ts")), "capture", day)
    hosts = placed.where("round and capture is not null").groupBy("cloud", day.alias("day"), "ip", "capture").agg(
        F.count(F.lit(1)).alias("host_rounds"), F.sum("pilots").alias("pilots"), F.sum("payloads").alias("payloads"),
        F.count_if(F.col("idle_s") > 0).alias("stalled_rounds"))

    def totals(*names: str) -> list[Column]:
        return [F.sum(n).alias(n) for n in (*names, "host_rounds", "pilots", "payloads", "stalled_rounds")]

    group = ["cloud", "day", "feature", "state"]
    per_host = hosts.join(states.withColumnRenamed("snapshot_ts", "capture"), ["cloud", "ip", "capture"]).groupBy(*group, "ip").agg(*totals())
    return per_host.withColumn("hosts", F.lit(1)).groupBy(*group).agg(*totals("hosts")).select(
        *group, "hosts", "host_rounds", "pilots", "payloads", pct(F.col("payloads"), F.col("pilots")).alias("payload_ratio"),
        "stalled_rounds")


def summary_in_time(summary: DataFrame, host_rounds: DataFrame, delay_s: int = PUBLISH_DELAY_S) -> DataFrame:
    """Host summaries as they were ``delay_s`` seconds after each round: later answers count as silence."""
    delay = F.unix_micros("collected_ts") - F.unix_micros("snapshot_ts")
    early = listed_hosts(host_rounds.where(delay <= delay_s * 1_000_000)).select(
        *HOST, F.col("reachable").alias("answered"), F.coalesce("max_cpus", F.lit(0)).alias("early_cpus"))
    known = F.coalesce("answered", F.lit(False))
    figures = [F.when(known, F.col(c)).alias(c) for c in ("payloads", "fillers", "pilots")]
    return summary.join(early, HOST, "left").select(
        *HOST, known.alias("reachable"), *figures, F.when(known, F.col("early_cpus")).alias("cpus"),
        F.when(known, F.col("idle_s")).alias("idle_s"))


def metric_corrections(summary: DataFrame, host_rounds: DataFrame, delay_s: int = PUBLISH_DELAY_S) -> DataFrame:
    """Cloud metrics published ``delay_s`` seconds after their round that late answers change, with both values."""
    key = ["entity", "ts", "name"]
    now = cloud_metric_rows(cloud_figures(summary)).select(*key, "unit", F.col("value").alias("new_value"))
    then = cloud_metric_rows(cloud_figures(summary_in_time(summary, host_rounds, delay_s))).select(*key, F.col("value").alias("old_value"))
    return now.join(then, key).where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(*key, "unit", "old_value", "new_value")
