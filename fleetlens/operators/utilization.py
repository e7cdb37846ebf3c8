"""Host summaries and the per-cloud utilization and stall figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import int_div, pct
from fleetlens.operators.processes import counts_and_walks, process_facts
from fleetlens.operators.sandbox import filler_jobs, with_longest_idle
from fleetlens.schemas import HOST, ROUND

FIGURES = ["payload_jobs", "filler_jobs", "all_jobs", "cpus", "vms", "payload_ratio",
           "filler_ratio", "slot_ratio", "stalled_vms", "avg_idle_min"]


def host_summary(host_rounds: DataFrame, proc_snapshots: DataFrame,
                 sandbox_files: DataFrame) -> DataFrame:
    """Per listed host round: reachable, payloads, fillers, pilots, CPUs, idle seconds.

    Reachable hosts get 0 for missing values; silent hosts keep NULLs. All
    parts are keyed by host round and joined on it.
    """
    return summary_of_facts(host_rounds, process_facts(proc_snapshots), sandbox_files)


def summary_of_facts(host_rounds: DataFrame, facts: DataFrame, sandbox_files: DataFrame) -> DataFrame:
    """``host_summary`` from ``process_facts``."""
    counts, walks = counts_and_walks(host_rounds, facts)
    hosts = with_longest_idle(counts, walks, sandbox_files)
    return hosts.join(filler_jobs(sandbox_files), HOST, "left").select(
        *HOST, "reachable", "payloads",
        F.when(F.col("reachable"), F.coalesce("fillers", F.lit(0))).cast("long").alias("fillers"),
        "pilots", "cpus", "idle_s")


def _stalled(count_unreachable: bool) -> Column:
    stalled = F.coalesce(F.col("idle_s"), F.lit(0)) != 0
    if count_unreachable:
        stalled = stalled | ~F.col("reachable")
    return stalled


def cloud_figures(summary: DataFrame, count_unreachable: bool = True) -> DataFrame:
    """The ten figures per cloud round from host summaries, in one aggregation."""
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    stalled = _stalled(count_unreachable)
    agg = summary.groupBy(*ROUND).agg(
        F.sum(z("payloads")).cast("long").alias("payload_jobs"),
        F.sum(z("fillers")).cast("long").alias("filler_jobs"),
        F.sum(z("pilots")).cast("long").alias("all_jobs"),
        F.sum(z("cpus")).cast("long").alias("cpus"),
        F.count(F.lit(1)).alias("vms"),
        F.count_if(stalled).alias("stalled_vms"),
        F.sum(F.when(stalled, z("idle_s")).otherwise(0)).cast("long").alias("stalled_idle_s"),
    )
    return agg.select(
        *ROUND, "payload_jobs", "filler_jobs", "all_jobs", "cpus", "vms",
        pct(F.col("payload_jobs"), F.col("all_jobs")).alias("payload_ratio"),
        pct(F.col("filler_jobs"), F.col("all_jobs")).alias("filler_ratio"),
        pct(F.col("all_jobs"), F.col("cpus")).alias("slot_ratio"),
        "stalled_vms",
        int_div(int_div(F.col("stalled_idle_s"), F.col("stalled_vms")), F.lit(60)).alias("avg_idle_min"),
    )


def cloud_utilization(summary: DataFrame) -> DataFrame:
    """Job, filler and CPU sums, listed hosts and the three percentages per cloud round."""
    return cloud_figures(summary).select(*ROUND, *FIGURES[:8])


def stall_summary(summary: DataFrame, count_unreachable: bool = True) -> DataFrame:
    """Hosts with stalled pilots and their mean idle minutes per cloud round.

    With ``count_unreachable`` a silent host counts as stalled with 0 seconds,
    lowering the mean, as the published stall metric does.
    """
    return cloud_figures(summary, count_unreachable).select(*ROUND, "stalled_vms", "avg_idle_min")
