"""Fleet queries: utilization, stalls and the slot audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import hosts as H
from fleetlens.operators import processes as P
from fleetlens.operators import sandbox as SB
from fleetlens.operators import slots as SL
from fleetlens.operators import uptake as UP
from fleetlens.operators import utilization as U
from fleetlens.operators.metrics import cloud_metric_rows
from fleetlens.schemas import HOST, ROUND
from fleetlens.session import metrics_dir, partitions_for, run_dir
from fleetlens.sinks import publish_metrics
from fleetlens.sources import read_table


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def classify_processes(spark: SparkSession, root: str, profile: str = "belle_metrics") -> DataFrame:
    """Every distinct captured process tagged as pilot and/or payload.

    Repeats meet in as many partitions as the table needs, so that a task holds
    no more commands as the table grows.
    """
    (proc,) = _tables(spark, root, "proc_snapshots")
    return P.classify_processes(proc.repartition(partitions_for(proc), *HOST, "pid"), profile)


def host_counts(spark: SparkSession, root: str, profile: str = "belle_metrics") -> DataFrame:
    """Reachable flag, payload and pilot counts and CPUs per listed host round."""
    hr, proc = _tables(spark, root, "host_rounds", "proc_snapshots")
    return P.host_counts(hr, proc, profile)


def newest_files(spark: SparkSession, root: str, by: str = "pilot_dir", kind: str = "jdl") -> DataFrame:
    """Newest file of a kind per pilot directory, sandbox or job."""
    (sf,) = _tables(spark, root, "sandbox_files")
    return SB.newest_files(sf, by, kind)


def filler_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Filler jobs announced per host round."""
    (sf,) = _tables(spark, root, "sandbox_files")
    return SB.filler_jobs(sf)


def pilot_leaves(spark: SparkSession, root: str, max_depth: int = 32) -> DataFrame:
    """End of each pilot's first-child walk."""
    (proc,) = _tables(spark, root, "proc_snapshots")
    return P.pilot_leaves(proc, max_depth)


def pilot_idle_age(spark: SparkSession, root: str) -> DataFrame:
    """Idle seconds of each pilot without a payload."""
    proc, sf = _tables(spark, root, "proc_snapshots", "sandbox_files")
    return SB.pilot_idle_age(proc, sf)


def stall_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whole stall audit: every payload-less pilot of an answered host round and
    how long its newest job has been silent."""
    hr, proc, sf = _tables(spark, root, "host_rounds", "proc_snapshots", "sandbox_files")
    answered = H.listed_hosts(hr).filter(F.col("reachable")).select(*HOST)
    return SB.pilot_idle_age(proc, sf).join(answered, HOST, "left_semi")


def host_idle_max(spark: SparkSession, root: str) -> DataFrame:
    """Longest pilot idle age per answered host round."""
    hr, proc, sf = _tables(spark, root, "host_rounds", "proc_snapshots", "sandbox_files")
    return SB.host_idle_max(hr, proc, sf)


def host_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-host partial aggregate of the metrics job."""
    hr, proc, sf = _tables(spark, root, "host_rounds", "proc_snapshots", "sandbox_files")
    return U.host_summary(hr, proc, sf)


def cloud_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Sums, listed hosts and utilization percentages per cloud round."""
    return U.cloud_utilization(host_summary(spark, root))


def stall_summary(spark: SparkSession, root: str, count_unreachable: bool = True) -> DataFrame:
    """Stalled hosts and mean idle minutes per cloud round."""
    return U.stall_summary(host_summary(spark, root), count_unreachable)


def cloud_figures(spark: SparkSession, root: str) -> DataFrame:
    """The ten utilization and stall figures per cloud round, not yet written."""
    return U.cloud_figures(host_summary(spark, root))


def cloud_utilization_job(spark: SparkSession, root: str, metrics_path: str | None = None) -> DataFrame:
    """Whole metrics job: compute the ten figures, publish them, return them.

    The figures are written once to a run folder of the shared directory and
    read back, so the metric rows and the returned table come from one
    computation. The metric rows are merged into the metrics table
    (``metrics_path``, by default one for each input folder), partitioned by
    day; a rerun of a round replaces its rows.
    """
    figures_path = run_dir(spark, "cloud_figures")
    cloud_figures(spark, root).write.mode("overwrite").parquet(figures_path)
    figures = spark.read.parquet(figures_path)
    publish_metrics(cloud_metric_rows(figures), metrics_path or metrics_dir(spark, root))
    return figures


def cloud_metrics_publish(spark: SparkSession, root: str, metrics_path: str | None = None) -> DataFrame:
    """The metric rows the metrics job publishes: ten per cloud round."""
    return cloud_metric_rows(cloud_utilization_job(spark, root, metrics_path))


def underfilled_hosts(spark: SparkSession, root: str, profile: str = "belle_audit") -> DataFrame:
    """Reachable hosts whose pilots are not all running a payload."""
    hr, proc = _tables(spark, root, "host_rounds", "proc_snapshots")
    return SL.underfilled_hosts(hr, proc, profile)


def idle_slots(spark: SparkSession, root: str, slots_per_vm: int = 8,
               profile: str = "belle_audit") -> DataFrame:
    """Idle expected slots of each underfilled host, with counts."""
    hr, proc = _tables(spark, root, "host_rounds", "proc_snapshots")
    return SL.idle_slots(hr, proc, slots_per_vm, profile)


def slot_audit(spark: SparkSession, root: str, slots_per_vm: int = 8,
               profile: str = "belle_audit") -> DataFrame:
    """Whole slot audit: idle expected slots of every underfilled answered host round."""
    return idle_slots(spark, root, slots_per_vm, profile).drop("idle_count")


def unreachable_hosts(spark: SparkSession, root: str, ip_prefix: str | None = None) -> DataFrame:
    """Listed hosts that did not answer in a round."""
    (hr,) = _tables(spark, root, "host_rounds")
    return H.unreachable_hosts(hr, ip_prefix)


def new_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Listed hosts not accepted at the cloud's last limit change."""
    hr, acc = _tables(spark, root, "host_rounds", "accepted_hosts")
    return H.new_hosts(hr, acc)


def payload_shortfall(spark: SparkSession, root: str, slots_per_vm: int = 8,
                      profile: str = "belle_audit") -> DataFrame:
    """Payloads on new hosts with idle slots, and those idle slots, per cloud round."""
    hr, proc, acc = _tables(spark, root, "host_rounds", "proc_snapshots", "accepted_hosts")
    return SL.payload_shortfall(hr, proc, acc, slots_per_vm, profile)


def orphan_processes(spark: SparkSession, root: str) -> DataFrame:
    """Processes whose parent is missing from their host round."""
    (proc,) = _tables(spark, root, "proc_snapshots")
    return P.orphan_processes(proc)


def chronic_underfilled_hosts(spark: SparkSession, root: str, min_share: float = 0.5) -> DataFrame:
    """Hosts underfilled in most of their answered rounds of a day."""
    hr, proc = _tables(spark, root, "host_rounds", "proc_snapshots")
    return SL.chronic_underfilled_hosts(hr, proc, min_share=min_share)


__all__ = [n for n in dir() if not n.startswith("_") and n not in {
    "DataFrame", "SparkSession", "F", "H", "P", "SB", "SL", "U", "HOST", "ROUND",
    "annotations", "publish_metrics", "cloud_metric_rows", "metrics_dir", "read_table", "run_dir"}]


def host_warmup(spark: SparkSession, root: str) -> DataFrame:
    """How long each new host takes from its first listing to its first answer, pilot and payload."""
    return UP.host_warmup(*_tables(spark, root, "host_rounds", "proc_snapshots"))


def shared_uptake(spark: SparkSession, root: str, slots_per_vm: int = 8) -> DataFrame:
    """Whether new hosts of clouds shared by two experiments take payloads of either, so that the cloud may grow."""
    hr, proc, acc = _tables(spark, root, "host_rounds", "proc_snapshots", "accepted_hosts")
    return UP.shared_uptake(hr, proc, acc, slots_per_vm)
