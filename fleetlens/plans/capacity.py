"""Capacity queries: queue gate, scale-up advice, headroom and job states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import capacity as C
from fleetlens.operators import slots as SL
from fleetlens.sources import read_table


def queue_depth(spark: SparkSession, root: str, min_idle: int = C.MIN_IDLE_JOBS) -> DataFrame:
    """Idle jobs per queue listing and whether there are enough to grow."""
    return C.queue_depth(read_table(spark, root, "queue_jobs"), min_idle)


def scale_up_advice(spark: SparkSession, root: str, slots_per_vm: int = 8,
                    gate: str = "running_on_flagged", profile: str = "belle_audit") -> DataFrame:
    """Whole ramp-up job: advice for every enabled cloud status capture.

    Payload shortfall on new hosts and the queue depth feed the rule; the
    result is advice only and never changes a limit. ``profile`` names the
    experiment whose payloads count ('atlas' for clouds that run its jobs).
    """
    hr, proc, acc = (read_table(spark, root, n) for n in ("host_rounds", "proc_snapshots", "accepted_hosts"))
    shortfall = SL.payload_shortfall(hr, proc, acc, slots_per_vm, profile)
    depth = C.queue_depth(read_table(spark, root, "queue_jobs"))
    return C.scale_up_advice(read_table(spark, root, "cloud_status"), shortfall, depth, gate)


def capacity_headroom(spark: SparkSession, root: str) -> DataFrame:
    """Listed hosts against booted and allowed VMs per status capture."""
    return C.capacity_headroom(read_table(spark, root, "cloud_status"),
                               read_table(spark, root, "host_rounds"))


def job_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Output readiness of every job ever queued, as of the latest listing."""
    return C.job_readiness(read_table(spark, root, "queue_jobs"))


def job_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Queue, run and completion times per job."""
    return C.job_lifecycle(read_table(spark, root, "queue_jobs"))


def batch_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Run time and completed jobs of each user per day."""
    return C.batch_accounting(read_table(spark, root, "queue_jobs"))
