"""Batch queue gates, job states and cloud scale-up advice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.asof import last_value
from fleetlens.schemas import ROUND

# Idle jobs needed before a cloud may grow, and the payload gate.
MIN_IDLE_JOBS = 150
PAYLOAD_GATE = 10


def idle_job(status: str = "status", run_seconds: str = "run_seconds") -> Column:
    """An idle job: status 'I' and a whole number of minutes of run time (0 too)."""
    return (F.col(status) == "I") & ((F.col(run_seconds) % 60) == 0)


def distinct_jobs(queue_jobs: DataFrame) -> DataFrame:
    """One row per (snapshot_ts, job_id); repeated listing rows are copies."""
    return queue_jobs.dropDuplicates(["snapshot_ts", "job_id"])


def queue_depth(queue_jobs: DataFrame, min_idle: int = MIN_IDLE_JOBS,
                idle: Column | None = None) -> DataFrame:
    """Idle jobs per queue listing and whether there are more than ``min_idle``."""
    pred = idle_job() if idle is None else idle
    return (distinct_jobs(queue_jobs).groupBy("snapshot_ts")
            .agg(F.count_if(F.coalesce(pred, F.lit(False))).alias("idle_jobs"))
            .withColumn("enough", F.col("idle_jobs") > F.lit(min_idle)))


def scale_up_advice(cloud_status: DataFrame, shortfall: DataFrame, depth: DataFrame,
                    gate: str = "running_on_flagged", payload_gate: int = PAYLOAD_GATE,
                    min_idle: int = MIN_IDLE_JOBS) -> DataFrame:
    """Whether and how far to raise each enabled cloud's VM limit, per status capture.

    First match wins: payloads still running on flagged hosts ('wait_payload'),
    VMs still booting ('wait_boot'), too few idle jobs ('wait_queue'), else
    'set_limit' by at most ``increment`` toward ``target_vms``. Advice only.
    """
    gate_col = "running_on_flagged" if gate == "running_on_flagged" else "idle_slot_count"
    status = cloud_status.filter(F.col("enabled")).dropDuplicates(ROUND)
    joined = (status.join(shortfall.select(*ROUND, F.col(gate_col).alias("flagged")), ROUND, "left")
              .join(depth.select("snapshot_ts", "idle_jobs"), "snapshot_ts", "left"))
    flagged = F.coalesce("flagged", F.lit(0))
    idle = F.coalesce("idle_jobs", F.lit(0))
    step = F.least(F.col("target_vms") - F.col("max_vms"), F.col("increment"))
    new_limit = F.col("max_vms") + step
    decision = (F.when(flagged >= payload_gate, "wait_payload")
                .when(F.col("current_vms") != F.col("max_vms"), "wait_boot")
                .when(idle <= min_idle, "wait_queue")
                .otherwise("set_limit"))
    set_limit = F.col("decision") == "set_limit"
    return (joined.withColumn("decision", decision)
            .select(*ROUND, "decision",
                    F.when(set_limit, new_limit).cast("long").alias("new_limit"),
                    F.when(set_limit, new_limit == F.col("target_vms")).alias("done"),
                    F.when(F.col("decision").isin("wait_payload", "wait_boot"), F.col("sleep_min"))
                    .when(F.col("decision") == "wait_queue", F.lit(1))
                    .when(new_limit != F.col("target_vms"), step)
                    .cast("long").alias("wait_min")))


def capacity_headroom(cloud_status: DataFrame, host_rounds: DataFrame) -> DataFrame:
    """Listed hosts against booted and allowed VMs per status capture."""
    listed = (host_rounds.select(*ROUND, "ip").distinct()
              .groupBy(*ROUND).agg(F.count(F.lit(1)).alias("listed")))
    return (cloud_status.dropDuplicates(ROUND).join(listed, ROUND, "left")
            .select(*ROUND, F.coalesce("listed", F.lit(0)).alias("listed"),
                    (F.col("max_vms") - F.coalesce("listed", F.lit(0))).alias("headroom"),
                    (F.col("max_vms") - F.col("current_vms")).alias("boot_gap")))


def job_readiness(queue_jobs: DataFrame) -> DataFrame:
    """Whether each job ever queued has output ready as of the latest listing.

    The latest listing time is a scalar subquery; each job's state at that
    time comes from one hash aggregate per job.
    """
    jobs = distinct_jobs(queue_jobs)
    latest = jobs.select(F.max("snapshot_ts")).scalar()
    per_job = jobs.groupBy("job_id").agg(
        F.max_by(F.struct("snapshot_ts", "status", "submit_dir"), "snapshot_ts").alias("last"))
    at_t = F.col("last.snapshot_ts") == latest
    status = F.col("last.status")
    readiness = (F.when(~at_t, "not_found").when(status == "I", "waiting")
                 .when(status == "R", "running").when(status == "C", "ready")
                 .otherwise("not_completed"))
    return per_job.select("job_id", readiness.alias("readiness"),
                          F.when(at_t & (status == "C"), F.col("last.submit_dir")).alias("submit_dir"))


def job_lifecycle(queue_jobs: DataFrame) -> DataFrame:
    """First queued, first running, completed, queue wait and longest run per job."""
    ts, status = F.col("snapshot_ts"), F.col("status")
    per_job = distinct_jobs(queue_jobs).groupBy("job_id").agg(
        F.min(ts).alias("first_seen"), F.max(ts).alias("last_seen"),
        F.min(F.when(status == "R", ts)).alias("first_running"),
        F.min(F.when(status == "C", ts)).alias("completed_ts"),
        F.max("run_seconds").alias("max_run_seconds"),
        F.max_by(status, ts).alias("final_status"))
    return per_job.select(
        "job_id", "first_seen", "last_seen", "first_running", "completed_ts",
        (F.unix_seconds("first_running") - F.unix_seconds("first_seen")).alias("wait_s"),
        "max_run_seconds", "final_status")


def batch_accounting(queue_jobs: DataFrame) -> DataFrame:
    """Run time used and jobs completed per user and UTC day.

    Listings give a job's run time so far, so each adds what it grew by since
    the job's listing before; a run time that fell is that of a new start. The
    user is the home directory's owner in the submit directory, else NULL.
    """
    readings = distinct_jobs(queue_jobs).filter(F.col("status").isin("R", "C") & F.col("run_seconds").isNotNull())
    readings = last_value(readings, ["job_id"], ["snapshot_ts"], F.col("run_seconds"), "before",
                          F.to_date("snapshot_ts"), inclusive=False)
    run = F.col("run_seconds")
    usage = F.when(run >= F.col("before"), run - F.col("before")).otherwise(run)
    user = F.when(F.col("submit_dir").startswith("/home/"), F.regexp_extract("submit_dir", "^/home/([^/]*)", 1))
    jobs = readings.groupBy(user.alias("user_name"), F.to_date("snapshot_ts").alias("day"), "job_id").agg(
        F.sum(usage).alias("run_seconds"), F.bool_or(F.col("status") == "C").alias("done"))
    return jobs.groupBy("user_name", "day").agg(
        F.sum("run_seconds").alias("run_seconds"), F.count(F.lit(1)).alias("jobs"), F.count_if("done").alias("completed"))
