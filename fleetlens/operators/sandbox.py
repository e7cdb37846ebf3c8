"""Sandbox listings: newest files, filler counts and pilot idle ages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.processes import counts_and_walks, pilot_walks, process_facts
from fleetlens.schemas import HOST

FILE_COLUMNS = ["cloud", "snapshot_ts", "ip", "sandbox", "pilot_dir", "kind", "job_id",
                "name", "mtime", "filler_lines"]
GROUPINGS = {
    "pilot_dir": HOST + ["sandbox", "pilot_dir"],
    "sandbox": HOST + ["sandbox"],
    "job": HOST + ["sandbox", "job_id"],
}
# A sandbox of a host round, led by a hash of it.
SANDBOX = ["place", *HOST, "sandbox"]
# Folders of pilots that announce filler jobs start with this text.
FILLER_PILOT_PREFIX = "DIRAC"


def _place() -> Column:
    return F.xxhash64(*HOST, "sandbox").alias("place")


def _newest_key():
    """Sort key of the newest file: greatest mtime, then smallest name."""
    return F.negative(F.unix_micros("mtime")), F.col("name")


def newest_files(sandbox_files: DataFrame, by: str = "pilot_dir", kind: str = "jdl") -> DataFrame:
    """Newest file of ``kind`` per pilot directory, sandbox or job, in every listing.

    The pick is a min over a (−mtime, name, row) struct in a hash aggregate,
    so each task pre-reduces its rows before the shuffle and no group is
    ever sorted whole. Repeated rows are identical and cannot change a pick.
    """
    if by not in GROUPINGS:
        raise ValueError(f"by must be one of {sorted(GROUPINGS)}")
    keys = GROUPINGS[by]
    neg_mtime, name = _newest_key()
    rest = [c for c in FILE_COLUMNS if c not in keys]
    # Led by a hash, groups are seldom told apart by comparing names.
    best = (sandbox_files.filter(F.col("kind") == kind)
            .groupBy(F.xxhash64(*keys).alias("place"), *keys)
            .agg(F.min(F.struct(neg_mtime.alias("k0"), name.alias("k1"),
                                *[F.col(c) for c in rest])).alias("best")))
    return best.select(*[F.col(c) if c in keys else F.col(f"best.{c}").alias(c)
                         for c in FILE_COLUMNS])


def filler_jobs(sandbox_files: DataFrame) -> DataFrame:
    """Per host round, filler jobs announced by the newest job description of each
    pilot directory; it sums lines, not files."""
    announced = sandbox_files.filter(F.col("pilot_dir").startswith(FILLER_PILOT_PREFIX) & (F.col("kind") == "jdl"))
    neg_mtime, name = _newest_key()
    # Of each file only what tells the newest one and its lines are moved. Folders hold few
    # descriptions, so adding them up before they are dealt would sort them twice for little.
    folder = [*SANDBOX, "pilot_dir"]
    dealt = announced.select(_place(), *HOST, "sandbox", "pilot_dir", "mtime", "name", "job_id", "filler_lines").repartition(*folder)
    newest = dealt.groupBy(*folder).agg(
        F.min(F.struct(neg_mtime.alias("k0"), name.alias("k1"), "job_id", "filler_lines")).alias("newest"))
    return newest.groupBy(*HOST).agg(
        F.sum(F.coalesce("newest.filler_lines", F.lit(0))).cast("long").alias("fillers"))


def sandbox_activity(sandbox_files: DataFrame) -> DataFrame:
    """Per sandbox: its newest job description's job and that job's newest work
    file time, and the newest pilot log time.

    Files are dealt by sandbox once. They are added up per job, then per sandbox,
    where they are. ``place`` is a hash of the sandbox and its host round: sorted
    by it first, rows are seldom told apart by comparing names.
    """
    neg_mtime, name = _newest_key()
    kind, job = F.col("kind"), F.col("job_id")
    dealt = sandbox_files.select(_place(), *HOST, "sandbox", "kind", "job_id", "name", "mtime").repartition(*SANDBOX)
    jobs = dealt.groupBy(*SANDBOX, "job_id").agg(
        F.min(F.when(kind == "jdl", F.struct(neg_mtime.alias("k0"), name.alias("k1")))).alias("jdl"),
        F.max(F.when(kind == "work", F.col("mtime"))).alias("work_mtime"),
        F.max(F.when(kind == "pilot_log", F.col("mtime"))).alias("pilot_log_mtime"))
    newest = F.struct("jdl", "job_id", F.when(job.isNotNull(), F.col("work_mtime")).alias("work_mtime"))
    return jobs.groupBy(*SANDBOX).agg(
        F.min(F.when(F.col("jdl").isNotNull(), newest)).alias("newest"), F.max("pilot_log_mtime").alias("pilot_log_mtime"),
    ).select(*SANDBOX, "newest.job_id", F.col("newest").isNotNull().alias("has_jdl"), "pilot_log_mtime", "newest.work_mtime")


def _age_s(mtime):
    return F.unix_seconds("snapshot_ts") - F.unix_seconds(F.date_trunc("minute", mtime))


def pilot_idle_age(proc_snapshots: DataFrame, sandbox_files: DataFrame,
                   max_depth: int = 32) -> DataFrame:
    """Seconds since the newest job of each payload-less pilot last wrote a file.

    The newest job description of the pilot's sandbox names the job; its
    newest work file gives the age, and with no job description the newest
    pilot log does. Times are truncated to the minute; nothing found is 0.
    """
    return idle_ages(pilot_walks(process_facts(proc_snapshots), max_depth), sandbox_files)


def idle_ages(walks: DataFrame, sandbox_files: DataFrame) -> DataFrame:
    """``pilot_idle_age`` from ``pilot_walks``."""
    idle = walks.filter(~F.col("has_payload"))
    activity = sandbox_activity(sandbox_files)
    joined = idle.withColumn("place", _place()).join(activity, SANDBOX, "left")
    idle_s = (F.when(F.col("has_jdl"), F.coalesce(_age_s(F.col("work_mtime")), F.lit(0)))
              .when(F.col("pilot_log_mtime").isNotNull(), _age_s(F.col("pilot_log_mtime")))
              .otherwise(F.lit(0)))
    return joined.select(*HOST, "pilot_pid", "leaf_pid", "sandbox",
                         idle_s.cast("long").alias("idle_s"))


def host_idle_max(host_rounds: DataFrame, proc_snapshots: DataFrame, sandbox_files: DataFrame) -> DataFrame:
    """Per answered host round, the longest pilot idle age, at least 0.

    It is 0 when every pilot runs a payload under the metrics profile, which
    is also when no pilot needs walking.
    """
    counts, walks = counts_and_walks(host_rounds, process_facts(proc_snapshots))
    return with_longest_idle(counts.filter("reachable"), walks, sandbox_files).select(*HOST, "idle_s")


def with_longest_idle(counts: DataFrame, walks: DataFrame, sandbox_files: DataFrame) -> DataFrame:
    """The host counts with ``idle_s`` as in ``host_idle_max``, from ``pilot_walks``; NULL for hosts that did not answer."""
    ages = idle_ages(walks, sandbox_files).groupBy(*HOST).agg(F.max("idle_s").alias("max_idle"))
    longest = F.when(F.col("payloads") == F.col("pilots"), F.lit(0)).otherwise(F.greatest(F.coalesce("max_idle", F.lit(0)), F.lit(0)))
    return counts.join(ages, HOST, "left").withColumn("idle_s", F.when(F.col("reachable"), longest).cast("long")).drop("max_idle")
