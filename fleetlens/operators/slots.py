"""Slot audit: underfilled hosts, idle job slots and the payload shortfall."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.hosts import listed_hosts, new_hosts
from fleetlens.operators.processes import process_counts
from fleetlens.schemas import HOST, ROUND


def _audit_counts(host_rounds: DataFrame, proc_snapshots: DataFrame,
                  profile: str | Column) -> DataFrame:
    """Host counts plus the set of payload owners, per answered host round."""
    procs = process_counts(proc_snapshots, profile)
    hosts = listed_hosts(host_rounds).filter(F.col("reachable"))
    return hosts.join(procs, HOST, "left").select(
        *HOST, "pos",
        F.coalesce("payloads", F.lit(0)).cast("long").alias("payloads"),
        F.coalesce("pilots", F.lit(0)).cast("long").alias("pilots"),
        F.coalesce("max_cpus", F.lit(0)).cast("long").alias("cpus"),
        F.coalesce("payload_owners", F.array().cast("array<string>")).alias("payload_owners"),
    )


def _underfilled(col_payloads: Column, col_pilots: Column) -> Column:
    return (col_payloads < col_pilots) | (col_payloads == 0)


def underfilled_hosts(host_rounds: DataFrame, proc_snapshots: DataFrame,
                      profile: str | Column = "belle_audit") -> DataFrame:
    """Reachable hosts with fewer payloads than pilots, or no payload at all (0/0 too)."""
    counts = _audit_counts(host_rounds, proc_snapshots, profile)
    return (counts.filter(_underfilled(F.col("payloads"), F.col("pilots")))
            .select(*HOST, "payloads", "pilots", "cpus"))


def slot_names(slots_per_vm: int) -> Column:
    """Expected slot accounts 'slot01'..'slotN'; empty when N < 1."""
    if slots_per_vm < 1:
        return F.array().cast("array<string>")
    return F.transform(F.sequence(F.lit(1), F.lit(slots_per_vm)),
                       lambda i: F.format_string("slot%02d", i))


def idle_slots(host_rounds: DataFrame, proc_snapshots: DataFrame, slots_per_vm: int = 8,
               profile: str | Column = "belle_audit") -> DataFrame:
    """Expected slots of each underfilled host that run no payload, with counts.

    Slot names are compared exactly with payload owners; slots with no pilot
    at all are listed too.
    """
    counts = _audit_counts(host_rounds, proc_snapshots, profile)
    idle = F.array_except(slot_names(slots_per_vm), F.col("payload_owners"))
    return (counts.filter(_underfilled(F.col("payloads"), F.col("pilots")))
            .select(*HOST, "payloads", "pilots", idle.alias("idle_slots"))
            .withColumn("idle_count", F.size("idle_slots").cast("long")))


def payload_shortfall(host_rounds: DataFrame, proc_snapshots: DataFrame,
                      accepted_hosts: DataFrame, slots_per_vm: int = 8,
                      profile: str | Column = "belle_audit") -> DataFrame:
    """Per cloud round, payloads running on new hosts that have idle slots, and those slots.

    ``running_on_flagged`` is what the ramp-up gate reads; ``idle_slot_count``
    is the number it reports.
    """
    idle = idle_slots(host_rounds, proc_snapshots, slots_per_vm, profile).filter(F.col("idle_count") > 0)
    fresh = new_hosts(host_rounds, accepted_hosts).select(*HOST)
    return (idle.join(fresh, HOST, "left_semi")
            .groupBy(*ROUND).agg(
                F.sum("payloads").cast("long").alias("running_on_flagged"),
                F.sum("idle_count").cast("long").alias("idle_slot_count")))


def chronic_underfilled_hosts(host_rounds: DataFrame, proc_snapshots: DataFrame,
                              profile: str | Column = "belle_audit", min_share: float = 0.5) -> DataFrame:
    """Hosts underfilled in more than ``min_share`` of their answered rounds of a UTC day.

    A host that is underfilled now and then is normal churn; one that is
    underfilled in most rounds of a day is a candidate for a closer look.
    """
    counts = _audit_counts(host_rounds, proc_snapshots, profile)
    under = _underfilled(F.col("payloads"), F.col("pilots"))
    daily = counts.groupBy("cloud", "ip", F.to_date("snapshot_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("answered_rounds"), F.count_if(under).alias("underfilled_rounds"))
    share = F.col("underfilled_rounds") / F.col("answered_rounds")
    return (daily.withColumn("underfilled_share", share)
            .filter(F.col("underfilled_share") > F.lit(min_share)))
