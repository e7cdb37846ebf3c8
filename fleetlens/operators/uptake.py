"""How new hosts take up work: warm-up times, and the ramp-up gate of shared clouds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import is_payload
from fleetlens.operators.hosts import listed_hosts, new_hosts
from fleetlens.operators.processes import process_counts
from fleetlens.operators.slots import slot_names
from fleetlens.schemas import HOST, ROUND

# With this many payloads on hosts that still have idle slots, growth waits.
MAX_RUNNING_ON_FLAGGED = 10


def host_warmup(host_rounds: DataFrame, proc_snapshots: DataFrame) -> DataFrame:
    """First listing, answer, pilot and payload of each host, and its wait for a payload in seconds.

    Hosts already listed in the table's first round are left out, as they may
    have started earlier. A host that leaves the list and returns is one host.
    """
    counts = process_counts(proc_snapshots, is_payload("belle_metrics") | is_payload("atlas")).drop("payload_owners")
    rounds = listed_hosts(host_rounds).join(counts, HOST, "left")

    def first(condition: str) -> Column:
        return F.min(F.when(F.expr(condition), F.col("snapshot_ts")))

    start = host_rounds.select(F.min("snapshot_ts")).scalar()
    return (rounds.groupBy("cloud", "ip").agg(
        F.min("snapshot_ts").alias("first_listed"), first("reachable").alias("first_answer"),
        first("reachable and pilots > 0").alias("first_pilot"), first("reachable and payloads > 0").alias("first_payload"))
        .filter(F.col("first_listed") > start)
        .withColumn("payload_wait_s", F.unix_seconds("first_payload") - F.unix_seconds("first_listed")))


def shared_uptake(host_rounds: DataFrame, proc_snapshots: DataFrame, accepted_hosts: DataFrame,
                  slots_per_vm: int = 8) -> DataFrame:
    """Whether the new hosts of a cloud shared by two experiments take payloads of either.

    Per cloud round with new hosts: their payloads by experiment, the hosts
    that are underfilled and have idle slots, and whether the cloud may grow.
    """
    belle = is_payload("belle_audit")
    atlas = is_payload("atlas") & ~belle
    both = process_counts(proc_snapshots, belle | atlas)
    of_atlas = process_counts(proc_snapshots.filter(atlas), atlas).select(*HOST, F.col("payloads").alias("atlas"))
    reachable = listed_hosts(host_rounds).select(*HOST, "reachable")
    hosts = (new_hosts(host_rounds, accepted_hosts).select(*HOST).join(reachable, HOST)
             .join(both, HOST, "left").join(of_atlas, HOST, "left")
             .fillna(0, ["payloads", "pilots", "atlas"]))
    owners = F.coalesce("payload_owners", F.array().cast("array<string>"))
    hosts = hosts.withColumn("idle", F.size(F.array_except(slot_names(slots_per_vm), owners)))
    flagged = F.col("reachable") & ((F.col("payloads") < F.col("pilots")) | (F.col("payloads") == 0)) & (F.col("idle") > 0)

    def total(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0)).cast("long")

    return hosts.groupBy(*ROUND).agg(
        F.count(F.lit(1)).alias("new_hosts"),
        total(F.col("reachable"), F.col("payloads") - F.col("atlas")).alias("belle_payloads"),
        total(F.col("reachable"), F.col("atlas")).alias("atlas_payloads"),
        F.count_if(flagged).alias("flagged_hosts"),
        total(flagged, F.col("payloads")).alias("running_on_flagged"),
        total(flagged, F.col("idle")).alias("idle_slot_count"),
    ).withColumn("may_grow", F.col("running_on_flagged") < MAX_RUNNING_ON_FLAGGED)
