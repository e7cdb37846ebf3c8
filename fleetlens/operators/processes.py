"""Process snapshots: tagging, per-host counts and pilot walks.

All of them work on narrow facts about each process, so whole commands never
cross the network. Facts are dealt by host round once, under a number that
stands for the names of the host round, and condensed to one table of pilots,
payloads and first children; counts and walks then run where it is. A pilot's
walk down its first children is a chain of joins with that table: a machine's
process table is never gathered, however crowded it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import first_argument_dir, is_payload, is_pilot
from fleetlens.operators.hosts import listed_hosts, numbered_hosts
from fleetlens.schemas import HOST
from fleetlens.session import joins_in_place, partitions_for, stored

# Text a payload command contains in the pilot walk and the stall audit.
WALK_PAYLOAD_TEXT = "basf2"
# A pilot's sandbox is named by the first argument of its child whose command contains this.
SANDBOX_CHILD_TEXT = "condor"
# Moves of a pilot walk in one pass; most pilots arrive in three.
MOVES = 4


def distinct_processes(proc_snapshots: DataFrame) -> DataFrame:
    """One row per (cloud, snapshot_ts, ip, pid); repeated captures are copies,
    so a hash-based distinct of whole rows removes them."""
    return proc_snapshots.distinct()


def classify_processes(proc_snapshots: DataFrame,
                       profile: str | Column = "belle_metrics") -> DataFrame:
    """Tag every distinct process as pilot and/or payload under ``profile``."""
    return distinct_processes(proc_snapshots).select(
        *HOST, "pid", "ppid", "owner", "cmd",
        is_pilot("cmd").alias("is_pilot"),
        is_payload(profile, "cmd").alias("is_payload"),
    )


def process_facts(proc_snapshots: DataFrame) -> DataFrame:
    """What the metrics need to know of each process, without its command.

    ``stops_walk`` marks commands with the payload text of the walk. ``names_sandbox``
    marks those that contain 'condor'; ``sandbox`` is the directory of their first argument.
    """
    names_sandbox = F.col("cmd").contains(SANDBOX_CHILD_TEXT)
    return proc_snapshots.select(
        *HOST, "pid", "ppid", is_pilot("cmd").alias("is_pilot"), is_payload("belle_metrics", "cmd").alias("is_payload"),
        F.col("cmd").contains(WALK_PAYLOAD_TEXT).alias("stops_walk"), names_sandbox.alias("names_sandbox"),
        F.when(names_sandbox, first_argument_dir("cmd")).alias("sandbox"))


def process_counts(proc_snapshots: DataFrame, profile: str | Column = "belle_metrics") -> DataFrame:
    """Payloads, pilots and distinct payload owners per host round that has a pilot or payload.

    Repeated captures are removed by a distinct of narrow rows with map-side
    combining; the counts are plain hash aggregates.
    """
    tagged = proc_snapshots.select(*HOST, "pid", "owner", is_pilot("cmd").alias("is_pilot"),
                                   is_payload(profile, "cmd").alias("is_payload"))
    tagged = tagged.filter(F.col("is_pilot") | F.col("is_payload")).distinct()
    return _counts(tagged, HOST, F.collect_set(F.when(F.col("is_payload"), F.col("owner"))).alias("payload_owners"))


def _counts(processes: DataFrame, host: list[str], *more: Column) -> DataFrame:
    return processes.groupBy(*host).agg(
        F.count_if("is_payload").alias("payloads"), F.count_if("is_pilot").alias("pilots"), *more)


def host_counts(host_rounds: DataFrame, proc_snapshots: DataFrame,
                profile: str | Column = "belle_metrics") -> DataFrame:
    """Per listed host round: reachable, payloads, pilots and CPUs.

    A host that answered with no processes counts 0; a host that did not
    answer has NULL counts, so silent and empty hosts stay apart.
    """
    return _listed_counts(host_rounds, process_counts(proc_snapshots, profile).drop("payload_owners"))


@contextmanager
def family_ties(facts: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """One row for each process that is a pilot, a payload or a parent, dealt by host round and kept on disk.

    It tells what the process is, its first child, whether the walk stops there, and the sandbox
    that its first child to name one names. Rows have a ``host_no`` in place of the names of their host
    round, which the second table holds.
    """
    hosts, number = numbered_hosts(facts)
    # Without all its names a host round is unknown, and its processes have no relatives.
    known = reduce(and_, (F.col(c).isNotNull() for c in [*HOST, "ppid"]))
    nothing, no = F.lit(None).cast("long"), F.lit(False)
    # A process is seen twice: by its parent as a child, and by itself if it is counted.
    as_child = F.struct(F.col("ppid").alias("pid"), F.col("pid").alias("child"), "stops_walk", no.alias("is_pilot"), no.alias("is_payload"),
                        "names_sandbox", "sandbox")
    as_itself = F.struct("pid", nothing.alias("child"), "stops_walk", "is_pilot", "is_payload",
                         no.alias("names_sandbox"), F.lit(None).cast("string").alias("sandbox"))
    counted = F.col("is_pilot") | F.col("is_payload")
    seen = F.when(known & counted, F.array(as_child, as_itself)).when(known, F.array(as_child)).when(counted, F.array(as_itself))
    child = F.col("child")
    with joins_in_place(facts.sparkSession):
        ties = facts.select(number.alias("host_no"), F.inline(seen)).repartition(partitions_for(facts), "host_no").groupBy("host_no", "pid").agg(
            F.max("is_pilot").alias("is_pilot"), F.max("is_payload").alias("is_payload"), F.min(F.when(F.col("is_pilot"), F.col("stops_walk"))).alias("stops_walk"),
            F.min(child).alias("child"), F.min(F.when(~F.col("stops_walk"), child)).alias("going"),
            F.min(F.when(F.col("names_sandbox"), F.struct("child", "sandbox"))).alias("named"),
        ).select("host_no", "pid", "is_pilot", "is_payload", "stops_walk", "child", (~F.col("going").eqNullSafe(child)).alias("child_stops"),
                 "named.sandbox").sortWithinPartitions("host_no", "pid").persist(StorageLevel.DISK_ONLY)
        try:
            # Once kept, later steps see how the rows are dealt and sorted and leave them there.
            ties.count()
            yield ties, hosts
        finally:
            ties.unpersist()


def counts_and_walks(host_rounds: DataFrame, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``host_counts`` under the metrics profile and ``pilot_walks``, from one reading of ``process_facts``."""
    with family_ties(facts) as (ties, hosts):
        counts = stored(_counts(ties.filter("is_pilot or is_payload"), ["host_no"]), "process_counts")
        walks = walks_in_place(ties)
    return _listed_counts(host_rounds, _named(counts, hosts)), _named(walks, hosts)


def _named(table: DataFrame, hosts: DataFrame) -> DataFrame:
    """``table`` with the names of its host rounds in place of their numbers."""
    return table.join(hosts, "host_no").select(*HOST, *(c for c in table.columns if c != "host_no"))


def _listed_counts(host_rounds: DataFrame, counts: DataFrame) -> DataFrame:
    hosts = listed_hosts(host_rounds)
    reach = F.col("reachable")
    return hosts.join(counts, HOST, "left").select(
        *HOST, "pos", "reachable",
        F.when(reach, F.coalesce("payloads", F.lit(0))).cast("long").alias("payloads"),
        F.when(reach, F.coalesce("pilots", F.lit(0))).cast("long").alias("pilots"),
        F.when(reach, F.coalesce("max_cpus", F.lit(0))).cast("long").alias("cpus"),
    )


def pilot_walks(facts: DataFrame, max_depth: int = 32) -> DataFrame:
    """Walk each pilot down its first child until a payload or a leaf.

    ``facts`` is ``process_facts``. A walk stops at a process whose command
    contains the payload text or that has no child, after at most ``max_depth``
    moves; ``hit_cap`` marks walks stopped only by the cap. ``sandbox`` is the
    directory that the pilot's first child to name one names.
    """
    with family_ties(facts) as (ties, hosts):
        return _named(walks_in_place(ties, max_depth), hosts)


def walks_in_place(ties: DataFrame, max_depth: int = 32) -> DataFrame:
    """``pilot_walks`` along ``family_ties``, with the numbers of their host rounds.

    All pilots move together. A pass makes MOVES moves and stores where the pilots
    are; only those that are still on their way take part in the next pass.
    """
    children = ties.filter("child is not null").select("host_no", F.col("pid").alias("leaf_pid"), "child", "child_stops")
    child, has_payload = F.col("child"), F.col("has_payload")
    more = ~has_payload & child.isNotNull()
    moves = more & (F.col("depth") < max_depth)

    def move(pilots: DataFrame) -> DataFrame:
        return pilots.select(
            "host_no", "pilot_pid", F.when(moves, child).otherwise(F.col("leaf_pid")).alias("leaf_pid"),
            (F.col("depth") + moves.cast("long")).alias("depth"),
            F.when(moves, F.col("child_stops")).otherwise(has_payload).alias("has_payload"), (more & ~moves).alias("hit_cap"),
            "sandbox", moves.alias("moving"))

    # Pilots know their own first child, so their first move needs no join.
    pilots = move(ties.filter("is_pilot").select(
        "host_no", F.col("pid").alias("pilot_pid"), F.col("pid").alias("leaf_pid"), F.lit(0).cast("long").alias("depth"),
        F.col("stops_walk").alias("has_payload"), "sandbox", "child", "child_stops"))
    arrived, moved = None, 1
    while True:
        for _ in range(moved, MOVES):
            pilots = move(pilots.join(children, ["host_no", "leaf_pid"], "left"))
        pilots, moved = stored(pilots, "pilot_walks"), 0
        there = pilots.filter("not moving").drop("moving")
        arrived = there if arrived is None else arrived.unionByName(there)
        pilots = pilots.filter("moving").drop("moving", "hit_cap")
        if pilots.isEmpty():
            return arrived
        pilots = pilots.repartition(ties.rdd.getNumPartitions(), "host_no")


def pilot_leaves(proc_snapshots: DataFrame, max_depth: int = 32) -> DataFrame:
    """End of each pilot's first-child walk, per host round."""
    return pilot_walks(process_facts(proc_snapshots), max_depth).drop("sandbox")


def orphan_processes(proc_snapshots: DataFrame) -> DataFrame:
    """Processes whose parent is not in the same host round, apart from ppid 0 and 1.

    Repeats are removed from the few that are found, not from the whole table.
    """
    parents = proc_snapshots.select(*HOST, F.col("pid").alias("ppid"))
    return (proc_snapshots.filter(~F.col("ppid").isin(0, 1))
            .join(parents, ["ppid", *HOST], "left_anti")
            .select(*HOST, "pid", "ppid", "owner", "cmd").distinct())
