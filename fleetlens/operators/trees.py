"""Process forests: depth of every process and pilot subtree sizes.

Every process is a narrow row keyed by its host round and pid. Rows are dealt by
host round once; all joins then run where the rows are, without moving them
again and without gathering a machine's processes. Ancestors are found by
pointer doubling: a process points to an ancestor and knows the distance to it,
and each step replaces the pointer by the pointer's own pointer. The number of
steps follows the deepest tree. Steps end when none brings a further process to
its goal; what is left then lies on a parent cycle or below one.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import is_payload, is_pilot
from fleetlens.schemas import HOST
from fleetlens.session import joins_in_place, partitions_for, stored

# In join keys the pid comes first: sorting then seldom has to compare names of clouds and hosts.
PROCESS = [*HOST, "pid"]
# Each step doubles the plan, so pointers are written and dealt again after some. Trees of
# up to 8 levels end before that, and their processes cross the network once.
STEPS_IN_A_PLAN = 4


def process_links(proc_snapshots: DataFrame) -> DataFrame:
    """One narrow row per process: flags, and its parent's pid where the parent is in the same host round.

    The rows are dealt by host round and kept on disk; the caller releases them.
    """
    payload = is_payload("belle_metrics", "cmd") | is_payload("atlas", "cmd")
    procs = proc_snapshots.select(*PROCESS, "ppid", is_pilot("cmd").alias("is_pilot"), payload.alias("is_payload"))
    procs = procs.repartition(partitions_for(proc_snapshots), *HOST).groupBy(*PROCESS).agg(
        F.min("ppid").alias("ppid"), F.max("is_pilot").alias("is_pilot"), F.max("is_payload").alias("is_payload"))
    procs = procs.persist(StorageLevel.DISK_ONLY)
    parents = procs.select(*HOST, F.col("pid").alias("ppid"), F.col("pid").alias("parent"))
    links = procs.join(parents, ["ppid", *HOST], "left").select(
        *PROCESS, "is_pilot", "is_payload", F.when(F.col("parent") != F.col("pid"), F.col("parent")).alias("parent"))
    links = links.persist(StorageLevel.DISK_ONLY)
    links.count()
    procs.unpersist()
    return links


def follow(links: DataFrame, goal: Column) -> tuple[DataFrame, DataFrame]:
    """Follow parents up from every process to the first one, itself included, where ``goal`` holds.

    Returns the columns of ``links`` with ``top`` and ``steps``, and the table
    kept on disk behind them, which the caller releases. ``top`` is NULL for
    processes that never meet a goal, because their parents form a cycle.
    """
    state = links.select("*", F.when(goal, F.col("pid")).otherwise(F.col("parent")).alias("at"),
                         F.when(goal, 0).otherwise(1).cast("long").alias("steps"), goal.alias("there"))
    kept, before = None, None
    for step in count(1):
        state = state.persist(StorageLevel.DISK_ONLY)
        left = state.where(~F.col("there")).count()
        if kept is not None:
            kept.unpersist()
        kept = state
        if left in (0, before):
            return state.withColumn("top", F.when(F.col("there"), F.col("at"))).drop("at", "there"), kept
        before = left
        if step % STEPS_IN_A_PLAN == 0:
            state = stored(state, "forests/pointers")
            state = state.repartition(partitions_for(state), *HOST).persist(StorageLevel.DISK_ONLY)
            # Once kept, the next join sees how its rows are dealt and leaves them there.
            state.count()
            kept.unpersist()
            kept = state
        ahead = state.select(*HOST, F.col("pid").alias("going"), F.col("at").alias("next"),
                             F.col("steps").alias("more"), F.col("there").alias("arrived"))
        moved = F.col("next").isNotNull()
        state = state.withColumn("going", F.when(~F.col("there"), F.col("at"))).join(ahead, ["going", *HOST], "left").select(
            *links.columns, F.when(moved, F.col("next")).otherwise(F.col("at")).alias("at"),
            F.when(moved, F.col("steps") + F.col("more")).otherwise(F.col("steps")).alias("steps"),
            F.when(moved, F.col("arrived")).otherwise(F.col("there")).alias("there"))


def process_tree_depth(proc_snapshots: DataFrame) -> DataFrame:
    """Depth of every process from the root of its tree, and that root's pid.

    A root is a process whose ppid is not the pid of another process of its host
    round. Processes on or below a parent cycle have no root and no row.
    """
    with joins_in_place(proc_snapshots.sparkSession):
        links = process_links(proc_snapshots)
        found, kept = follow(links.select(*PROCESS, "parent"), F.col("parent").isNull())
        depths = stored(found.where("top is not null").select(
            *PROCESS, F.col("steps").alias("depth"), F.col("top").alias("root_pid")), "forests/depths")
        links.unpersist()
        kept.unpersist()
    return depths


def pilot_subtree_sizes(proc_snapshots: DataFrame) -> DataFrame:
    """Descendants of every pilot that has a root, and how many of them are payloads.

    Payloads here are Belle ('basf2' prefix) or ATLAS ('athena.py') commands.
    Each process is counted for the nearest pilot above it; the counts then climb
    from pilot to pilot, one nesting level at a time.
    """
    with joins_in_place(proc_snapshots.sparkSession):
        links = process_links(proc_snapshots)
        nearest, kept = follow(links, F.col("is_pilot") | F.col("parent").isNull())
        # A pilot whose parent leads nowhere is its own outer pilot: it has no root.
        above = nearest.select(*HOST, F.col("pid").alias("parent"), F.col("top").alias("above"))
        tops = nearest.where("is_pilot").select(*PROCESS, "is_payload", "parent").join(above, ["parent", *HOST], "left")
        pilots = nearest.where("is_pilot").select(*HOST, F.col("pid").alias("above"), F.lit(True).alias("nested"))
        outer = F.when(F.col("parent").isNotNull() & F.col("above").isNull(), F.col("pid")).when(F.col("nested"), F.col("above"))
        tops = tops.join(pilots, ["above", *HOST], "left").select(*PROCESS, "is_payload", outer.alias("parent"))
        tops = stored(tops, "forests/tops")
        rooted, kept_pilots = follow(tops.repartition(partitions_for(tops), *HOST), F.col("parent").isNull())
        rooted = stored(rooted.where("top is not null").select(
            *HOST, F.col("pid").alias("pilot_pid"), "is_payload", F.col("parent").alias("outer_pid")), "forests/pilots")
        below = nearest.where("not is_pilot and top is not null").groupBy(*HOST, F.col("top").alias("pilot_pid")).agg(
            F.count("*").alias("descendants"), F.count_if("is_payload").alias("payloads"))
        inner = rooted.where("outer_pid is not null").groupBy(*HOST, F.col("outer_pid").alias("pilot_pid")).agg(
            F.count("*").alias("descendants"), F.count_if("is_payload").alias("payloads"))
        pilots = rooted.select(*HOST, "pilot_pid")
        counts = stored(below.unionByName(inner).join(pilots, ["pilot_pid", *HOST], "left_semi"), "forests/counts")
        for table in (links, kept, kept_pilots):
            table.unpersist()
    outer = rooted.where("outer_pid is not null").select(*HOST, "pilot_pid", "outer_pid")
    total = pilots.withColumns({"descendants": F.lit(0).cast("long"), "payloads": F.lit(0).cast("long")})
    while not counts.isEmpty():
        total = total.unionByName(counts)
        counts = stored(counts.join(outer, ["pilot_pid", *HOST]).groupBy(*HOST, F.col("outer_pid").alias("pilot_pid")).agg(
            F.sum("descendants").alias("descendants"), F.sum("payloads").alias("payloads")), "forests/counts")
    return total.groupBy(*HOST, "pilot_pid").agg(
        F.sum("descendants").alias("descendants"), F.sum("payloads").alias("payloads"))
