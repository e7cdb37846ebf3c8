"""History of VM states: validity intervals, kept in a table that later listings extend.

The stored table is append-only. Each merge appends the intervals it made or
changed under its own number, and the newest row of an interval counts; 0
listings mark an interval that no longer exists. Rows without a VM are the
listings themselves, each with a digest of its content, so that a listing is
merged once, and again only if rows of it arrived late. A merge looks at the
stored intervals that reach its first listing, not at the whole past.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.inventory import EC2_MARK

INTERVAL = ["cloud", "vm_id", "valid_from"]
STATE = ["presence", "status"]
HISTORY = "cloud string, vm_id string, valid_from timestamp, valid_to timestamp, presence string, status string, listings bigint"
STORED = f"{HISTORY}, digest bigint, merge bigint"


def vm_states(vm_listings: DataFrame) -> DataFrame:
    """State of each VM in each listing: which sources list it, and its provider status.

    Of differing statuses the smallest counts. EC2-style clouds list no provider
    ids and are left out.
    """
    provider = F.col("source") == "provider"
    return (vm_listings.where(~F.col("cloud").contains(EC2_MARK))
            .groupBy("cloud", "vm_id", F.col("snapshot_ts").alias("t")).agg(
                F.when(F.min("source") != F.max("source"), "both").otherwise(F.min("source")).alias("presence"),
                F.min(F.when(provider, F.col("status"))).alias("status")))


def state_intervals(states: DataFrame, listings: DataFrame) -> DataFrame:
    """Maximal runs of a cloud's consecutive listings that have a VM in the same state.

    ``states`` may start with stored intervals: ``since`` and ``n`` then hold the
    interval's start and its listings up to ``t``. ``listings`` has (cloud, t).
    """
    by_time = Window.partitionBy("cloud").orderBy("t")
    numbered = listings.select("cloud", "t", F.row_number().over(by_time).alias("number"),
                               F.lead("t").over(by_time).alias("following"))
    rank = F.row_number().over(Window.partitionBy("cloud", "vm_id", *STATE).orderBy("number"))
    runs = states.join(numbered, ["cloud", "t"]).withColumn("run", F.col("number") - rank)
    return runs.groupBy("cloud", "vm_id", *STATE, "run").agg(
        F.min("since").alias("valid_from"), F.max_by("following", "number").alias("valid_to"),
        F.sum("n").alias("listings")).select(*INTERVAL, "valid_to", *STATE, "listings")


def current_history(stored: DataFrame) -> DataFrame:
    """The intervals that hold after the latest merge."""
    latest = stored.where("vm_id is not null").groupBy(*INTERVAL).agg(
        F.max_by(F.struct("valid_to", *STATE, "listings"), "merge").alias("last"))
    return latest.select(*INTERVAL, "last.*").where("listings > 0")


def merge_listings(stored: DataFrame, states: DataFrame) -> DataFrame:
    """Rows to append to the stored history for the listings that are new or have changed.

    Listings may come in any order. Without a new one there are no rows.
    """
    content = F.xxhash64("vm_id", "presence", F.coalesce("status", F.lit("-")))
    seen = states.groupBy("cloud", "t").agg(F.bit_xor(content).alias("digest"))
    known = stored.where("vm_id is null").groupBy("cloud", F.col("valid_from").alias("t")).agg(
        F.max_by("digest", "merge").alias("digest"))
    fresh = seen.join(known, ["cloud", "t", "digest"], "left_anti")
    fresh_states = states.join(fresh.select("cloud", "t"), ["cloud", "t"], "left_semi").select(
        "cloud", "vm_id", "t", *STATE, F.col("t").alias("since"), F.lit(1).cast("long").alias("n"))

    # For each cloud: its known listings from the one before the first new listing on.
    first = fresh.groupBy("cloud").agg(F.min("t").alias("first_new"))
    earlier = known.join(first, "cloud").groupBy("cloud", "first_new").agg(
        F.max(F.when(F.col("t") < F.col("first_new"), F.col("t"))).alias("before"))
    marked = known.join(fresh.select("cloud", "t", F.lit(True).alias("fresh")), ["cloud", "t"], "left").join(earlier, "cloud")
    later = marked.where("before is null or t >= before").groupBy("cloud", "first_new", "before").agg(
        F.collect_list(F.struct("t", F.coalesce("fresh", F.lit(False)).alias("fresh"))).alias("times"))

    # Stored intervals that reach that point are taken apart into their listings again.
    touched = current_history(stored).join(later, "cloud").where("valid_to is null or valid_to >= first_new")
    inside = F.filter("times", lambda x: (x["t"] >= F.col("valid_from")) & (F.col("valid_to").isNull() | (x["t"] < F.col("valid_to"))))
    old = touched.withColumn("inside", inside).withColumn("at", F.explode("inside")).where("not at.fresh")
    seed = F.coalesce(F.col("at.t") == F.col("before"), F.lit(False))
    old_states = old.select(
        "cloud", "vm_id", "at.t", *STATE, F.when(seed, F.col("valid_from")).otherwise(F.col("at.t")).alias("since"),
        F.when(seed, F.col("listings") - F.size("inside") + 1).otherwise(1).cast("long").alias("n"))

    times = later.select("cloud", F.explode("times.t").alias("t")).union(fresh.select("cloud", "t")).distinct()
    made = state_intervals(old_states.unionByName(fresh_states), times)
    gone = touched.select(*INTERVAL).join(made, INTERVAL, "left_anti").select(
        *INTERVAL, F.lit(None).cast("timestamp").alias("valid_to"), *[F.lit(None).cast("string").alias(c) for c in STATE],
        F.lit(0).cast("long").alias("listings"))
    listed = fresh.select(
        "cloud", F.lit(None).cast("string").alias("vm_id"), F.col("t").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"), *[F.lit(None).cast("string").alias(c) for c in STATE],
        F.lit(None).cast("long").alias("listings"), "digest")
    return made.unionByName(gone).withColumn("digest", F.lit(None).cast("long")).unionByName(listed)
