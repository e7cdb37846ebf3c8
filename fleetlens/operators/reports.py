"""Daily fleet reports, outage streaks, late arrivals and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import first_word
from fleetlens.operators.hosts import listed_hosts

# Length of a collection round in minutes and seconds, and the lateness limit.
ROUND_MINUTES = 5
ROUND_S = ROUND_MINUTES * 60
LATE_AFTER_S = 600


def fleet_daily_report(figures: DataFrame, unreachable: DataFrame) -> DataFrame:
    """Rounds seen, mean payload ratio, worst stall count and silent host rounds
    per cloud and UTC day."""
    day = F.to_date("snapshot_ts").alias("day")
    daily = figures.groupBy("cloud", day).agg(
        F.count(F.lit(1)).alias("rounds"),
        F.avg("payload_ratio").alias("mean_payload_ratio"),
        F.max("stalled_vms").alias("max_stalled_vms"))
    silent = unreachable.groupBy("cloud", day).agg(F.count(F.lit(1)).alias("unreachable"))
    return (daily.join(silent, ["cloud", "day"], "left")
            .withColumn("unreachable", F.coalesce("unreachable", F.lit(0))))


def idle_slot_minutes(idle: DataFrame) -> DataFrame:
    """Slot-minutes wasted per cloud and UTC day: idle slots times the round length."""
    return idle.groupBy("cloud", F.to_date("snapshot_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("host_rounds"),
        (F.sum("idle_count") * ROUND_MINUTES).cast("long").alias("idle_slot_minutes"))


def unreachable_streaks(host_rounds: DataFrame) -> DataFrame:
    """Maximal runs of consecutive silent rounds per host.

    A host's history is cut into UTC days, so one busy host spreads over as
    many tasks as it has days. Within a day, gaps and islands: silent rounds
    share a run when both their listing rank and their time advance in step
    with their rank among silent rounds. Runs then join across midnight from
    a small table of one row per run: a run that ends at its day's last
    listed round continues into one that starts at the next listed day's
    first round exactly one round length later.
    """
    key = ["cloud", "ip", "day"]
    rounds = (listed_hosts(host_rounds)
              .select("cloud", "ip", "snapshot_ts", "reachable", F.to_date("snapshot_ts").alias("day")))
    ordered = Window.partitionBy(*key).orderBy("snapshot_ts")
    whole = Window.partitionBy(*key)
    ranked = rounds.select(*key, "snapshot_ts", "reachable",
                           F.row_number().over(ordered).alias("rn_all"),
                           F.min("snapshot_ts").over(whole).alias("day_first"),
                           F.max("snapshot_ts").over(whole).alias("day_last"))
    rn_down = F.row_number().over(ordered)
    runs = (ranked.filter(~F.col("reachable")).withColumn("rn_down", rn_down)
            .groupBy(*key, (F.col("rn_all") - F.col("rn_down")).alias("g1"),
                     (F.unix_seconds("snapshot_ts") - F.col("rn_down") * ROUND_S).alias("g2"))
            .agg(F.min("snapshot_ts").alias("start_ts"), F.max("snapshot_ts").alias("end_ts"),
                 F.count(F.lit(1)).alias("rounds"), F.first("day_first").alias("day_first"),
                 F.first("day_last").alias("day_last")))
    host = Window.partitionBy("cloud", "ip").orderBy("start_ts")
    continues = (F.lag(F.col("end_ts") == F.col("day_last")).over(host)
                 & (F.col("start_ts") == F.col("day_first"))
                 & (F.unix_seconds("start_ts") - F.unix_seconds(F.lag("end_ts").over(host)) == ROUND_S))
    chained = runs.withColumn("streak", F.sum(F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1))
                              .over(host.rowsBetween(Window.unboundedPreceding, 0)))
    return (chained.groupBy("cloud", "ip", "streak").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
        F.sum("rounds").cast("long").alias("rounds"))
        .select("cloud", "ip", "start_ts", "end_ts", "rounds"))


def late_arrivals_report(host_rounds: DataFrame) -> DataFrame:
    """Probe results per cloud and UTC day, how many came late and the worst delay."""
    delay_us = F.unix_micros("collected_ts") - F.unix_micros("snapshot_ts")
    return (host_rounds.distinct()
            .groupBy("cloud", F.to_date("snapshot_ts").alias("day")).agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(delay_us > LATE_AFTER_S * 1_000_000).alias("late_rows"),
                F.max(F.call_function("div", delay_us, F.lit(1_000_000))).cast("long").alias("max_delay_s")))


def approx_distinct_hosts(host_rounds: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct hosts per cloud and UTC day from mergeable HLL sketches.

    Sketches are built per task and merged, so no host list is shuffled.
    Small counts are kept exactly by the sketch; large ones carry a relative
    error near 1.04/sqrt(2**lg_config_k) (0.8 % at the default).
    """
    return (host_rounds.groupBy("cloud", F.to_date("snapshot_ts").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("ip", lg_config_k)).cast("double").alias("hosts")))


def approx_idle_quantiles(idle_ages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of pilot idle seconds per cloud and day."""
    q = F.percentile_approx("idle_s", [0.5, 0.9, 0.99], accuracy)
    return (idle_ages.groupBy("cloud", F.to_date("snapshot_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("cloud", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_top_commands(proc_snapshots: DataFrame, share: float = 0.01) -> DataFrame:
    """Programs making up at least ``share`` of a cloud's captured process rows.

    Counting (cloud, program) pairs is a hash aggregate with map-side partial
    counts, so the counts are exact at the cost of one small shuffle; the
    threshold then needs no error margin.
    """
    program = first_word("cmd")
    counts = (proc_snapshots.groupBy("cloud", program.alias("program"))
              .agg(F.count(F.lit(1)).alias("est_count")))
    totals = proc_snapshots.groupBy("cloud").agg(F.count(F.lit(1)).alias("n"))
    return (counts.join(totals, "cloud")
            .filter(F.col("est_count") >= F.col("n") * F.lit(share))
            .select("cloud", "program", "est_count"))



def stall_episodes(idle_ages: DataFrame) -> DataFrame:
    """Maximal runs of consecutive rounds in which a pilot stayed without a payload.

    ``idle_ages`` is ``pilot_idle_age``: one row per idle pilot and round. A
    pilot is (cloud, ip, pilot_pid); its idle rounds form one episode while
    each comes exactly one round length after the previous one: rounds whose
    time minus rank times the round length agree. A pilot has one row a round
    and lives for days, so its rounds are dealt, ranked and added up in one
    place. first_idle_s and last_idle_s show whether the stall grew.
    """
    # Led by a hash, pilots are seldom told apart by comparing names.
    pilot = ["place", "cloud", "ip", "pilot_pid"]
    placed = idle_ages.select(F.xxhash64(*pilot[1:]).alias("place"), *pilot[1:], "snapshot_ts", "idle_s")
    rank = F.row_number().over(Window.partitionBy(*pilot).orderBy("snapshot_ts"))
    ranked = placed.withColumn("episode", F.unix_seconds("snapshot_ts") - rank * ROUND_S)
    return (ranked.groupBy(*pilot, "episode").agg(
        F.min("snapshot_ts").alias("start_ts"), F.max("snapshot_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("rounds"),
        F.min_by("idle_s", "snapshot_ts").alias("first_idle_s"),
        F.max_by("idle_s", "snapshot_ts").alias("last_idle_s"))
        .select(*pilot[1:], "start_ts", "end_ts", "rounds", "first_idle_s", "last_idle_s"))
