"""Reports: daily fleet health, wasted slots, outages, late results, process
forests, credentials and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import credentials as CR
from fleetlens.operators import hosts as H
from fleetlens.operators import reports as RP
from fleetlens.operators import sandbox as SB
from fleetlens.operators import slots as SL
from fleetlens.operators import trees as TR
from fleetlens.operators import utilization as U
from fleetlens.sources import read_table


def fleet_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily health per cloud from the metrics figures and the silent hosts."""
    hr, proc, sf = (read_table(spark, root, n) for n in ("host_rounds", "proc_snapshots", "sandbox_files"))
    figures = U.cloud_figures(U.host_summary(hr, proc, sf))
    return RP.fleet_daily_report(figures, H.unreachable_hosts(hr))


def idle_slot_minutes(spark: SparkSession, root: str, slots_per_vm: int = 8) -> DataFrame:
    """Slot-minutes wasted per cloud and day."""
    hr, proc = read_table(spark, root, "host_rounds"), read_table(spark, root, "proc_snapshots")
    return RP.idle_slot_minutes(SL.idle_slots(hr, proc, slots_per_vm))


def unreachable_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Outages per host as runs of consecutive silent rounds."""
    return RP.unreachable_streaks(read_table(spark, root, "host_rounds"))


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    """Late probe results per cloud and day."""
    return RP.late_arrivals_report(read_table(spark, root, "host_rounds"))


def process_tree_depth(spark: SparkSession, root: str) -> DataFrame:
    """Depth and root of every process in its host's forest."""
    return TR.process_tree_depth(read_table(spark, root, "proc_snapshots"))


def pilot_subtree_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Descendants and payload descendants of every pilot."""
    return TR.pilot_subtree_sizes(read_table(spark, root, "proc_snapshots"))


def credential_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Logon, renewal and validity flags per user and check."""
    return CR.credential_expiry(read_table(spark, root, "credentials"))


def credential_renewals(spark: SparkSession, root: str) -> DataFrame:
    """Proxy renewals and least time left per user."""
    return CR.credential_renewals(read_table(spark, root, "credentials"))


def approx_distinct_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct hosts per cloud and day."""
    return RP.approx_distinct_hosts(read_table(spark, root, "host_rounds"))


def approx_idle_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of pilot idle seconds per cloud and day."""
    ages = SB.pilot_idle_age(read_table(spark, root, "proc_snapshots"), read_table(spark, root, "sandbox_files"))
    return RP.approx_idle_quantiles(ages)


def approx_top_commands(spark: SparkSession, root: str) -> DataFrame:
    """Programs making up at least 1 % of a cloud's captured processes."""
    return RP.approx_top_commands(read_table(spark, root, "proc_snapshots"))


def stall_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive rounds in which each pilot stayed without a payload."""
    ages = SB.pilot_idle_age(read_table(spark, root, "proc_snapshots"), read_table(spark, root, "sandbox_files"))
    return RP.stall_episodes(ages)
