"""Inventory queries: managed VMs, removal candidates, lifetimes and selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import history as HI
from fleetlens.operators import inventory as I
from fleetlens.operators import launches as L
from fleetlens.operators.asof import last_value
from fleetlens.session import input_tag, run_dir, shared_dir
from fleetlens.sources import captures as CP
from fleetlens.sources import read_table


def managed_hosts(spark: SparkSession, root: str) -> DataFrame:
    """VMs known to both scheduler and provider, with their first address."""
    return I.managed_hosts(read_table(spark, root, "vm_listings"))


def inactive_vms(spark: SparkSession, root: str) -> DataFrame:
    """Provider VMs whose status is not ACTIVE."""
    return I.inactive_vms(read_table(spark, root, "vm_listings"))


def addressless_vms(spark: SparkSession, root: str) -> DataFrame:
    """Managed VMs with no network address."""
    return I.addressless_vms(managed_hosts(spark, root))


def unmanaged_vms(spark: SparkSession, root: str) -> DataFrame:
    """Provider VMs the scheduler does not know."""
    return I.unmanaged_vms(read_table(spark, root, "vm_listings"))


def ghost_vms(spark: SparkSession, root: str) -> DataFrame:
    """Scheduler VMs the provider no longer lists."""
    return I.ghost_vms(read_table(spark, root, "vm_listings"))


def vm_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """First and last sighting of each VM per source."""
    return I.vm_lifetimes(read_table(spark, root, "vm_listings"))


def vm_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Whole inventory check: managed VMs to remove, with every reason that applies."""
    return I.removal_candidates(read_table(spark, root, "vm_listings"),
                                read_table(spark, root, "host_rounds"))


def select_vms(spark: SparkSession, root: str, keys: Sequence[str] | None = None) -> DataFrame:
    """Managed VMs of each cloud's latest listing, for given 'cloud-id' keys or all."""
    return I.select_vms(spark, read_table(spark, root, "vm_listings"), keys)


def catalog_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every collection round with the latest cloud status capture at or before it.

    An as-of join: rounds and captures are put in one time line per cloud,
    and each round takes the last capture before it (see
    ``fleetlens.operators.asof``). Port defaults to 8443.
    """
    rounds = (read_table(spark, root, "host_rounds").select("cloud", "snapshot_ts").distinct()
              .withColumn("_capture", F.lit(None).cast(
                  "struct<catalog_ts:timestamp,host:string,port:bigint,hypervisor:string,available:boolean>")))
    status = read_table(spark, root, "cloud_status").select(
        "cloud", "snapshot_ts", F.struct(
            F.col("snapshot_ts").alias("catalog_ts"), "host",
            F.coalesce("port", F.lit(8443).cast("long")).alias("port"), "hypervisor", "available"
        ).alias("_capture")).dropDuplicates(["cloud", "snapshot_ts"])
    events = rounds.withColumn("_is_round", F.lit(True)).unionByName(
        status.withColumn("_is_round", F.lit(False)))
    # A capture at the same time as a round sorts before it, so it counts.
    timeline = last_value(events, ["cloud"], ["snapshot_ts", "_is_round"], F.col("_capture"), "c",
                          bucket=F.to_date("snapshot_ts"))
    return (timeline.filter(F.col("_is_round"))
            .select("cloud", "snapshot_ts", "c.catalog_ts", "c.host", "c.port", "c.hypervisor",
                    "c.available"))


def vm_inventory(spark: SparkSession, root: str, cloud: str = "all", vm_type: str = "all") -> DataFrame:
    """The VM list: every reported VM, typed batch or interactive, with its image
    and state, filtered by cloud and type."""
    tables = [read_table(spark, root, t) for t in ("workspaces", "vm_listings", "launches", "cloud_status")]
    return I.vm_inventory(*tables, cloud=cloud, vm_type=vm_type)


def captured_vm_list(spark: SparkSession, root: str, cloud: str = "all", vm_type: str = "all") -> DataFrame:
    """The VM list as captured status listings and launch logs show it."""
    lines = read_table(spark, root, "capture_lines")
    return I.captured_vm_list(CP.workspace_blocks(lines), read_table(spark, root, "vm_listings"),
                              CP.launch_history(lines), read_table(spark, root, "cloud_status"),
                              cloud=cloud, vm_type=vm_type)


def launch_audit(spark: SparkSession, root: str, url_style: str = "path") -> DataFrame:
    """Effective settings and first error of every VM launch request."""
    tables = ("launch_requests", "launch_defaults", "images", "cloud_status", "credentials")
    return L.launch_audit(*[read_table(spark, root, t) for t in tables], url_style=url_style)


def launch_log_audit(spark: SparkSession, root: str, owner: str | None = None,
                     url_style: str = "path") -> DataFrame:
    """Effective settings and first error of every VM launch in captured launch logs."""
    lines = read_table(spark, root, "capture_lines")
    return L.launch_log_audit(L.launch_requests(lines), read_table(spark, root, "cloud_status"),
                              read_table(spark, root, "credentials"), owner=owner, url_style=url_style)


def removal_reasons_daily(spark: SparkSession, root: str) -> DataFrame:
    """VMs flagged for removal per cloud, day and reason, and the listings they were flagged in."""
    return I.removal_reasons_daily(vm_reconciliation(spark, root))


def removal_impact(spark: SparkSession, root: str) -> DataFrame:
    """For every VM flagged for removal, the payloads it was last seen running."""
    return I.removal_impact(*[read_table(spark, root, t) for t in ("vm_listings", "host_rounds", "proc_snapshots")])


def vm_history(spark: SparkSession, root: str, path: str | None = None, since: str | None = None) -> DataFrame:
    """Whole history job: merge the VM listings into the stored history and return it.

    The table at ``path`` (by default one for each input folder) is made if
    missing. ``since`` reads only listings from that UTC time on, so that a daily
    run costs a day's listings. A rerun over the same listings appends nothing.
    """
    path = path or f"{shared_dir(spark)}/vm_history/{input_tag(root)}"
    listings = read_table(spark, root, "vm_listings")
    if since:
        listings = listings.where(F.col("snapshot_ts") >= F.lit(since).cast("timestamp"))
    spark.createDataFrame([], HI.STORED).write.mode("append").parquet(path)
    stored = spark.read.schema(HI.STORED).parquet(path)
    merge = (stored.agg(F.max("merge")).first()[0] or 0) + 1
    # The new rows are settled before any is appended: they are computed from the table itself.
    new = run_dir(spark, "vm_history_merge")
    HI.merge_listings(stored, HI.vm_states(listings)).withColumn("merge", F.lit(merge).cast("long")).write.parquet(new)
    spark.read.schema(HI.STORED).parquet(new).write.mode("append").parquet(path)
    return HI.current_history(spark.read.schema(HI.STORED).parquet(path))
