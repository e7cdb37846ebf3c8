"""Long-form metric rows for the monitoring system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The published cloud figures: (our column, published name, unit). All belong
# to cluster 'Belle-servers', group 'BelleJobs', and have no lifetime.
CLOUD_METRIC_SPEC = [
    ("payload_jobs", "basf2_jobs", "Amount"),
    ("filler_jobs", "filler_jobs", "Amount"),
    ("all_jobs", "all_jobs", "Amount"),
    ("cpus", "CPUs", "Amount"),
    ("payload_ratio", "basf2_ratio", "Percentage"),
    ("filler_ratio", "filler_ratio", "Percentage"),
    ("slot_ratio", "condor_ratio", "Percentage"),
    ("vms", "number_VMs", "Amount"),
    ("avg_idle_min", "average_runtime_without_basf2", "minutes"),
    ("stalled_vms", "VMs_with_pilots_without_basf2", "Amount"),
]
CLUSTER = "Belle-servers"
CLOUD_GROUP = "BelleJobs"
# The traffic metric: bytes sent since the daily baseline, kept 600 s.
EGRESS_METRIC = ("send", "Network", "bytes", 600)


def cloud_metric_rows(figures: DataFrame) -> DataFrame:
    """Ten metric rows per cloud round from the twelve-column figures.

    The unpivot is a narrow ``stack``: no shuffle, no join to the spec.
    """
    pairs = ", ".join(f"'{col}', `{col}`" for col, _, _ in CLOUD_METRIC_SPEC)
    name = F.col("figure")
    published = F.lit(None).cast("string")
    unit = F.lit(None).cast("string")
    for col, pub, u in reversed(CLOUD_METRIC_SPEC):
        published = F.when(name == col, F.lit(pub)).otherwise(published)
        unit = F.when(name == col, F.lit(u)).otherwise(unit)
    long_form = figures.select(
        "cloud", "snapshot_ts",
        F.expr(f"stack({len(CLOUD_METRIC_SPEC)}, {pairs}) AS (figure, value)"))
    return long_form.select(
        F.col("cloud").alias("entity"), F.col("snapshot_ts").alias("ts"),
        published.alias("name"), F.lit(CLUSTER).alias("cluster"),
        F.lit(CLOUD_GROUP).alias("metric_group"), F.col("value").cast("long").alias("value"),
        unit.alias("unit"), F.lit(None).cast("long").alias("ttl_s"))


def egress_metric_rows(egress: DataFrame) -> DataFrame:
    """One 'send' metric row per (ip, ts) of the daily egress."""
    name, group, unit, ttl = EGRESS_METRIC
    return egress.select(
        F.col("ip").alias("entity"), "ts", F.lit(name).alias("name"),
        F.lit(CLUSTER).alias("cluster"), F.lit(group).alias("metric_group"),
        F.col("sent_bytes").cast("long").alias("value"), F.lit(unit).alias("unit"),
        F.lit(ttl).cast("long").alias("ttl_s"))


def metric_spec(spark: SparkSession) -> DataFrame:
    """The published cloud metric names as a small table, for reports."""
    return spark.createDataFrame(
        [(c, n, CLUSTER, CLOUD_GROUP, u) for c, n, u in CLOUD_METRIC_SPEC],
        "figure string, name string, cluster string, metric_group string, unit string")
