"""The monitoring archive: published metrics in hours and days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.metrics import cloud_metric_rows, egress_metric_rows
from fleetlens.operators.rollup import summary
from fleetlens.plans.fleet import cloud_figures
from fleetlens.plans.network import daily_egress
from fleetlens.session import input_tag, shared_dir
from fleetlens.sinks import archive_metrics, read_archive


def metrics_rollup(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Whole archive job: condense all cloud and traffic metrics to hours and days.

    They are merged into the archive at ``path`` (by default one for each input
    folder), which is returned.
    """
    path = path or f"{shared_dir(spark)}/metrics_archive/{input_tag(root)}"
    metrics = cloud_metric_rows(cloud_figures(spark, root)).unionByName(egress_metric_rows(daily_egress(spark, root)))
    archive_metrics(metrics, path)
    return summary(read_archive(spark, path))
