"""Traffic queries over servers' transmit counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import network as N
from fleetlens.operators.metrics import egress_metric_rows
from fleetlens.session import metrics_dir, run_dir
from fleetlens.sinks import publish_metrics
from fleetlens.sources import read_table


def daily_egress(spark: SparkSession, root: str, tz: str = N.DEFAULT_TZ,
                 reset: str = "midnight_sample") -> DataFrame:
    """Bytes each server sent since its daily baseline, for every sample."""
    return N.daily_egress(read_table(spark, root, "tx_counters"), tz, reset)


def daily_egress_job(spark: SparkSession, root: str, metrics_path: str | None = None) -> DataFrame:
    """Whole traffic job: compute daily egress once, publish it as 'send' metrics
    with a 600 s lifetime, and return the published rows."""
    path = run_dir(spark, "daily_egress")
    daily_egress(spark, root).write.mode("overwrite").parquet(path)
    rows = egress_metric_rows(spark.read.parquet(path))
    publish_metrics(rows, metrics_path or metrics_dir(spark, root))
    return rows


def counter_resets(spark: SparkSession, root: str) -> DataFrame:
    """Counter restarts: samples below the sample before them."""
    return N.counter_resets(read_table(spark, root, "tx_counters"))


def top_egress_servers(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The top senders of each UTC day."""
    return N.top_egress_servers(read_table(spark, root, "tx_counters"), top)


def egress_hourly_rate(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and mean send rate per server and UTC hour."""
    return N.egress_hourly_rate(read_table(spark, root, "tx_counters"))
