"""The metrics table, one row per metric key, and the archive of its hours and days, both partitioned by UTC day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators.rollup import daily, hourly
from fleetlens.schemas import METRICS
from fleetlens.session import path_exists, run_dir

METRIC_KEY = ["entity", "ts", "name"]
STORED = T.StructType([*METRICS.fields, T.StructField("day", T.DateType())])
ARCHIVED = ("entity string, name string, unit string, start timestamp, samples bigint, min_value bigint, max_value bigint, "
            "total decimal(38,0), last struct<ts: timestamp, value: bigint>, period string, day date")


def merge_by_day(table: DataFrame, path: str) -> None:
    """Merge rows keyed by (entity, ts, name) into the table at ``path``.

    Rows replace those of the same key, so a rerun of a round leaves each key
    once. Only the days that ``table`` has are rewritten.
    """
    spark = table.sparkSession
    rows = table.withColumn("day", F.to_date("ts"))
    if path_exists(spark, path):
        days = [r.day for r in rows.select("day").distinct().collect()]
        stored = spark.read.schema(rows.schema).parquet(path).where(F.col("day").isin(days))
        rows = stored.join(rows.select(*METRIC_KEY), METRIC_KEY, "left_anti").unionByName(rows)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def publish_metrics(metrics: DataFrame, path: str) -> None:
    """Merge metric rows into the metrics table at ``path``."""
    merge_by_day(metrics.select(*METRICS.fieldNames()), path)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """All metric rows of the table at ``path``."""
    return spark.read.schema(STORED).parquet(path).select(*METRICS.fieldNames())


def archive_metrics(metrics: DataFrame, path: str) -> None:
    """Condense metric rows to hours and days in the archive at ``path``.

    ``metrics`` holds whole hours: an hour of a series replaces the one stored
    before, so a rerun changes nothing. Days are added up from all their stored
    hours. Only the days that ``metrics`` has are rewritten.
    """
    spark = metrics.sparkSession
    staged = run_dir(spark, "metric_hours")
    hourly(metrics).write.parquet(staged)
    hours = spark.read.parquet(staged)
    if path_exists(spark, path):
        days = [r.day for r in hours.select(F.to_date("start").alias("day")).distinct().collect()]
        stored = read_archive(spark, path).where((F.col("period") == "hour") & F.col("day").isin(days)).select(*hours.columns)
        hours = stored.join(hours, ["entity", "name", "start"], "left_anti").unionByName(hours)
    rows = hours.withColumn("period", F.lit("hour")).unionByName(daily(hours).withColumn("period", F.lit("day")))
    (rows.withColumn("day", F.to_date("start")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("period", "day").parquet(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Partial aggregates of all archived hours and days."""
    return spark.read.schema(ARCHIVED).parquet(path)
