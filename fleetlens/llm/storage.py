"""Tables and intermediate results in the folder that all machines of a cluster share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder under ``spark.checkpoint.dir``.

    Where that is unset, only a local master may use the warehouse folder:
    machines of a cluster would not see each other's files there.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        shared = spark.conf.get("spark.sql.warehouse.dir") + "/llm"
    return f"{shared.rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def _released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query run inside as soon as it ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def written(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    The result has a short lineage, survives lost executors, and its size is
    known to the planner, which can then broadcast it if it is small. Later
    steps read the files only, so the shuffles behind them are removed at once.
    """
    spark, path = table.sparkSession, new_folder(table.sparkSession, name)
    with _released_shuffles(spark):
        table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


@contextmanager
def temporary(table: DataFrame, name: str) -> Iterator[DataFrame]:
    """A table written as by ``written``, and removed after the block that uses it."""
    spark, path = table.sparkSession, new_folder(table.sparkSession, name)
    with _released_shuffles(spark):
        table.write.parquet(path)
    try:
        yield spark.read.schema(table.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
