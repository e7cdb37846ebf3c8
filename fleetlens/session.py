"""Session helpers: a tuned SparkSession and the shared working folder."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "fleetlens",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or get) a session with the settings the fleet jobs rely on.

    UTC session time, adaptive execution with partition coalescing and skew
    join splitting, and Arrow for the few pandas steps. ``master`` is left to
    the cluster launcher when None.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for written tables, stream checkpoints and state.

    It is ``spark.checkpoint.dir``. Where that is unset, only a local master may
    use the warehouse folder: machines of a cluster need not share it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        path = spark.conf.get("spark.sql.warehouse.dir") + "/fleetlens"
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def stored(table: DataFrame, name: str) -> DataFrame:
    """A table written to the shared folder and read back, which cuts the plan between steps."""
    path = run_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


# Rows of a partition that is dealt by key, so that the memory of a task does not grow with the table.
PARTITION_ROWS = 1_000_000


def partitions_for(table: DataFrame) -> int:
    """Partitions that a table needs when it is dealt by key, and at least the usual number.

    Counting the rows of a Parquet table reads its footers only.
    """
    usual = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, -(-table.count() // PARTITION_ROWS))


@contextmanager
def joins_in_place(spark: SparkSession) -> Iterator[None]:
    """Let joins inside keep rows that were repartitioned by some of the join keys where they are.

    By default Spark shuffles both sides of such a join again, by all keys.
    """
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def metrics_dir(spark: SparkSession, root: str) -> str:
    """The metrics table of one input folder, apart from those of other folders."""
    return f"{shared_dir(spark)}/metrics/{input_tag(root)}"


def input_tag(root: str) -> str:
    """Short name of an input folder."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that ``path`` names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder))


UTC_NAMES = ("UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00")


def utc_session(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Every table holds UTC instants, and every day, hour and local-time rule
    of the queries is stated against UTC (local times take their zone as a
    parameter). Spark renders instants in the session zone, so the readers
    set it to UTC when it is anything else.
    """
    if spark.conf.get("spark.sql.session.timeZone") not in UTC_NAMES:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark
