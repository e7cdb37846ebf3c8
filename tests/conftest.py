"""Shared fixtures: a local Spark session and the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from fleetlens.session import build_session

TABLE_NAMES = ["host_rounds", "proc_snapshots", "sandbox_files", "tx_counters", "profile_lines",
               "vm_listings", "queue_jobs", "cloud_status", "accepted_hosts", "credentials",
               "capture_lines", "launch_requests", "launch_defaults", "images", "workspaces", "launches"]


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="fleetlens-tests-")
    session = build_session("local[4]", app_name="fleetlens-tests", shuffle_partitions=8,
                            **{"spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/shared")
    session.sparkContext.setLogLevel("ERROR")
    return session
