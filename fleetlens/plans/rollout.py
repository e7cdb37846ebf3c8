"""Profile and rollout queries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import rollout as R
from fleetlens.operators.hosts import listed_hosts
from fleetlens.sources import read_table


def feature_status(spark: SparkSession, root: str, features: Mapping[str, str] = R.FEATURES) -> DataFrame:
    """Lines enabling or disabling each feature per host and profile capture.

    ``features`` maps feature names to the text that their profile lines start with.
    """
    return R.feature_status(read_table(spark, root, "host_rounds"), read_table(spark, root, "profile_lines"), features)


def rollout_plan(spark: SparkSession, root: str, action: str = "mount", quantity: int = 20) -> DataFrame:
    """Hosts a staged rollout of one feature visits and changes."""
    silent = listed_hosts(read_table(spark, root, "host_rounds")).where(~F.col("reachable"))
    return R.rollout_plan(feature_status(spark, root), action, quantity, silent)


def bundle_rollout_plan(spark: SparkSession, root: str, action: str = "enable",
                        quantity: int = 20) -> DataFrame:
    """Hosts a rollout of all three features visits and counts."""
    return R.bundle_rollout_plan(feature_status(spark, root), action, quantity)


def rollout_preview(spark: SparkSession, root: str, action: str = "mount", quantity: int = 20) -> DataFrame:
    """Profile lines of the changed hosts as they would read after the rollout.

    ``action`` is one feature's action (mount, unmount, use, unuse, onthefly,
    notonthefly) or a bundle action over all three features (enable, disable).
    """
    lines = read_table(spark, root, "profile_lines")
    if action in ("enable", "disable"):
        status = feature_status(spark, root)
        plan = R.bundle_rollout_plan(status, action, quantity)
        return R.bundle_rollout_preview(plan, status, lines, action)
    return R.rollout_preview(rollout_plan(spark, root, action, quantity), lines, action)


def feature_coverage(spark: SparkSession, root: str, features: Mapping[str, str] = R.FEATURES) -> DataFrame:
    """Hosts with each feature on, off or absent per capture."""
    return R.feature_coverage(feature_status(spark, root, features))


def profile_drift(spark: SparkSession, root: str, features: Mapping[str, str] = R.FEATURES) -> DataFrame:
    """Feature state changes between consecutive captures of a host."""
    return R.profile_drift(feature_status(spark, root, features))


def profile_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Hosts whose shell profile differs from most of the fleet in any setting."""
    return R.profile_outliers(read_table(spark, root, "profile_lines"))
