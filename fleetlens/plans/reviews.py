"""Review jobs: launches, worker images, raised limits, rollouts and metric corrections."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import reviews as R
from fleetlens.operators.rollout import FEATURES
from fleetlens.plans.fleet import host_summary
from fleetlens.session import input_tag, shared_dir, stored
from fleetlens.sinks import merge_by_day
from fleetlens.sources import read_table


def launch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What became of every VM launched by hand."""
    return R.launch_outcomes(read_table(spark, root, "launches"), read_table(spark, root, "workspaces"))


def image_health(spark: SparkSession, root: str) -> DataFrame:
    """How well the VMs of each worker image answer, run pilots and run payloads."""
    return R.image_health(*(read_table(spark, root, n) for n in ("vm_listings", "host_rounds", "proc_snapshots")))


def ramp_review(spark: SparkSession, root: str) -> DataFrame:
    """How soon each raise of a cloud's VM limit led to booted VMs and payloads."""
    return R.ramp_review(*(read_table(spark, root, n) for n in ("cloud_status", "host_rounds", "proc_snapshots")))


def rollout_effect(spark: SparkSession, root: str, features: Mapping[str, str] = FEATURES) -> DataFrame:
    """Payloads and stalls of hosts by the state of each profile feature; ``features`` maps names to markers."""
    return R.rollout_effect(host_summary(spark, root), read_table(spark, root, "host_rounds"),
                            read_table(spark, root, "profile_lines"), features)


def metric_corrections(spark: SparkSession, root: str, delay_s: int = R.PUBLISH_DELAY_S, path: str | None = None) -> DataFrame:
    """Whole backfill: published cloud metrics that late host results change.

    The corrections are merged into the table at ``path`` (by default one for
    each input folder), where a rerun replaces those of the same metric.
    """
    summary = stored(host_summary(spark, root), "host_summary")
    changes = stored(R.metric_corrections(summary, read_table(spark, root, "host_rounds"), delay_s), "metric_corrections")
    merge_by_day(changes, path or f"{shared_dir(spark)}/corrections/{input_tag(root)}")
    return changes
