"""Credential checks: logon and renewal flags, certificate validity, renewals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.asof import last_value

# Thresholds in seconds: a new logon below 5 minutes of local proxy, renewal
# of the local proxy below 3 hours, of the stored credential below 7 days;
# a certificate is expiring 28 days before its end.
LOGON_S = 300
RENEW_LOCAL_S = 10_800
RENEW_STORED_S = 604_800
EXPIRY_WARNING_DAYS = 28


def credential_expiry(credentials: DataFrame) -> DataFrame:
    """Flags per user and check: needs_logon, renew_local, renew_stored,
    not_yet_valid and expiring (also true once expired). No credential is 0 s."""
    local = F.coalesce("local_ttl_s", F.lit(0))
    stored = F.coalesce("stored_ttl_s", F.lit(0))
    ts = F.col("snapshot_ts")
    return credentials.dropDuplicates(["owner", "snapshot_ts"]).select(
        "owner", "snapshot_ts",
        (local < LOGON_S).alias("needs_logon"),
        (local < RENEW_LOCAL_S).alias("renew_local"),
        (stored < RENEW_STORED_S).alias("renew_stored"),
        (ts < F.col("not_before")).alias("not_yet_valid"),
        (ts >= F.col("not_after") - F.make_dt_interval(F.lit(EXPIRY_WARNING_DAYS))).alias("expiring"))


def credential_renewals(credentials: DataFrame) -> DataFrame:
    """Per user: checks with a local proxy, renewals seen between them, least time left.

    A renewal is a check with more time left than the check before it.
    """
    checks = (credentials.filter(F.col("local_ttl_s").isNotNull())
              .dropDuplicates(["owner", "snapshot_ts"]).select("owner", "snapshot_ts", "local_ttl_s"))
    prev = last_value(checks, ["owner"], ["snapshot_ts"], F.col("local_ttl_s"), "prev_ttl",
                      bucket=F.to_date("snapshot_ts"), inclusive=False)
    return prev.groupBy("owner").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("local_ttl_s") > F.col("prev_ttl")).alias("renewals"),
        F.min("local_ttl_s").alias("min_local_ttl_s"))
