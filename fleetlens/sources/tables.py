"""Parquet table reader with the explicit schemas of ``fleetlens.schemas``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.schemas import TABLES
from fleetlens.session import utc_session


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    The schema is given, so nothing is inferred and column pruning and filter
    pushdown reach the Parquet scan. The session time zone is pinned to UTC
    (see ``fleetlens.session.utc_session``).
    """
    return utc_session(spark).read.schema(TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")
