"""Readers of the telemetry tables and parsers of raw command captures."""

from fleetlens.sources.tables import read_table

__all__ = ["read_table"]
