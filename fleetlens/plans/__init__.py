"""Whole queries over a folder of telemetry tables.

Every function here takes ``(spark, root)``, where ``root`` holds one
``<table>.parquet`` per input table, plus keyword parameters with
the usual defaults, and returns a DataFrame. Jobs that publish results also
write them under the session's shared folder.
"""
