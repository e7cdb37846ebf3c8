"""fleetlens: Spark analytics over compute-fleet telemetry.

The package reads captured telemetry of batch worker VMs (host lists, process
snapshots, sandbox listings, VM listings, queue listings, network counters,
shell profiles, credential checks and raw command captures) and answers fleet
questions as DataFrames: cloud utilization, idle job slots, stalled pilots,
VMs to remove, scale-up advice, daily egress and staged rollout plans.

Layout:

* ``schemas``    explicit Spark schemas of every input table;
* ``sources``    table readers and parsers of raw command captures;
* ``functions``  reusable column expressions;
* ``operators``  DataFrame-to-DataFrame building blocks;
* ``plans``      whole queries over a folder of tables, ``f(spark, root)``;
* ``streaming``  Structured Streaming versions of the periodic jobs;
* ``sinks``      the metrics table writer and reader.

Nothing here changes a machine: every result is a report or a plan.
"""

__version__ = "0.1.0"
