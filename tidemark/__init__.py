"""tidemark: incremental change-capture ETL and reporting on Spark.

The library lands changed rows of mutable source tables as batches, rebuilds the
current state of every record from that history, and publishes reports over it.
Everything is expressed as DataFrame transformations so that Catalyst plans the
work and it runs unchanged from a laptop to a large cluster.

Layout:

* ``tidemark.functions``  column expressions (late flags, batch labels, time zones, text)
* ``tidemark.operators``  DataFrame -> DataFrame building blocks (latest per key, joins, ...)
* ``tidemark.sources``    reading and writing tables, landed histories, CSV deltas, run logs
* ``tidemark.plans``      reports, extracts, audits, models and daily pipelines
* ``tidemark.streaming``  Structured Streaming jobs that keep snapshots and reports fresh
"""

__version__ = "0.1.0"
