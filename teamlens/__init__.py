"""teamlens: engagement analytics for sports teams on Apache Spark.

The library cleans raw team, membership, event and RSVP tables, computes
engagement metrics over them, checks the results for data-quality problems and
keeps stored tables current in batch and streaming jobs.  Every operator is a
function from DataFrames to a DataFrame built from Spark's own expressions, so
Catalyst plans it and the same code runs locally or on a cluster.

Layout:

* ``teamlens.schemas``     declared schemas of raw, staged and metric tables
* ``teamlens.functions``   column expressions: epoch seconds, UTC days, weeks, rates
* ``teamlens.sources``     readers, writers, the versioned table store, JDBC, views
* ``teamlens.operators``   cleaning, metrics, checks and analyses (pure DataFrame code)
* ``teamlens.plans``       jobs that read a folder of raw tables and run operators
* ``teamlens.streaming``   Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
