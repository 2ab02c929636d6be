"""Structured Streaming versions of the incremental jobs.

Raw RSVPs or events arrive as a stream of Parquet files; staged parents are
static.  Results are kept exactly once across restarts: file sinks through
their commit log, maintained tables through stateful aggregation in the
checkpoint plus idempotent per-batch upserts into the table store.
"""
