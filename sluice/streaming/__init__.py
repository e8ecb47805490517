"""Structured Streaming versions of the readings jobs.

Sources are file streams over a landing folder with a declared schema.
Every query keeps its progress (and any aggregation or deduplication state)
in a checkpoint folder, so a restart neither loses nor repeats input. Sinks
are exactly-once: either Spark's file sink, or ``foreachBatch`` writes that
are idempotent per micro-batch id (a replayed batch overwrites its own
output folder, commits an identical table version, or re-applies the same
partition update).
"""
