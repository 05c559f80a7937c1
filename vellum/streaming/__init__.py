"""Structured Streaming versions of the incremental jobs.

Each stream keeps its progress in a Spark checkpoint (offsets plus state store) and its
results in step-partitioned Parquet tables, so a stopped stream resumes where it stopped
and a replayed micro-batch rewrites only its own step.
"""
