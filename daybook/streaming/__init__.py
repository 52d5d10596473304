"""Structured Streaming counterparts of the batch jobs.

Each job takes streaming DataFrames and returns a writer that is ready to start. No job sets a
watermark, because snapshots and responses can arrive days late and must not be dropped. All jobs
provide exactly-once semantics across restarts.
"""
