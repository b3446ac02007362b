"""Structured Streaming versions of the incremental jobs.

Each function starts and returns a streaming query. Checkpoints are stored in the lake and writes are idempotent,
so a restarted stream neither duplicates nor loses rows.
"""
