"""Streaming jobs that incrementally update tables from plays and pages.

Plays can arrive weeks late and must not be dropped, so a watermark cannot bound the state. These
jobs store state in tables partitioned by week instead. Each micro-batch reads and rewrites only
the affected weeks, and executors hold no state between batches.
"""
