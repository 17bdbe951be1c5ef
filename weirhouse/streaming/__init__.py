"""Structured Streaming jobs that incrementally update stored tables.

Rows may arrive late, duplicated or out of order, and none may be dropped, so state
cannot be evicted with a watermark. The jobs therefore keep no state in memory.
State is persisted in tables partitioned by time or ID, and each micro-batch reads
and rewrites only the affected partitions.
"""
