"""Structured Streaming jobs. Each takes a `StreamConfig` and returns its running query.

The hourly metrics job finalizes each window once the watermark passes it. The other jobs keep late
data by default, so their results match a batch run regardless of micro-batch boundaries. Jobs with
unbounded state accept a `lateness` watermark delay, which bounds it but drops older events.
"""
