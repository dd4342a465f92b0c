"""Structured Streaming jobs that update results as bills, port calls and encounters arrive.

Corrections can arrive months late, so no stream uses a watermark and late data is never dropped.
Once all input is consumed, each table matches the batch result regardless of arrival order,
micro-batch boundaries and restarts.
"""
