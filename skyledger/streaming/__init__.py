"""Structured Streaming jobs that incrementally update tables as responses and rows arrive.

No job drops late data, and every micro-batch is idempotent. The final tables are therefore
independent of batch boundaries, arrival order and restarts.
"""
