"""Structured Streaming versions of the loading and monitoring jobs.

No job uses a watermark, because late data must not be dropped. Each job's output is independent
of arrival order, micro-batch size and the number of restarts.
"""
