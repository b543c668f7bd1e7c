"""Structured Streaming versions of the load and the watch lists.

Inspections can arrive months late and must still be counted, so no job uses a watermark. Results
are independent of arrival order and micro-batch boundaries.
"""
