"""Incremental load jobs built on Structured Streaming.

Data can arrive months late, so no job uses a watermark. Late rows are never dropped, and results do not depend on
arrival order, micro-batch boundaries or restarts.
"""
