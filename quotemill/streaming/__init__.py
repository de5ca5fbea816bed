"""Structured Streaming jobs. Each resumes from its checkpoint with exactly-once semantics.

Data can arrive weeks late, and most of these jobs must not drop it. A state store without a
watermark would grow unbounded, so those jobs keep their state in the output table instead: each
micro-batch is partially aggregated and merged into the affected date partitions.
"""
