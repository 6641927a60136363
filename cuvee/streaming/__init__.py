"""Structured Streaming jobs. Each builds a `StreamJob` that checkpoints to the warehouse.

No job sets a watermark, because late-arriving reports, grades and scores must never be dropped.
"""
