"""Streaming versions of the batch jobs, built from the same operators.

None of them sets a watermark, because late data must never be dropped. Each takes a checkpoint
location, ``progress``, from which Structured Streaming restarts it without losing or duplicating rows.
"""
