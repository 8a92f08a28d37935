"""Structured Streaming jobs that read from the landing zone.

Points can arrive months late and duplicates weeks apart, so no watermark could bound a job's state
without dropping rows. State is therefore stored in tables, and every micro-batch write is
idempotent: replaying a batch after a failure has no additional effect.
"""
