"""Structured Streaming jobs.

Each job checkpoints to ``<root>/checkpoint`` and resumes from there. None uses a watermark, because
late data must never be dropped. Without a trigger ``interval``, a job processes the available input
and stops; with one, such as ``"1 minute"``, it keeps running.
"""
