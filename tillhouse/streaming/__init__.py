"""Structured Streaming jobs that incrementally update stored tables as data arrives.

Each ``start_*`` function returns a running ``StreamingQuery``. By default it processes all available data
and stops, which suits scheduled runs; with ``every="5 minutes"`` it keeps running. Restarting on the same
target resumes from the checkpoint. No job uses a watermark, so late-arriving rows are never dropped.
"""
