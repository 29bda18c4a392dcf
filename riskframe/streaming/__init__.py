"""Structured Streaming jobs that keep decisions, labels and history up to date.

Each job watches its source tables for new files. By default it processes all available data, stops
and returns its table. When restarted with the same output directory, it resumes from its
checkpoint. ``files_per_batch`` limits micro-batch size, and ``poll_seconds`` keeps the job running.

Disputes may arrive any time after their payment, so no job sets a watermark or drops late data.
"""
