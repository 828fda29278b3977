"""Structured Streaming jobs.

Each request arrives complete and may be arbitrarily late, so there are no watermarks and late data
is never dropped. Job state is stored in tables rather than in executor memory. Each job keeps its
checkpoint next to its output, and replaying a micro-batch is idempotent.
"""
