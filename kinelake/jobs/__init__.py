"""Batch jobs. Each takes storage locations and is idempotent for the same input."""
