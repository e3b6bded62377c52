"""Batch jobs for the data lake. Stages are idempotent and share data only through stored tables."""
