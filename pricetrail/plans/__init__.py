"""Batch jobs that move data between storage layers. Each job is safe to rerun."""
