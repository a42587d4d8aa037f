"""Batch jobs that read from paths or tables, apply operators and write the results."""
