"""Batch jobs that orchestrate reads, transformations and writes, and define rerun behavior."""
