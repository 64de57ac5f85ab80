"""Batch jobs that read files or tables, write outputs and report their results."""
