"""Readers and writers. Paths may be any URI supported by Spark's file systems."""
