"""Readers and writers.  Paths are handed to Spark untouched, so any Hadoop
URI works (``file:``, ``hdfs:``, object stores)."""
