"""Readers and writers: stored tables, the raw payment topic, the bank directory, sinks."""
