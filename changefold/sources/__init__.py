"""Readers and writers: the message topic, the dated archive, and the
partitioned current-state table."""
