"""Readers and writers: metadata relations, snapshots and partitioned data locations."""
