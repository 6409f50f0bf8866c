"""Readers and writers for files, message topics, external stores and dated snapshots."""
