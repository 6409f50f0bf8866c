"""Batch jobs that read from and write to storage. Sources, paths and targets are always arguments."""
