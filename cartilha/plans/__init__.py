"""Batch jobs for the data lake, one module per layer."""
