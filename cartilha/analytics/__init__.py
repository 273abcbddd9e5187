"""Analyses of the raw feeds and of Silver: diagnostics, trends, inequality and models."""
