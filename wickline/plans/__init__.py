"""Batch jobs. Each chains sources, operators and models, writes to a workspace and is safe to rerun."""
