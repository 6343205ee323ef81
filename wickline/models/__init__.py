"""Boosted-tree models for next-bar prediction: training, scoring and validation as Spark jobs."""
