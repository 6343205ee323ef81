"""Structured Streaming jobs. Each can process its backlog once or run continuously, and resumes from a checkpoint."""
