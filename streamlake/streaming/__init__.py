"""Structured Streaming versions of the jobs, checkpointed and restartable."""
