"""Spark runtime utilities used by all jobs: shared storage, checkpoints with size statistics and Arrow tasks."""
