"""Structured Streaming jobs: checkpointed sources, replay-safe sinks and readers
that give back each job's current table."""
