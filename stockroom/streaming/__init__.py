"""Structured Streaming forms of the jobs: topic readers, stateful folds and idempotent sinks."""
