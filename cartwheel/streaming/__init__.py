"""Structured Streaming jobs: file sources, checkpointed state, idempotent per-batch sinks."""
