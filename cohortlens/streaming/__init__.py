"""Structured Streaming jobs over arriving record files, with checkpointed progress and state."""
