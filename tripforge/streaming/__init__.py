"""Structured Streaming jobs: clean bronze files as they arrive and keep the
monthly fact current, each with a checkpoint so a restart neither skips nor
repeats a file."""
