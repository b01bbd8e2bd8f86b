"""Structured Streaming forms of the jobs: sources, idempotent sinks, keyed state and a
command-line entry point (`python -m eventide.streaming.cli <job> ...`)."""
