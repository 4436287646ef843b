"""Incremental loads on Structured Streaming, restartable from saved progress."""
