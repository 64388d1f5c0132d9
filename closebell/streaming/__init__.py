"""Structured Streaming jobs that incrementally update tables as quote files arrive."""
