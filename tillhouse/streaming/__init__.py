"""Streaming jobs that update tables as messages and files arrive, and resume from checkpoints."""
