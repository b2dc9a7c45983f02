"""Structured Streaming jobs: landed sales files into bronze, rate responses into the
history, and a running daily revenue over the sales stream. Progress lives in
checkpoint folders, so a stopped job resumes where it left off."""

__all__ = []
