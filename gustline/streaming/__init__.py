"""Structured Streaming jobs and the upsert table they maintain."""
