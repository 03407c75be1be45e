"""Structured Streaming versions of the ingest, upsert and monitoring jobs.

Each provides a function that builds a ready-to-start writer from a streaming DataFrame and a lake, and a
job that runs it over a stored table. Checkpoints and state are stored in the lake, so every query can be
stopped and restarted.
"""
