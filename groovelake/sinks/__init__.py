"""Sinks for job output: atomic table writes, archives and reports."""
