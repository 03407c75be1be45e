"""Test data builders, brute-force reference implementations of the file jobs, and comparison helpers."""
