"""Readers for the lake's input tables and the provider files stored in them."""
