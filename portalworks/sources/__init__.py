"""Readers that load input tables and landed files as raw rows of string columns."""
