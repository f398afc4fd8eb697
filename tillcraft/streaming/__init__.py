"""Continuous and incremental loads of landing transaction files."""
