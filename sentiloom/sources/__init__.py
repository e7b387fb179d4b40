"""Readers and writers: stored tables, the per-product review CSV store and the request queue."""
