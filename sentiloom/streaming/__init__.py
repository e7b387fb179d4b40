"""Structured Streaming jobs over the request queue and the review store.

Every job takes a streaming DataFrame, a sink folder and a checkpoint folder.
Sinks are exactly-once: file sinks keep their own commit log, and foreachBatch
sinks write each micro-batch to a folder named by its batch id with overwrite, so
a batch replayed after a failure replaces its own output instead of adding to it.
"""
