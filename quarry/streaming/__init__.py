"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into folders keyed by batch id, so a batch replayed after a
restart overwrites its own output instead of adding rows twice.
"""
