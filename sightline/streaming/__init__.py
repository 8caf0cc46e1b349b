"""Structured Streaming versions of preparation and counting.

Streams read newly arriving export files, join the static lookups map-side
and write through ``foreachBatch``.  Each micro-batch writes into folders
named by its batch id with overwrite, so a batch replayed after a failure
replaces its own output instead of doubling it, and the checkpoint records
which batches are complete.  No watermark is set: rows whose event date is
long past (late rows) are counted like any other.
"""
