"""Structured Streaming versions of landing and merging.

Both jobs use ``foreachBatch`` with writes that are idempotent per batch, so
a batch replayed after a failure (Spark's at-least-once delivery to
``foreachBatch``) leaves the same result: landing overwrites the (day, file)
partitions of the files in the batch, and the merge anti-joins against the
target it appends to.  Progress lives in the query's checkpoint folder.
"""
