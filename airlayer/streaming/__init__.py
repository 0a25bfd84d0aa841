"""Incremental refreshes: Structured Streaming queries over landed inputs.

Append layers are written one micro-batch per ``batch_id=<n>`` folder.  A
batch overwrites only its own folder, so a batch replayed after a failure
replaces its earlier output instead of adding to it; the query checkpoint
records which batches are done.  Snapshot layers are recomputed from the
append layers and replaced.
"""
