"""Structured Streaming jobs: landed files in, stored tables or running state out.

Keyed jobs use ``foreachBatch`` into the same insert-if-absent step as batch jobs,
re-reading the stored table inside every micro-batch, so a replayed batch adds
nothing. Running aggregates keep their state in the checkpoint's state store and
publish each micro-batch's changed groups to a changelog table.
"""
