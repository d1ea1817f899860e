"""Incrementally maintained attribution tables.

``state`` holds the folds that turn a batch of new rows into the next
version of the attribution state; ``store`` makes each version durable and
records which batches are committed; ``incremental`` and ``jobs`` drive the
folds from time-ordered batches of the tables and from Structured Streaming
micro-batches.
"""
