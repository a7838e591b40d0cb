"""Structured Streaming version of the impression load and its rollups.

The impression log is read as an unbounded file stream with the declared
schema.  `ingest` judges every micro-batch and compares its winners with the
stored ones; `aggregates` adds the changes to stored rollups.  All tables
change in one commit a micro-batch, so stops and restarts neither lose nor
repeat rows.
"""
