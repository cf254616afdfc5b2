"""Batch jobs: ingest, sync, the current-state merges and the end-to-end refresh."""
