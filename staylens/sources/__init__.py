"""Readers and writers: warehouse tables, files, feature store, run store, request log."""
