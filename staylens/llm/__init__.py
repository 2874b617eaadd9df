"""Operators for preparing text corpora: filters, deduplication, sharding and tokens."""
