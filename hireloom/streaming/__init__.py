"""Structured Streaming jobs that incrementally update persisted tables.

Scrapes are accepted no matter how late they arrive, so a watermark could never evict state. The
jobs therefore keep their state in Parquet tables instead of the state store, and each micro-batch
writes only its changes.
"""
