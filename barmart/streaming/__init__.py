"""Structured Streaming jobs. Each returns its running query.

Late data is always accepted, so there are no watermarks and state grows with the number of keys. State is
distributed across the shuffle partitions, and `build_session` configures RocksDB to store it on disk.
"""
