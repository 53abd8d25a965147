"""Structured Streaming versions of the loads and marts.

Sources are folders of Parquet files as the loaders land them (or a single Parquet file, read
as one batch).  What a batch brings is compared with the stored tables (the newest row per item, the
latest fetch per API page) and merged into them by idempotent upserts, so a restart that replays the
last uncommitted batch changes nothing.  Nothing is kept in Spark's state store.
"""
