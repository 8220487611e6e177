"""Structured Streaming jobs over statuses as they land.

Sinks are append-only Parquet ledgers written by ``foreachBatch`` into one
folder per micro-batch epoch: a batch that is replayed after a failure
overwrites its own folder, so nothing is written twice.  Readers compact a
ledger on read (one row per key, the earliest fetch wins), which stays
exact whatever order copies and replays land in.  Running totals use
Spark's keyed state store.
"""
