"""Readers and writers: Parquet tables, JSON archives, curve files, logs, LIBSVM."""
