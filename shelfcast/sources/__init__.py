"""Readers and writers: the Parquet tables of record, raw text files and hand-off files."""
