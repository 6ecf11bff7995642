"""Readers and writers: Parquet tables, delimited files, raw lines and incrementally stored tables."""
