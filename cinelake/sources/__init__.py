"""Readers: delivered Parquet tables, TSV dump files, dump lines bound by header names, the published catalogue."""
