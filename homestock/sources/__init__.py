"""Readers for input feeds delivered as Parquet tables, landed files or raw file contents."""
