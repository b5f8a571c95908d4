"""Readers and writers for event files, Parquet tables, the prediction log and drift reports."""
