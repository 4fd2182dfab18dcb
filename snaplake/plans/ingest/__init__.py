"""Ingest uploaded workbooks as CSV in the processed zone and Parquet in the curated zone."""
