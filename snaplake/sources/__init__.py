"""Readers for the lake's tables, its zones, and the workbooks, CSV and JSON files in them."""
