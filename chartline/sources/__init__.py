"""Readers for the JSON source folder and for the lake's Parquet tables."""
