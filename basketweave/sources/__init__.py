"""Batch and streaming readers for text files and Parquet tables, plus persistent table storage."""
