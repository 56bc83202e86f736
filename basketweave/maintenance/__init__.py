"""Incremental maintenance of stored tables. Every step is safe to interrupt and rerun."""
