"""Tests for the basketweave library."""
