"""Test helpers: row comparison, synthetic tables and reference implementations of the jobs."""
