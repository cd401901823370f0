"""Whole batch jobs: each takes (spark, root) where root is the folder holding
the beat tables, and returns a DataFrame."""
