"""Readers for the beat tables, raw CSV text and the monitor stream."""
