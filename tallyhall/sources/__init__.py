"""Readers for the input tables and for the raw files in the inbox."""
