"""Sinks for published report tables and incrementally updated tables."""
