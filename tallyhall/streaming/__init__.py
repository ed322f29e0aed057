"""Incremental report updates using Structured Streaming."""
