"""Structured Streaming jobs over the transaction event topic."""
