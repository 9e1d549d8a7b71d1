"""Streaming of the bosun library."""
