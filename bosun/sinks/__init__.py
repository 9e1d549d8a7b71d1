"""Sinks of the bosun library."""
