"""Operators of the bosun library."""
