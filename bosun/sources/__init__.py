"""Sources of the bosun library."""
