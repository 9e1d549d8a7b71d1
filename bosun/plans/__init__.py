"""Plans of the bosun library."""
