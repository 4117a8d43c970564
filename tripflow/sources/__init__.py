"""Reading the raw feeds and zone map; writing text slices."""
