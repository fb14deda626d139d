"""Jobs and queries on the raw files in the landing folder."""
