"""Jobs that update tables incrementally as files land, instead of rebuilding them daily."""
