"""Jobs and queries for curated reviews and sentiment analysis."""
