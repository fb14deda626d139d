"""Jobs and queries for curated weather and weather-enriched reservations."""
