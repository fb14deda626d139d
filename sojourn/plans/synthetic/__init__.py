"""List prices, deterministic sampling and synthetic reservations."""
