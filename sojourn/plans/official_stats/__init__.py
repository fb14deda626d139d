"""Official statistics on overnight stays."""
