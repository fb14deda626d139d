"""Client profiles and segments."""
