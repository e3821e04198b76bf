"""Generic DataFrame operators with no brewery-specific logic."""
