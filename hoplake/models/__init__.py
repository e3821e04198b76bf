"""Models trained on the cleaned data layer."""
