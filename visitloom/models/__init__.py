"""Models trained on clickstream data."""
