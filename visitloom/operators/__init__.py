"""DataFrame transformations for session analysis."""
