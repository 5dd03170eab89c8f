"""Approximate analytics based on sketches and sampling."""
