"""Exact reports on sessions, sales, pages, searches, users and data quality."""
