"""Exact and approximate reports on listeners, sessions, charts and traffic."""
