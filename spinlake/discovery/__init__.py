"""Similarity search and graph analysis for songs, artists and listeners."""
