"""Readers for the source CSV, the landing folder and stored tables."""
