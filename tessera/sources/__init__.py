"""Readers for the stored tables and the raw feeds, and writers for results."""
