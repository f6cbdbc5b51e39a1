"""Readers for the stored tables and for the live topic."""
