"""Readers for data release files, and the warehouse that stores tables."""
