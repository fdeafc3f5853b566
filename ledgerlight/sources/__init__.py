"""Readers and writers of the raw and derived tables."""
