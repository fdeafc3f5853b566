"""Shared column expressions and ordered helpers."""
