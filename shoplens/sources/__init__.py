"""Readers, writers and envelope conversion."""
