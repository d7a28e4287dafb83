"""Windowed stream aggregates and progress reporting."""
