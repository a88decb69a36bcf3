"""Checks that learn from the data instead of applying a fixed rule."""
