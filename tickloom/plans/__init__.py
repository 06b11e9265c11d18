"""Reusable skew-resistant transforms for ordered data that spread each key over multiple tasks."""
