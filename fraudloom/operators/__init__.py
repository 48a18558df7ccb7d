"""Reusable, skew-tolerant DataFrame transformations for ordering, merging, validation and joins."""
