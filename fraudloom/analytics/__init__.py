"""Analyses and data marts over the warehouse and its feeds, implemented as DataFrame transformations."""
