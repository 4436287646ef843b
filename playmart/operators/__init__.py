"""Reusable steps: filters, keyed picks and merges, song matching, checks, approximations."""
