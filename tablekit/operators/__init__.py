"""Reusable DataFrame transforms: rules, keys, checks, row and schema changes, ranking, sets."""
