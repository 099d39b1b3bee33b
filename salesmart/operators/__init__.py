"""Reusable DataFrame operators: keys, lookups, checks, history and storage."""
