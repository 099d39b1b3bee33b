"""Readers for the order-entry extracts and the delivered rating files."""
