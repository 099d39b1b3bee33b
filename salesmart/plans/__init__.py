"""Warehouse plans: dimensions, the fact, analyses, reports and publishing."""
