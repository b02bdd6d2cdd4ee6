"""Suggested repairs for rows that validation would otherwise reject or drop."""
