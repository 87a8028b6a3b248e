"""Integrity checks of stored tables against the schema's key, not-null and role constraints."""
