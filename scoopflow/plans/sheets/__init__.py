"""Parsing, catalog matching, cleaning and analysis of manually filled order sheets."""
