"""Shared test helpers: small tables, reference implementations and result comparisons."""
