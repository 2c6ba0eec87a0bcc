"""Incremental jobs over message exports that keep arriving."""
