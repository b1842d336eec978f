"""Marts built on the star schema."""
