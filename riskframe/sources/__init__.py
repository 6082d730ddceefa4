"""Declared schemas, loading, cleaning and validation of the input tables."""
