"""Relational building blocks of the screening jobs (DataFrame to DataFrame)."""
