"""Reusable DataFrame operators. They take column names and do not depend on specific tables."""
