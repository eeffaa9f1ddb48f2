"""Utilities for reading warehouse tables and persisting results."""
