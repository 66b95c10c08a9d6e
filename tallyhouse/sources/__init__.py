"""Readers for input tables and feeds, and shared storage for intermediate results."""
