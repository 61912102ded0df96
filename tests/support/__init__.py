"""Shared test helpers: synthetic tables and single-machine reference implementations."""
