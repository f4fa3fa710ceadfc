"""Shared test utilities: input builders, pure-Python reference models and comparison helpers."""
