"""Shared runtime utilities: session setup, size checks, skew-aware joins and Arrow helpers."""
