"""Reusable DataFrame operators: deduplication, zone lookups, cleaning, unions,
schema conformance, data-quality checks and layout diagnostics."""
