"""Operators and queries for preparing training text: scoring, deduplication, redaction, mixing, formatting."""
