"""Structured Streaming jobs that keep the warehouse current as payloads and run records land."""
