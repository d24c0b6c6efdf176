"""Reusable DataFrame operators and table sinks; they know nothing about racing."""
