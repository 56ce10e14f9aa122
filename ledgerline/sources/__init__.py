"""Typed table scans, the country feed and the CSV report sink."""
