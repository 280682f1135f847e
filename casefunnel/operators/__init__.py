"""Reusable table operators built from DataFrame joins, windows and
aggregates."""
