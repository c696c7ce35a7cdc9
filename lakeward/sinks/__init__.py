"""Sinks: columnar and CSV writers with explicit, safe defaults."""
