"""Intermediate tables of each stage, for tracing an unexpected value back to its source."""
