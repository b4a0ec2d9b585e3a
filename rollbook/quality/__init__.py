"""Data quality checks for the source registers and stage outputs."""
