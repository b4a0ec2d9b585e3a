"""Column expressions for codes, dates, numbers and geometries."""
