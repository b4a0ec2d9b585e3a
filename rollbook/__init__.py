"""Build yearly person tables, households and networks from population registers with Spark."""

__version__ = "0.1.0"
