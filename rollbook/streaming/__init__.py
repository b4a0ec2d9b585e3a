"""Streaming queries that incrementally update stored tables as input files arrive."""
